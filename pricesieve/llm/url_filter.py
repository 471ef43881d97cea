"""Filter URLs using an allow/block list of host and path rules, plus association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricesieve.llm.pattern_growth import grow_rules
from pricesieve.llm.rows import left_join_as_struct, temp_column_name
from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = "tokens array<string>, support long, confidence double, key string"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that determine which token combinations become rules.

    A rule must match at least a ``min_support`` fraction of the distinct unwanted URLs, and at least ``min_urls`` of
    them. Of all labelled URLs it matches, at least a ``min_confidence`` fraction must be unwanted.

    With many combinations, some pass these thresholds by chance. If set, ``significance`` bounds the family-wise error
    rate: the probability of finding any rule when the labels are independent of the URLs. Each additional token then
    requires more support, which also prunes the search.

    ``task_tokens`` caps the total number of path tokens in a pattern base mined by a single task. It affects how the
    work is distributed, never the resulting rules.
    """

    min_support: float = 0.002
    min_urls: int = 8
    min_confidence: float = 0.9
    significance: float | None = None
    task_tokens: int = 100_000


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercase words of a URL's host, path and query, prefixed by part, e.g. ``host:news``."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            _ascii_lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules "``tokens`` imply unwanted" from rows of ``url`` and ``unwanted``, using FP-growth.

    Each rule has a ``support`` (a URL count), a ``confidence`` and an index ``key``, which is its rarest token. A rule
    is dropped if a subset of its tokens is already a rule. Rows with a null are ignored. URLs are deduplicated, and
    count as unwanted if a strict majority of their rows say so. Thresholds are inclusive. Empty input gives no rules.
    There is no limit on the number of tokens per URL or per rule.
    """
    votes = (
        labelled_urls.select("url", col("unwanted").cast("int")).dropna().groupBy("url")
    )
    urls = votes.agg((avg("unwanted") > 0.5).alias("unwanted"))
    urls = checkpoint(urls.withColumn("held", tokenize_url(col("url"))))
    n_unwanted, n_urls = urls.agg(count_if("unwanted"), F.count("*")).first()
    min_count = max(config.min_urls, config.min_support * n_unwanted, 1)
    if n_unwanted < min_count or (config.significance and n_unwanted == n_urls):
        return labelled_urls.sparkSession.createDataFrame([], _RULES_SCHEMA)

    postings = urls.select("url", "unwanted", explode("held").alias("key"))
    count_aggs = count_if("unwanted").alias("support"), F.count("*").alias("urls")
    frequent_tokens = checkpoint(
        postings.groupBy("key").agg(*count_aggs).where(col("support") >= min_count)
    )
    is_rule = _confidence() >= config.min_confidence
    single_rules = frequent_tokens.where(is_rule).select(
        array("key").alias("tokens"), "support", _confidence(), "key"
    )

    # A token that is already a rule by itself cannot be part of a longer minimal rule.
    rarest_first = sort_array(collect_list(struct("urls", "key")))["key"]
    transactions = join_lookup(
        postings, frequent_tokens.where(~is_rule), ["key"]
    ).groupBy("url", "unwanted")
    path_counts = (
        transactions.agg(rarest_first.alias("path")).groupBy("path").agg(*count_aggs)
    )
    bound = _ChernoffBound(n_unwanted / n_urls, postings, config.significance)
    multi_rules = _mine_multi_token_rules(
        path_counts, lambda size: max(min_count, bound.least_support(size)), config
    )
    rules = checkpoint(reduce(DataFrame.unionByName, multi_rules, single_rules))
    subsumed = _match_rules(rules.select(col("tokens").alias("held")), rules).where(
        F.size("tokens") < F.size("held")
    )
    minimal_rules = rules.join(
        subsumed.select(col("held").alias("tokens")).distinct(), "tokens", "left_anti"
    )
    return minimal_rules.where(bound.is_ruled_out())


class _ChernoffBound:
    """A significance test for rules based on the Chernoff bound, corrected for the number of possible rules.

    There are fewer than ``m ** k / k!`` combinations of k out of m tokens, and the ``1 / k!`` terms sum to less than 2.
    """

    def __init__(
        self, base_rate: float, postings: DataFrame, significance: float | None
    ) -> None:
        self._base_rate = base_rate
        self._per_rule = math.log(2 / significance) if significance else 0
        self._per_token = (
            math.log(max(postings.select("key").distinct().count(), 1))
            if significance
            else 0
        )

    def least_support(self, size: int) -> float:
        """Return the minimum support a rule of ``size`` tokens needs to be significant, even at 100% confidence."""
        return self._per_rule and (self._per_rule + size * self._per_token) / -math.log(
            self._base_rate
        )

    def is_ruled_out(self) -> Column:
        """Return a predicate that is true for statistically significant rules, i.e. where chance is ruled out."""
        if not self._per_rule:
            return lit(True)
        conf, rate = col("confidence"), self._base_rate
        kl_divergence = conf * log(conf / rate) + zeroifnull(
            (1 - conf) * log((1 - conf) / (1 - rate))
        )
        threshold = self._per_rule + F.size("tokens") * self._per_token
        return (conf > rate) & (col("support") / conf * kl_divergence >= threshold)


def classify_urls(
    pages: DataFrame, rule_list: Mapping[str, str] | DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    ``rule_list`` maps rules such as ``example.org/news/`` to allow or block. A rule matches its host and all subdomains
    by path prefix. The longest rule wins, with ties going to the longer host. If none matches, a URL is blocked when it
    contains all tokens of a rule in ``mined_rules``; the rule reported has the highest confidence, then support.
    A mapping is compiled into a single expression. Pass a long list as a DataFrame of ``rule`` and ``verdict``, which
    is joined instead.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. A URL that is null or
    has no ``://`` has an empty host and path, and is allowed. Long URLs are never truncated, and duplicate rows
    each get the verdict. Empty input gives empty output.
    """
    url = col("url")
    host = _ascii_lower(_extract_url_part(url, 1))
    matches = _match_rules(
        pages.select("url", tokenize_url(url).alias("held")), checkpoint(mined_rules)
    )
    best_matches = matches.groupBy("url").agg(
        F.max(struct("confidence", "support", "tokens")).alias("best")
    )
    pages, mined_col = left_join_as_struct(
        pages, checkpoint(best_matches.select("url", "best.*")), {"url": url}, few=True
    )

    pages = pages.withColumns({"host": host, "path": _extract_url_part(url, 2)})
    if isinstance(rule_list, DataFrame):
        join_keys = {"host": col("host"), "path": col("path")}
        pages, rule_col = left_join_as_struct(
            pages,
            _find_longest_matching_rules(
                pages.select(*join_keys).distinct(), rule_list
            ),
            join_keys,
            few=True,
        )
    else:
        pages = pages.withColumn(
            rule_col := temp_column_name(),
            _longest_matching_rule(col("host"), col("path"), rule_list),
        )
    rule = col(rule_col)
    output_columns = {
        "rule": rule["rule"],
        "verdict": coalesce(
            rule["verdict"], when(col(mined_col).isNull(), "allow").otherwise("block")
        ),
        "mined_rule": array_join(col(mined_col)["tokens"], " "),
        "confidence": col(mined_col)["confidence"],
    }
    return pages.withColumns(output_columns).drop(mined_col, rule_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _HOST_PATH_QUERY, group
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _confidence() -> Column:
    return (col("support") / col("urls")).alias("confidence")


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("support", "urls")]


def _mine_multi_token_rules(
    paths: DataFrame, min_count_fn: Callable[[int], float], config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield multi-token rules, including all minimal ones. Each is grown from its rarest token, which is its ``key``.

    The paths that follow a token prefix (``stem``) form its conditional pattern base. A base that is small enough is
    mined in a single task. For a larger one, Spark extends the prefix, splitting it into one base per next token.
    """
    n_wanted = col("urls") - col("support")
    is_rule = _confidence() >= config.min_confidence
    paths = paths.withColumn("stem", array().cast("array<string>"))
    for size in count(2):
        bases = checkpoint(_extend_prefixes(paths))
        base_sizes = bases.groupBy("stem").agg(
            F.sum(F.size("path")).alias("load"), F.sum(n_wanted).alias("stem_wanted")
        )
        oversized = checkpoint(base_sizes.where(col("load") > config.task_tokens))
        if oversized.isEmpty():
            yield _mine_conditional_bases(bases, min_count_fn, config.min_confidence)
            return
        bases = join_lookup(bases, oversized, ["stem"], "left")
        yield _mine_conditional_bases(
            bases.where(col("load").isNull()), min_count_fn, config.min_confidence
        )

        # A token that excludes none of the prefix's wanted URLs cannot be in a minimal rule with that prefix.
        postings = bases.where(col("load").isNotNull()).select(
            "*", posexplode("path").alias("place", "token")
        )
        extensions = postings.groupBy("stem", "stem_wanted", "token").agg(*_totals())
        extensions = checkpoint(
            extensions.where(
                (col("support") >= min_count_fn(size)) & (n_wanted < col("stem_wanted"))
            )
        )
        tokens = sort_array(array_append("stem", col("token"))).alias("tokens")
        yield extensions.where(is_rule).select(
            tokens, "support", _confidence(), col("stem")[0].alias("key")
        )
        candidates = extensions.where(
            ~is_rule & (col("support") >= min_count_fn(size + 1))
        )
        paths = _prune_paths(postings, candidates, config.min_confidence)


def _extend_prefixes(paths: DataFrame) -> DataFrame:
    """Extend each ``stem`` by each token of its ``path``, keep the more frequent tokens after it, and merge duplicates."""
    stem = array_append("stem", col("token")).alias("stem")
    path = F.slice("path", col("place") + 2, F.size("path")).alias("path")
    return (
        paths.select("*", posexplode("path").alias("place", "token"))
        .groupBy(stem, path)
        .agg(*_totals())
    )


def _prune_paths(
    postings: DataFrame, candidates: DataFrame, min_confidence: float
) -> DataFrame:
    """Restrict paths to the tokens in ``candidates`` and drop prefixes that cannot reach ``min_confidence``.

    The upper bound on confidence assumes a rule keeps the support of its best candidate token and matches only the
    wanted URLs that contain every candidate token.
    """
    filtered = join_lookup(
        postings, candidates.select("stem", "token"), ["stem", "token"], "left_semi"
    )
    ordered_path = sort_array(collect_list(struct("place", "token")))["token"].alias(
        "path"
    )
    paths = filtered.groupBy("stem", col("path").alias("whole"), "support", "urls").agg(
        ordered_path
    )
    prefix_stats = candidates.groupBy("stem").agg(
        F.count("*").alias("n_unsure"), F.max("support").alias("best")
    )
    paths = checkpoint(join_lookup(paths.drop("whole"), prefix_stats, ["stem"]))
    min_false_positives = when(
        F.size("path") == col("n_unsure"), col("urls") - col("support")
    ).otherwise(0)
    max_confidence = col("best") / (col("best") + F.sum(min_false_positives))
    bounds = paths.groupBy("stem", "best").agg(max_confidence.alias("ceiling"))
    return join_lookup(
        paths,
        bounds.where(col("ceiling") >= min_confidence).select("stem"),
        ["stem"],
        "left_semi",
    )


def _mine_conditional_bases(
    bases: DataFrame, min_count_fn: Callable[[int], float], min_confidence: float
) -> DataFrame:
    """Mine rules from each prefix's conditional pattern base, processing each base within a single task."""
    schema = to_arrow_schema(StructType.fromDDL(_RULES_SCHEMA))

    def mine_base(base: pa.Table) -> pa.Table:
        prefix = base["stem"][0].as_py()
        rules = [
            {
                "tokens": sorted([*prefix, *tokens]),
                "support": support,
                "confidence": confidence,
                "key": prefix[0],
            }
            for tokens, support, confidence in grow_rules(
                base, lambda n: min_count_fn(len(prefix) + n), min_confidence
            )
        ]
        return pa.Table.from_pylist(rules, schema)

    # The remaining rows are few but expensive to process, so repartition explicitly to preserve parallelism.
    partitioned = bases.select("stem", "path", "support", "urls").repartition(
        _get_shuffle_partitions(bases), "stem"
    )
    return partitioned.groupBy("stem").applyInArrow(mine_base, _RULES_SCHEMA)


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are all in its ``held`` array, using ``key`` to limit candidates."""
    candidates = join_lookup(df.withColumn("key", explode("held")), rules, ["key"])
    return candidates.where(F.size(array_except("tokens", "held")) == 0)


def _longest_matching_rule(
    host: Column, path: Column, rule_list: Mapping[str, str]
) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none matches."""
    if invalid_verdicts := set(rule_list.values()) - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {invalid_verdicts.pop()!r}")
    cases = []
    for rule in sorted(
        rule_list,
        key=lambda rule: (len(rule), len(rule.partition("/")[0])),
        reverse=True,
    ):
        rule_host, slash, rule_path = rule.partition("/")
        is_match = concat(lit("."), host).endswith(f".{rule_host}") & path.startswith(
            slash + rule_path
        )
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rule_list[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _find_longest_matching_rules(
    host_paths: DataFrame, rule_list: DataFrame
) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match.

    If duplicate rules conflict, block wins. Each host is joined on its domain suffixes, and its path only on the
    prefix lengths listed for that suffix.
    """
    rule_host = substring_index("rule", "/", 1)
    rule_path = substr("rule", length(rule_host) + 1)
    rules = rule_list.select(
        "rule", "verdict", rule_host.alias("suffix"), rule_path.alias("prefix")
    )
    rules = checkpoint(
        rules.where(col("rule").isNotNull() & col("verdict").isin("allow", "block"))
    )
    max_labels = rules.agg(F.max(F.size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    prefix_lengths = rules.select("suffix", length("prefix").alias("length")).distinct()
    candidates = join_lookup(
        host_paths.withColumn("suffix", explode(suffixes)), prefix_lengths, ["suffix"]
    )
    matches = join_lookup(
        candidates.withColumn("prefix", left("path", "length")),
        rules,
        ["suffix", "prefix"],
    )
    best_match = F.max(
        struct(length("rule"), length("suffix"), "verdict", "rule")
    ).alias("best")
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.verdict")
    )
