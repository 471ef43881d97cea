"""Mask personal identifiers (PII) and the terms that could disclose them.

Based on Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016). An
entity ``c`` has information content ``-log p(c)``, and its pointwise mutual information (PMI) with a term ``t`` is
``log p(c, t) / (p(c) p(t))``. The term's disclosure is PMI divided by information content: 0 if it is independent of
the entity, 1 if it never occurs without it. Probabilities are relative document frequencies over the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pricesieve.llm.identifiers import canonicalize_identifier, find_identifiers
from pricesieve.llm.rows import (
    DOCUMENT_KEY,
    LABELLED_SPANS_TYPE,
    add_columns,
    left_join_to_documents,
    flat_map_batches,
    select_keyed_texts,
    row_by_row,
    text_of,
)
from pricesieve.llm.spans import LabelledSpan, find_gaps, merge_spans, replace_spans
from pricesieve.llm.workspace import Workspace
from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint

_TERM = re.compile(r"\w+")
_EXPOSED = "entities array<string>, terms array<string>, masked array<string>"
# To limit skew, a document with more entity-term pairs than this is split into chunks that go to different tasks.
_PAIRS_PER_PIECE = 100_000
_SKETCH_BITS = 64


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected entities and disclosure thresholds for sanitisation.

    Entities are personal identifiers plus the ``protected`` words and phrases. A term co-occurs with an entity when
    both appear in the same document, at any distance. To avoid false positives from chance or duplicate texts, they
    must co-occur in at least ``min_settings`` documents with distinct term sets. To rule out near-duplicates, the mean
    pairwise weighted Jaccard similarity of those documents must not exceed ``max_overlap``. A term whose disclosure
    reaches ``generalise_at`` is replaced by its ``broader`` term, or else its class tag; at ``remove_at`` it is removed.
    """

    generalise_at: float = 0.85
    remove_at: float = 0.95
    min_settings: int = 3
    max_overlap: float = 0.7
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _protected_pattern(self) -> re.Pattern:
        longest_first = sorted(self.protected, key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)",
            re.IGNORECASE,
        )

    def mentions(self, text: str) -> list[LabelledSpan]:
        """Return the spans of all identifiers and protected phrases in the text."""
        protected_matches = (
            self._protected_pattern.finditer(text) if self.protected else ()
        )
        return [
            *find_identifiers(text),
            *(("protected", *match.span()) for match in protected_matches),
        ]

    def generalisation(self, term: str) -> str:
        """Return the replacement for a high-disclosure term: its broader term if configured, otherwise a class tag."""
        word_class = (
            "[NUMBER]" if term.isdigit() else "[NAME]" if term.istitle() else "[WORD]"
        )
        return self.broader.get(term.lower(), word_class)


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    finish: Callable[[str], str] = str,
) -> DataFrame:
    """Add the ``spans`` to mask, as code point offsets, and the ``sanitised_text``.

    Spans are ordered by kind, then start offset. The kinds are email, ip, card, phone and protected, which become
    tags like ``[EMAIL]``, followed by generalised and removed. A high-disclosure term is masked in every document,
    notably those that would disclose the entity without mentioning it.

    ``finish`` post-processes each sanitised text. Running it as a separate step would need a second Python worker
    per task, whose memory the executor retains.

    Null text has no spans and stays null. Texts are scanned in full regardless of length. Spans of different kinds
    may overlap, in which case they share one tag. Disclosure thresholds are inclusive. Every row counts as a document,
    even with a null id, and duplicate rows get the same result. Empty input produces empty output.
    """
    texts = select_keyed_texts(docs, text_of())
    with Workspace(docs.sparkSession) as workspace:
        exposed_docs = workspace.keep("exposed", _find_exposed_documents(texts, policy))
        risky_terms = _compute_disclosures(
            texts, exposed_docs, policy, least=policy.generalise_at
        )
        risky_terms = risky_terms.where(col("overlap") <= policy.max_overlap)
        risky_terms = workspace.keep(
            "revealing",
            risky_terms.groupBy("term").agg(F.max("disclosure").alias("disclosure")),
        )
        texts_to_scan = texts.limit(0) if risky_terms.isEmpty() else texts
        matched_terms = join_lookup(
            _explode_document_terms(texts_to_scan), risky_terms, ["term"]
        )
        terms_to_mask = checkpoint(
            matched_terms.groupBy(*DOCUMENT_KEY).agg(
                collect_set(struct("term", "disclosure")).alias("terms")
            )
        )

    docs, struct_col = left_join_to_documents(docs, terms_to_mask, few=True)
    sanitise_batch = row_by_row(
        lambda text, terms: _sanitise_text(text, terms or [], policy, finish)
    )
    text = when(col("text").isNotNull(), text_of())
    schema = f"spans {LABELLED_SPANS_TYPE}, sanitised_text string"
    return add_columns(
        docs, schema, sanitise_batch, text, col(struct_col)["terms"]
    ).drop(struct_col)


def compute_disclosures(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Compute the ``disclosure`` of each ``entity`` and ``term`` pair with enough support, for tuning thresholds."""
    texts = select_keyed_texts(docs, text_of())
    return _compute_disclosures(
        texts, checkpoint(_find_exposed_documents(texts, policy)), policy
    ).drop("overlap")


def _compute_disclosures(
    texts: DataFrame,
    exposed_docs: DataFrame,
    policy: SanitisationPolicy,
    least: float | None = None,
) -> DataFrame:
    """Compute disclosure scores for entity-term pairs, dropping those below ``least`` if it is given."""
    n_documents = float(texts.count())
    n_contexts = count_distinct("setting").alias("settings")
    has_min_support = col("settings") >= policy.min_settings
    mentions = exposed_docs.select(
        explode("entities").alias("entity"),
        _content_key(),
        xxhash64("terms").alias("setting"),
    )
    entities = (
        mentions.groupBy("entity")
        .agg(count("*").alias("n_entity"), n_contexts)
        .where(has_min_support)
        .drop("settings")
    )
    mention_counts = (
        join_lookup(mentions, entities, ["entity"])
        .groupBy("content", "setting", "entity", "n_entity")
        .count()
    )
    doc_entities = mention_counts.groupBy("content", "setting").agg(
        F.max("count").alias("copies"),
        collect_list(struct("entity", "n_entity")).alias("entities"),
    )
    doc_entities = checkpoint(
        doc_entities.withColumn("n_entity", array_max("entities.n_entity"))
    )

    def disclosure_score(count_col: str) -> Column:
        information_content = log(n_documents / col("n_entity"))
        pmi = information_content + log(col(count_col) / col("n_term"))
        return coalesce(try_divide(pmi, information_content), lit(0.0))

    def meets_threshold(count_col: str) -> Column:
        return lit(True) if least is None else disclosure_score(count_col) >= least

    # A term found only inside a mention counts towards ``n_both`` and ``n_term``, but not towards ``settings``.
    doc_terms = exposed_docs.select(_content_key(), "terms", "masked").dropDuplicates(
        ["content"]
    )
    doc_terms = doc_terms.join(doc_entities.select("content", "n_entity"), "content")
    exploded_terms = posexplode(concat("terms", "masked")).alias("place", "term")
    doc_terms = doc_terms.withColumn("n_free", size("terms")).select(
        "content", "n_entity", "n_free", exploded_terms
    )
    doc_terms = doc_terms.select(
        "content", "n_entity", "term", (col("place") < col("n_free")).alias("free")
    )
    term_support = doc_terms.groupBy("term").agg(count_if("free").alias("settings"))
    doc_terms = checkpoint(
        join_lookup(
            doc_terms,
            _count_document_frequencies(texts).join(term_support, "term"),
            ["term"],
        )
    )
    doc_entities = checkpoint(
        doc_entities.join(
            _compute_sketches(doc_terms.where("free"), n_documents), "content", "left"
        )
    )
    doc_terms = doc_terms.where(has_min_support)

    # Prune pairs that would miss the threshold even if the term were in all of the entity's documents. A term that
    # misses it for a document's most frequent entity misses it for all of them, so drop it before generating pairs.
    if least is not None and least > 0:
        doc_terms = doc_terms.where(
            col("n_term") <= col("n_entity") ** least * n_documents ** (1 - least) + 1
        )
    pairs = _in_pieces(doc_terms, doc_entities).select(
        "copies", "setting", "sketch", "terms", inline("entities")
    )
    pairs = pairs.select("*", inline("terms")).withColumn(
        "setting", when(col("free"), col("setting"))
    )
    counts = pairs.where(meets_threshold("n_entity")).groupBy(
        "entity", "term", "n_entity", "n_term"
    )
    counts = counts.agg(
        F.sum("copies").alias("n_both"), n_contexts, _mean_jaccard_similarity()
    ).where(has_min_support & meets_threshold("n_both"))
    return counts.select(
        "entity", "term", disclosure_score("n_both").alias("disclosure"), "overlap"
    )


def _compute_sketches(held: DataFrame, n_documents: float) -> DataFrame:
    """Compute a one-bit MinHash ``sketch`` per document, weighting each term in ``held`` by its information content.

    Beyond chance agreement, two documents' bits match in proportion to their weighted Jaccard similarity.
    """
    weighted_terms = held.withColumns(
        {"hashed": xxhash64("term"), "information": log(n_documents / col("n_term"))}
    )

    def build_bit_sql(i: int) -> str:
        exponential_draw = f"-ln((shiftrightunsigned(xxhash64(hashed, {i}), 11) + 1) / {2.0**53}D) / information"
        return f"shiftleft(xxhash64(min({exponential_draw})) & 1, {i})"

    sketch = expr(" | ".join(map(build_bit_sql, range(_SKETCH_BITS))))
    return (
        weighted_terms.where("information > 0")
        .groupBy("content")
        .agg(sketch.alias("sketch"))
    )


def _mean_jaccard_similarity() -> Column:
    """Estimate a group's mean pairwise weighted Jaccard similarity from the Hamming distances between its sketches."""
    bit_counts = expr(
        f"array({', '.join(f'double(sum(getbit(sketch, {i})))' for i in range(_SKETCH_BITS))})"
    )
    n = count("sketch").cast("double")
    mean_differing_pairs = (
        aggregate(bit_counts, lit(0.0), lambda acc, x: acc + x * (n - x)) / _SKETCH_BITS
    )
    return zeroifnull(1 - try_divide(4 * mean_differing_pairs, n * (n - 1))).alias(
        "overlap"
    )


def _content_key() -> Column:
    """Return the hash key used to group exposed documents with identical entities and terms."""
    return xxhash64("entities", "terms", size("terms"), "masked").alias("content")


def _in_pieces(held: DataFrame, named: DataFrame) -> DataFrame:
    """Chunk each document's terms (``held``) and join its entities (``named``), bounding the pairs per chunk."""
    chunk_counts = held.groupBy("content").count().join(named, "content")
    chunk_counts = chunk_counts.select(
        "content",
        ceil(col("count") * size("entities") / _PAIRS_PER_PIECE).alias("pieces"),
    )
    chunks = held.join(chunk_counts, "content").groupBy(
        "content", pmod(xxhash64("term"), "pieces").alias("piece")
    )
    chunks = chunks.agg(
        collect_list(struct("term", "n_term", "free")).alias("terms")
    ).join(named, "content")
    return chunks.repartition(
        int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "content",
        "piece",
    )


def _explode_document_terms(texts: DataFrame) -> DataFrame:
    """Return one row per document and distinct term."""

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        return (
            batch["doc_id"],
            batch["variant"],
            [list(_extract_terms(text)) for text in batch["text"].to_pylist()],
        )

    tokenized = flat_map_batches(
        texts, "doc_id long, variant long, terms array<string>", tokenize_batch
    )
    return tokenized.select(*DOCUMENT_KEY, explode("terms").alias("term"))


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the documents that contain each term."""

    def count_terms(batch: pa.RecordBatch) -> tuple:
        counts = Counter()
        for text in batch["text"].to_pylist():
            counts.update(_extract_terms(text))
        return list(counts), list(counts.values())

    partial_counts = flat_map_batches(
        texts.select("text"), "term string, n long", count_terms
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))


def _extract_terms(text: str) -> set[str]:
    return set(map(str.lower, _TERM.findall(text)))


def _find_terms_outside_mentions(
    text: str, mentions: Sequence[LabelledSpan]
) -> list[re.Match]:
    gaps = find_gaps(merge_spans(span[1:] for span in mentions), len(text))
    return [match for start, end in gaps for match in _TERM.finditer(text, start, end)]


def _find_exposed_documents(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """For each document with a mention, return ``entities``, ``terms`` outside mentions and other (``masked``) terms."""

    def build_row(text: str, mentions: Sequence[LabelledSpan]) -> tuple:
        entities = {
            canonicalize_identifier(kind, text[start:end])
            for kind, start, end in mentions
        }
        terms = {
            match[0].lower() for match in _find_terms_outside_mentions(text, mentions)
        }
        return sorted(entities), sorted(terms), sorted(_extract_terms(text) - terms)

    def scan_batch(batch: pa.RecordBatch) -> list:
        batch_texts = batch["text"].to_pylist()
        return list(
            zip(
                *(
                    build_row(text, mentions)
                    for text in batch_texts
                    if (mentions := policy.mentions(text))
                )
            )
        )

    return flat_map_batches(texts.select("text"), _EXPOSED, scan_batch)


def _sanitise_text(
    text: str | None,
    risky_terms: Sequence[dict],
    policy: SanitisationPolicy,
    finish: Callable[[str], str],
) -> tuple[list[LabelledSpan], str | None]:
    if not text:
        return [], text
    mention_spans = policy.mentions(text)
    replacements = [
        (start, end, f"[{kind.upper()}]") for kind, start, end in mention_spans
    ]
    disclosure_by_term = {entry["term"]: entry["disclosure"] for entry in risky_terms}
    term_spans = []
    for match in (
        _find_terms_outside_mentions(text, mention_spans) if disclosure_by_term else ()
    ):
        if (disclosure := disclosure_by_term.get(match[0].lower())) is not None:
            should_remove = disclosure >= policy.remove_at
            term_spans.append(
                ("removed" if should_remove else "generalised", *match.span())
            )
            replacements.append(
                (
                    *match.span(),
                    "[REMOVED]" if should_remove else policy.generalisation(match[0]),
                )
            )
    return mention_spans + sorted(term_spans), finish(replace_spans(text, replacements))
