"""Score document quality by comparing character-class and common-word distributions with language references.

Scoring uses only built-in, row-level expressions, so no text is shuffled and no Python runs on executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_prepend,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from pricesieve.functions.literals import typed_literal
from pricesieve.llm.rows import (
    ASCII_WHITESPACE,
    left_join_as_struct,
    temp_column_name,
    text_of,
    split_words,
)
from pricesieve.scratch import checkpoint

# Character groups in the order they are stripped from the text. The first is the most common and cheapest to match.
_CHARACTER_GROUPS = {
    "plain": f" {string.ascii_lowercase}",
    "blanks": ASCII_WHITESPACE,
    "letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "marks": r"""\p{Z}.,;:?'"()\-""",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    # Chinese, Japanese, Arabic and Indic punctuation.
    "other_marks": "、。，：；？「」（）،؛؟।",
    "symbols": "#*$%&|<>",
}
_N_CLASSES = 6
_REPEAT_WINDOW = 5
# Languages with at least this share of the corpus's words are candidates for every document, so there are at most 100.
_MAJOR_LANGUAGE_SHARE = 0.01
# A language label is treated as junk if its share of spaces and lowercase letters is this far below the corpus's.
_MAX_LETTER_DEFICIT = 0.2


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds that a document must meet to be kept.

    Distances are base-2 Jensen-Shannon distances, ranging from 0 to 1. Distance limits do not apply to texts with
    fewer than ``guard_words`` words. For longer texts, each limit is relaxed by ``noise_allowance`` times the
    divergence expected from sampling noise at that word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    class_distance: float = 0.2
    word_distance: float = 0.15
    guard_words: int = 20
    noise_allowance: float = 2.5


def language_references(
    docs: DataFrame,
    *,
    common_words: int = 8,
    min_words: int = 1000,
    min_texts: int = 10,
) -> DataFrame:
    """Compute the character-class shares, most common words and word shares of each qualifying ``lang`` in ``docs``.

    A language qualifies if it has at least ``min_words`` words and ``min_texts`` distinct texts, so that no document
    is its own reference, and its letter share is not far below the corpus's. Class shares are medians over documents,
    which makes them robust to junk. Common words contain only letters, with ties broken in lexicographic order. The
    last word share covers all other words.
    """
    texts = _select_non_empty_texts(docs.where(col("lang").isNotNull()), col("lang"))
    word_counts = (
        texts.select("lang", explode(split_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Rank non-alphabetic words last instead of filtering them out first, so that the totals can reuse this pass.
    is_alphabetic = col("word").rlike(r"^\p{L}+\z")
    rank_window = Window.partitionBy("lang").orderBy(
        desc("of_letters"), desc("count"), "word"
    )
    ranked = word_counts.withColumn("of_letters", is_alphabetic).withColumn(
        "rank", row_number().over(rank_window)
    )
    top_words = ranked.where((col("rank") <= common_words) & col("of_letters")).groupBy(
        "lang"
    )
    top_words = top_words.agg(
        sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    text_counts = texts.groupBy("lang").agg(
        count_distinct(xxhash64("text")).alias("n_texts")
    )
    languages = checkpoint(
        totals.join(text_counts, "lang")
        .join(_median_class_shares(texts), "lang")
        .join(top_words, "lang", "left")
    )
    letter_share = _merge_spaces_into_letters(col("class_shares"))[0]
    mean_letter_share = (
        languages.agg(F.sum(letter_share * col("n_texts")) / F.sum("n_texts")).first()[
            0
        ]
        or 0
    )
    has_enough_data = (
        (col("n_words") >= min_words)
        & (col("n_texts") >= min_texts)
        & col("top").isNotNull()
    )
    return languages.where(
        has_enough_data & (letter_share >= mean_letter_share - _MAX_LETTER_DEFICIT)
    ).select(
        "lang",
        "n_words",
        "class_shares",
        col("top.word").alias("common_words"),
        _normalize_counts(_append_remainder(col("top.count"), col("n_words"))).alias(
            "word_shares"
        ),
    )


def judge_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Add each text's counts, its distances from a language reference, and a ``kept`` flag.

    The counts are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in a five-word window that repeats in the text).
    ``base_failed`` is set for too few words or too many repeated words. Any other text is kept if ``class_distance``
    and ``word_distance`` are within limits for its own ``lang`` or, since labels can be wrong, for a major language.
    ``reference_lang`` is the first match, or else the nearest. ``references`` are computed from ``docs`` by default.

    If ``lang`` is null or has no reference, there is no word distribution to compare with, so the text is also kept
    if its character classes alone are within the limit of the corpus fallback, with spaces counted as letters.

    Null or blank texts have no words and fail. Texts are never truncated. If there are no references, the distances
    are null. Distance limits are inclusive. Each row is scored independently, regardless of its id. Empty input
    produces empty output.
    """
    references = checkpoint(
        language_references(docs) if references is None else references
    )
    fallback_shares = _fallback_class_shares(docs, references)
    docs, reference_col = left_join_as_struct(
        docs, references.withColumn("key", col("lang")), {"key": col("lang")}, few=True
    )
    other_references = F.filter(
        _major_language_references(references),
        lambda reference: ~reference["lang"].eqNullSafe(col("lang")),
    )
    candidates = array_compact(array_prepend(other_references, col(reference_col)))
    fallback = when(col(reference_col).isNull(), fallback_shares)

    metrics_col = temp_column_name()
    metrics = _let(
        text_of(),
        lambda text: _let(
            split_words(text),
            lambda words: _compute_metrics(text, words, candidates, fallback, limits),
        ),
    )
    # Filters cannot be pushed down through a generator, so the metrics are evaluated only once.
    docs = docs.withColumn(metrics_col, explode(array(metrics)))
    counts = col(metrics_col)["counts"]
    fit = col(metrics_col)["fit"]
    too_repetitive = (
        100 * counts["n_repeat_words"] > limits.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < limits.min_words) | too_repetitive
    output_columns = {
        **{
            name: counts[name]
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        },
        "base_failed": base_failed,
        "kept": ~base_failed
        & ((fit["excess"] <= 1) | col(metrics_col)["fits_fallback"]),
        **{
            name: fit[name]
            for name in ("reference_lang", "class_distance", "word_distance")
        },
    }
    return docs.withColumns(output_columns).drop(reference_col, metrics_col)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _select_non_empty_texts(docs: DataFrame, lang: Column) -> DataFrame:
    return docs.where(octet_length("text") > 0).select(
        lang.alias("lang"), text_of().alias("text")
    )


def _fallback_class_shares(docs: DataFrame, references: DataFrame) -> Column:
    """Return the class shares of the largest language, or the medians over all texts if there are no references."""
    fallback_row = (
        references.orderBy(desc("n_words"), "lang").first()
        or _median_class_shares(_select_non_empty_texts(docs, lit(""))).first()
    )
    return typed_literal(fallback_row and fallback_row["class_shares"], "array<double>")


def _merge_spaces_into_letters(shares: Column) -> Column:
    """Merge the space share into the letter share, since some scripts do not use spaces."""
    return array(shares[0] + shares[1], *(shares[idx] for idx in range(2, _N_CLASSES)))


def _median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute the median share of each character class per language, using a histogram of bounded size."""
    text_shares = _let(
        _count_character_groups(col("text")),
        lambda group_counts: _normalize_counts(_count_character_classes(group_counts)),
    )
    shares = texts.select("lang", posexplode(text_shares).alias("class", "share"))
    histogram = shares.groupBy(
        "lang", "class", rint(col("share") * 1000).alias("share")
    ).count()
    class_window = Window.partitionBy("lang", "class")
    reaches_median = 2 * F.sum("count").over(class_window.orderBy("share")) >= F.sum(
        "count"
    ).over(class_window)
    upper_half = histogram.withColumn("past_half", reaches_median).where("past_half")
    medians = upper_half.groupBy("lang", "class").agg(F.min("share").alias("share"))
    sorted_by_class = sort_array(collect_list(struct("class", "share")))
    return (
        medians.groupBy("lang")
        .agg(sorted_by_class["share"].alias("medians"))
        .select("lang", _normalize_counts(col("medians")).alias("class_shares"))
    )


def _major_language_references(references: DataFrame) -> Column:
    """Return the major languages' references as an array literal, sorted by descending word count."""
    total_words = references.agg(F.sum("n_words")).first()[0] or 0
    major_languages = references.where(
        col("n_words") >= total_words * _MAJOR_LANGUAGE_SHARE
    )
    sorted_by_size = sort_array(
        collect_list(struct(-col("n_words"), struct("*").alias("reference")))
    )
    return from_json(
        lit(major_languages.agg(to_json(sorted_by_size["reference"])).first()[0]),
        ArrayType(references.schema),
    )


def _compute_metrics(
    text: Column,
    words: Column,
    references: Column,
    fallback: Column,
    limits: QualityLimits,
) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )

    def build_metrics(group_counts: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": group_counts["all"]
            - group_counts["spaces"]
            - group_counts["blanks"],
            "n_symbols": group_counts["symbols"],
            "n_dup_lines": _let(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        class_counts = _count_character_classes(group_counts)
        fallback_shares = _merge_spaces_into_letters(fallback)
        distance = _jensen_shannon_distance(
            _let(_normalize_counts(class_counts), _merge_spaces_into_letters),
            fallback_shares,
        )
        is_within_limit = distance <= _distance_threshold(
            limits.class_distance, fallback_shares, words, limits
        )
        fit_fields = {
            "fit": _find_best_reference(class_counts, words, references, limits),
            "fits_fallback": fallback.isNotNull() & is_within_limit,
        }
        return _struct(
            {
                "counts": _struct(
                    {name: count.cast("long") for name, count in counts.items()}
                ),
                **fit_fields,
            }
        )

    return _let(_count_character_groups(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Only windows with matching hashes are compared as strings."""
    last_start = size(words) - _REPEAT_WINDOW

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_candidate_starts(hashes: Column) -> Column:
        packed = transform(
            hashes, lambda window_hash, start: shiftleft(window_hash, 32) + start
        )
        duplicates = _filter_duplicate_keys(packed, lambda entry: shiftright(entry, 32))
        return transform(duplicates, lambda entry: entry.bitwiseAND(0xFFFFFFFF))

    def verify_candidates(starts: Column) -> Column:
        window_texts = transform(
            starts,
            lambda start: struct(
                concat_ws(" ", *get_window(start)).alias("text"), start.alias("at")
            ),
        )
        return sort_array(
            _filter_duplicate_keys(window_texts, lambda entry: entry["text"])["at"]
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, idx: get(starts, idx + 1) - start)
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(_REPEAT_WINDOW))))

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            _let(verify_candidates(find_candidate_starts(hashes)), count_covered_words)
        )

    hashes = transform(
        sequence(lit(0), last_start), lambda start: xxhash64(*get_window(start))
    )
    return when(last_start > 0, _let(hashes, count_from_hashes)).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort primarily by that key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, idx: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, idx - 1)), key(get(sorted_entries, idx + 1))
            )

        return F.filter(sorted_entries, has_duplicate)

    return _let(sort_array(entries), filter_adjacent_duplicates)


def _count_character_classes(group_counts: Column) -> Column:
    """Return counts of spaces, lowercase and caseless letters, punctuation, uppercase letters, digits and the rest."""
    letters = group_counts["plain"] - group_counts["spaces"] + group_counts["letters"]
    punctuation = (
        group_counts["blanks"] + group_counts["marks"] + group_counts["other_marks"]
    )
    others = group_counts["symbols"] + group_counts["rest"]
    return array(
        group_counts["spaces"],
        letters,
        punctuation,
        group_counts["capitals"],
        group_counts["digits"],
        others,
    )


def _count_character_groups(text: Column) -> Column:
    """Return a struct of character counts per group, plus ``rest`` (unmatched), ``all`` (total) and ``spaces``.

    Groups are stripped one at a time, so later patterns only scan the few characters that remain.
    """

    def compute_remaining_lengths(remaining: Column, groups: list[str]) -> Column:
        def strip_next_group(remaining: Column) -> Column:
            tail_lengths = compute_remaining_lengths(
                regexp_replace(remaining, f"[{groups[0]}]+", ""), groups[1:]
            )
            return array_prepend(tail_lengths, length(remaining))

        return _let(remaining, strip_next_group) if groups else array(length(remaining))

    def build_counts(lengths: Column) -> Column:
        group_counts = {
            group: lengths[idx] - lengths[idx + 1]
            for idx, group in enumerate(_CHARACTER_GROUPS)
        }
        spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        return _struct(
            {
                **group_counts,
                "rest": lengths[len(group_counts)],
                "all": lengths[0],
                "spaces": spaces,
            }
        )

    return _let(
        compute_remaining_lengths(text, list(_CHARACTER_GROUPS.values())), build_counts
    )


def _count_common_words(words: Column, common_words: Column) -> Column:
    def filter_common_words(max_length: Column) -> Column:
        return F.filter(
            words,
            lambda word: (octet_length(word) <= max_length)
            & array_contains(common_words, word),
        )

    def count_occurrences(matches: Column) -> Column:
        return transform(
            common_words, lambda word: size(matches) - size(array_remove(matches, word))
        )

    matches = _let(
        array_max(transform(common_words, octet_length)), filter_common_words
    )
    return _append_remainder(_let(matches, count_occurrences), size(words))


def _distance_threshold(
    limit: float, shares: Column, words: Column, limits: QualityLimits
) -> Column:
    sampling_noise = (size(shares) - 1) / (
        8 * math.log(2) * greatest(size(words), lit(1))
    )
    adjusted_limit = sqrt(limit**2 + limits.noise_allowance * sampling_noise)
    return when(size(words) >= limits.guard_words, adjusted_limit).otherwise(math.inf)


def _find_best_reference(
    class_counts: Column, words: Column, references: Column, limits: QualityLimits
) -> Column:
    """Return the first reference within limits, or else the nearest. ``excess`` is the larger distance-to-limit ratio."""
    get_threshold = partial(_distance_threshold, words=words, limits=limits)

    def build_result(excess: Column, lang: Column, distances: Column) -> Column:
        fields = {
            "reference_lang": lang,
            "class_distance": distances[0],
            "word_distance": distances[1],
        }
        return _struct({"excess": excess, **fields})

    def score_reference(reference: Column) -> Column:
        class_shares = reference["class_shares"]
        word_shares = reference["word_shares"]
        doc_word_shares = _let(
            _count_common_words(words, reference["common_words"]), _normalize_counts
        )
        distances = array(
            _jensen_shannon_distance(_normalize_counts(class_counts), class_shares),
            _jensen_shannon_distance(doc_word_shares, word_shares),
        )
        thresholds = array(
            get_threshold(limits.class_distance, class_shares),
            get_threshold(limits.word_distance, word_shares),
        )

        def score_distances(distances: Column) -> Column:
            ratios = zip_with(
                distances,
                thresholds,
                lambda distance, threshold: try_divide(distance, threshold),
            )
            return build_result(array_max(ratios), reference["lang"], distances)

        return _let(distances, score_distances)

    def update_best(best: Column, reference: Column) -> Column:
        return when(best["excess"] <= 1, best).otherwise(
            least(best, score_reference(reference))
        )

    initial_result = build_result(
        lit(math.inf), lit(None).cast("string"), lit(None).cast("array<double>")
    )
    return aggregate(references, initial_result, update_best)


def _struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays."""

    def kl_term(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return _let(
        greatest(_array_sum(counts), lit(1.0)),
        lambda total: transform(counts, lambda count: count / total),
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return _let(
        counts.cast("array<double>"),
        lambda counts: array_append(counts, total - _array_sum(counts)),
    )
