"""Detect benchmark contamination in a corpus using a word-level Aho-Corasick automaton over all benchmark items."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    regexp_count,
    sha2,
    xxhash64,
)

from pricesieve.llm.arrays import word_hashes
from pricesieve.llm.rows import (
    SPANS_TYPE,
    add_columns,
    left_join_as_struct,
    row_by_row,
    text_of,
)
from pricesieve.llm.spans import merge_spans
from pricesieve.llm.window_automaton import (
    PATTERNS_SCHEMA,
    WindowAutomaton,
    build_patterns,
)
from pricesieve.scratch import checkpoint

# A word is a run of ASCII alphanumeric or non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

# About 40 MB of benchmark text.
MAX_AUTOMATON_WORDS = 7_000_000

_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
_HITS_SCHEMA = f"struct<item_ids: array<string>, word_spans: {SPANS_TYPE}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Flag the words in each document that are part of a ``window``-word n-gram from a benchmark item.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and an answer. A field shorter
    than ``window`` is a single n-gram. Matching ignores ASCII case, punctuation and whitespace. Adds ``n_words``,
    ``n_hit``, ``item_ids`` (sorted as strings), the hits as ``word_spans`` and as ``spans`` (code point offsets into
    the original text), and ``contaminated``.

    Each text is scanned once, without a shuffle, unless the benchmark exceeds ``automaton_words`` (each word uses about
    60 bytes of worker memory). It is then sharded across several automata, one scan each, with identical results. Only
    the hits are checkpointed between scans, never the texts.

    Texts that are null or contain no words have no hits, and such fields produce no n-grams. Texts are never truncated.
    Overlapping hits count each word once, and a shared n-gram is attributed to every item containing it. Items are
    deduplicated; those with a null id still match but are not listed. Rows are scanned independently, regardless of id.
    An empty benchmark flags nothing, and empty input produces empty output.
    """
    texts = explode(array(*map(text_of, fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).distinct()
    items = items.withColumn("n_words", regexp_count("text", lit(_WORD.pattern))).where(
        "n_words > 0"
    )
    extract_patterns = row_by_row(
        lambda text: build_patterns(_hash_normalized_words(text), window)
    )
    items = add_columns(
        items, PATTERNS_SCHEMA, extract_patterns, col("text").cast("binary")
    )
    items = checkpoint(
        items.withColumn("lot", xxhash64("item_id", "text")).drop("text")
    )
    n_shards = max(
        1, math.ceil((items.agg(F.sum("n_words")).first()[0] or 0) / automaton_words)
    )

    shard_id = pmod("lot", lit(n_shards))
    *other_shards, last_shard = (items.where(shard_id == i) for i in range(n_shards))
    if not other_shards:
        return _scan_documents(docs, last_shard, window)
    docs, hits_col = left_join_as_struct(
        docs,
        _find_hits_by_digest(docs, other_shards, window),
        {"digest": _text_digest()},
        few=True,
    )
    return _scan_documents(docs, last_shard, window, hits_col).drop(hits_col)


def _scan_documents(
    docs: DataFrame, items: DataFrame, window: int, prior_hits_col: str | None = None
) -> DataFrame:
    """Scan ``docs`` with an automaton built from ``items`` and add the results, merged with any in ``prior_hits_col``."""
    automaton = docs.sparkSession.sparkContext.broadcast(
        WindowAutomaton(items.toArrow(), window)
    )
    scan = row_by_row(lambda text, prior_hits: _scan(automaton.value, text, prior_hits))
    prior_hits = col(prior_hits_col) if prior_hits_col else lit(None).cast(_HITS_SCHEMA)
    scanned_df = add_columns(
        docs, _FINDINGS_SCHEMA, scan, text_of().cast("binary"), prior_hits
    )
    return scanned_df.withColumn("contaminated", col("n_hit") > 0)


def _text_digest() -> Column:
    return sha2(text_of(), 256)


def _find_hits_by_digest(
    docs: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Aggregate hits from all ``shards`` by the ``digest`` of each contaminated text, deduplicating within each shard."""
    columns = ("item_ids", "word_spans")

    def scan_shard(items: DataFrame) -> DataFrame:
        contaminated_df = _scan_documents(docs.select("text"), items, window).where(
            "contaminated"
        )
        return checkpoint(
            contaminated_df.select(_text_digest().alias("digest"), *columns).distinct()
        )

    by_digest = reduce(DataFrame.union, map(scan_shard, shards)).groupBy("digest")
    return by_digest.agg(*(flatten(collect_list(name)).alias(name) for name in columns))


def _hash_normalized_words(text: bytes) -> np.ndarray:
    return word_hashes(text.translate(_BYTE_NORMALIZATION_TABLE).split())


def _scan(automaton: WindowAutomaton, text: bytes, prior_hits: dict | None) -> tuple:
    words = _hash_normalized_words(text)
    hits, item_ids = automaton.find(words)
    if prior_hits:
        hits += [(span["start"], span["end"]) for span in prior_hits["word_spans"]]
        item_ids.update(prior_hits["item_ids"])
    hits = merge_spans(hits)
    word_offsets = (
        [word.span() for word in _WORD.finditer(text.decode())] if hits else []
    )
    spans = [(word_offsets[start][0], word_offsets[end - 1][1]) for start, end in hits]
    return (
        len(words),
        sum(end - start for start, end in hits),
        sorted(item_ids),
        hits,
        spans,
    )
