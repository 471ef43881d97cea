"""Partition a corpus into small buckets of passages so that identical windows always land in the same bucket.

A passage is the text of a run of consecutive windows with the same anchor. Both exact deduplicators use these steps:

1. Count anchors. Windows with a unique anchor (``lone``) occur only once, so their text is not shuffled.
2. Deduplicate identical passages with partial aggregation, so only the earliest is shuffled however many copies exist.
3. Bucket passages by anchor. Oversized buckets are split again using longer anchors. The longest anchor spans the
   whole window, which leaves one passage per bucket.
4. Run the deduplicator on each bucket to find the first occurrence of each window (``fresh``).
5. In each document, mark the windows that are neither unique nor first occurrences as repeats.

Hashes are only used for partitioning. Window equality is always checked on the content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    shiftright,
    sort_array,
    struct,
)

from pricesieve.llm.anchors import MAX_WINDOW, AnchorRuns, TextUnits, find_anchor_runs
from pricesieve.llm.arrays import find_true_ranges
from pricesieve.llm.rows import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    add_columns,
    left_join_to_documents,
    text_to_bytes,
    derive_from_groups,
    flat_map_batches,
    select_keyed_texts,
)
from pricesieve.llm.spans import merge_spans
from pricesieve.llm.workspace import Workspace
from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint

BUCKET_PASSAGES = 256

# ``starts`` holds every offset at which the passage occurs in its document, in ascending order.
_PASSAGES = "anchor long, anchor_offset int, passage binary, doc_id long, variant long, starts array<int>"
_FRESH = "doc_id long, variant long, start int, end int"

# Takes complete buckets of passages sorted by anchor; returns the ranges of first-occurrence window starts as columns.
FirstOccurrenceFinder = Callable[[pa.RecordBatch, int], Sequence]


class _Segmenter(NamedTuple):
    units: TextUnits
    window: int
    anchor: int

    def apply(self, texts: pa.Array) -> tuple[list[Sequence], AnchorRuns]:
        split_texts = [self.units.split(text) for text in texts.to_pylist()]
        return split_texts, find_anchor_runs(split_texts, *self)


def remove_repeats(
    docs: DataFrame,
    units: TextUnits,
    window: int,
    find_first_occurrences: FirstOccurrenceFinder,
    bucket_passages: int,
    names: Sequence[str],
) -> DataFrame:
    """Add three columns, named by ``names``: the text length, the repeated spans, and the remaining bytes."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window must hold 1 to {MAX_WINDOW} units")
    anchor_lengths = sorted(
        {max(1, window * percent // 100) for percent in (32, 84, 100)}
    )
    segmenter, *finer_segmenters = (
        _Segmenter(units, window, length) for length in anchor_lengths
    )
    texts = select_keyed_texts(docs, text_to_bytes()).where(col("doc_id").isNotNull())

    with Workspace(docs.sparkSession) as workspace:
        unique_runs = workspace.keep(
            "lone", _build_unique_run_bitmaps(texts, segmenter)
        )
        shared_passages = flat_map_batches(
            texts.join(unique_runs, list(DOCUMENT_KEY), "left"),
            _PASSAGES,
            partial(_extract_shared_passages, segmenter),
        )
        buckets = reduce(
            DataFrame.unionByName,
            _split_oversized_buckets(
                workspace, shared_passages, finer_segmenters, bucket_passages
            ),
        )
        ranges = derive_from_groups(
            buckets,
            "anchor",
            _FRESH,
            lambda batch: find_first_occurrences(batch, window),
        )
        first_occurrences = ranges.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct("start", "end")).alias("fresh")
        )
        retained_windows = checkpoint(
            unique_runs.join(
                workspace.keep("fresh", first_occurrences), list(DOCUMENT_KEY), "full"
            )
        )

    docs, match_col = left_join_to_documents(docs, retained_windows)
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in zip(names, ("long", SPANS_TYPE, "binary"), strict=True)
    )
    inputs = (
        text_to_bytes(),
        col("doc_id").isNotNull(),
        col(match_col)["lone"],
        col(match_col)["fresh"],
    )
    return add_columns(
        docs, schema, partial(_strip_repeated_spans, segmenter), *inputs
    ).drop(match_col)


def _build_unique_run_bitmaps(texts: DataFrame, cut: _Segmenter) -> DataFrame:
    """Build a per-document bitmap, in 64-bit words, of the runs whose anchor is unique in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> Sequence:
        _, runs = cut.apply(batch["text"])
        return (
            runs.anchor,
            batch["doc_id"].take(runs.text),
            batch["variant"].take(runs.text),
            runs.ordinal,
        )

    runs = flat_map_batches(
        texts, "anchor long, doc_id long, variant long, ordinal int", extract_anchors
    )
    anchor_counts = runs.groupBy("anchor").agg(
        count("*").alias("runs"), *(F.min(c).alias(c) for c in runs.columns[1:])
    )
    by_word = anchor_counts.where(col("runs") == 1).groupBy(
        *DOCUMENT_KEY, shiftright("ordinal", 6).alias("word")
    )
    bitmaps = by_word.agg(expr("bit_or(shiftleft(1L, ordinal % 64))").alias("bits"))
    return bitmaps.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("word", "bits")).alias("lone")
    )


def _filter_shared_runs(runs: AnchorRuns, lone: pa.ListArray) -> AnchorRuns:
    """Return the runs that are not marked as unique in their text's bitmap."""
    bitmap_sizes = np.bincount(runs.text, minlength=len(lone)) // 64 + 1
    bitmap_offsets = np.cumsum(bitmap_sizes) - bitmap_sizes
    word_indices, bits = (values.to_numpy() for values in lone.flatten().flatten())
    bitmap = np.zeros(bitmap_sizes.sum(), np.int64)
    bitmap[
        np.repeat(bitmap_offsets, lone.value_lengths().fill_null(0)) + word_indices
    ] = bits
    return runs.where(
        (bitmap[bitmap_offsets[runs.text] + runs.ordinal // 64] >> (runs.ordinal % 64))
        & 1
        == 0
    )


def _extract_passages(
    cut: _Segmenter, texts: Sequence[Sequence], runs: AnchorRuns
) -> dict[tuple[int, int, int, bytes], list[int]]:
    """Return the start offsets of each distinct passage, keyed by text index, anchor, anchor offset and content."""
    starts: dict[tuple[int, int, int, bytes], list[int]] = {}
    for text_idx, _, start, n_windows, anchor, offset in zip(
        *(values.tolist() for values in runs)
    ):
        passage = cut.units.join(
            texts[text_idx][start : start + n_windows + cut.window - 1]
        )
        starts.setdefault((text_idx, anchor, offset, passage), []).append(start)
    return starts


def _extract_shared_passages(cut: _Segmenter, batch: pa.RecordBatch) -> Sequence:
    texts, runs = cut.apply(batch["text"])
    doc_ids, variants = (batch[name].to_pylist() for name in DOCUMENT_KEY)
    passages = _extract_passages(cut, texts, _filter_shared_runs(runs, batch["lone"]))
    return list(
        zip(
            *(
                (*passage, doc_ids[text_idx], variants[text_idx], starts)
                for (text_idx, *passage), starts in passages.items()
            )
        )
    )


def _subdivide_passages(cut: _Segmenter, batch: pa.RecordBatch) -> Sequence:
    doc_ids, variants, parent_starts = (
        batch[name].to_pylist() for name in (*DOCUMENT_KEY, "starts")
    )
    rows = (
        (
            *passage,
            doc_ids[text_idx],
            variants[text_idx],
            [
                parent_start + start
                for parent_start in parent_starts[text_idx]
                for start in starts
            ],
        )
        for (text_idx, *passage), starts in _extract_passages(
            cut, *cut.apply(batch["passage"])
        ).items()
    )
    return list(zip(*rows))


def _split_oversized_buckets(
    workspace: Workspace,
    passages: DataFrame,
    finer_segmenters: Sequence[_Segmenter],
    max_bucket_size: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct passages that together cover every window, at most ``max_bucket_size`` per anchor."""
    passage_key = ("anchor", "anchor_offset", "passage")
    earliest = passages.groupBy(*passage_key).agg(
        F.min(struct(*DOCUMENT_KEY, "starts")).alias("first")
    )
    deduplicated = workspace.keep(
        f"passages{len(finer_segmenters)}", earliest.select(*passage_key, "first.*")
    )
    oversized = (
        checkpoint(
            deduplicated.groupBy("anchor").count().where(col("count") > max_bucket_size)
        )
        if finer_segmenters
        else None
    )
    if oversized is None or oversized.isEmpty():
        yield deduplicated
        return
    with_counts = join_lookup(deduplicated, oversized, ["anchor"], "left")
    yield with_counts.where(col("count").isNull()).drop("count")
    subdivided = flat_map_batches(
        with_counts.where(col("count").isNotNull()),
        _PASSAGES,
        partial(_subdivide_passages, finer_segmenters[0]),
    )
    subdivided = subdivided.groupBy(*passage_key, *DOCUMENT_KEY).agg(
        sort_array(flatten(collect_list("starts"))).alias("starts")
    )
    yield from _split_oversized_buckets(
        workspace, subdivided, finer_segmenters[1:], max_bucket_size
    )


def _strip_repeated_spans(
    cut: _Segmenter, raw: pa.Array, has_id: pa.Array, lone: pa.Array, fresh: pa.Array
) -> list[tuple]:
    """Return each text's length, the spans covered by its repeated windows, and the text with those spans removed."""
    texts, runs = cut.apply(raw)
    runs = _filter_shared_runs(runs, lone)
    runs = runs.where(has_id.to_numpy(zero_copy_only=False)[runs.text])
    repeat_masks = [np.zeros(len(text), bool) for text in texts]
    for text_idx, start, end in zip(
        runs.text.tolist(), runs.start.tolist(), (runs.start + runs.windows).tolist()
    ):
        repeat_masks[text_idx][start:end] = True
    text_indices = np.repeat(np.arange(len(texts)), fresh.value_lengths().fill_null(0))
    for text_idx, start, end in zip(
        text_indices.tolist(),
        *(values.to_numpy().tolist() for values in fresh.flatten().flatten()),
    ):
        repeat_masks[text_idx][start:end] = False

    results = []
    for text, mask in zip(raw.to_pylist(), repeat_masks):
        spans = merge_spans((find_true_ranges(mask) + [0, cut.window - 1]).tolist())
        results.append((len(mask), spans, cut.units.without(text, spans)))
    return results
