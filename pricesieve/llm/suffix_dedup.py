"""Deduplicate byte substrings across a corpus using a bucketed suffix array.

Suffixes that could share a prefix are assigned to the same bucket (see ``passages``), where a deep-shallow
sort makes them adjacent. In each run of equal prefixes, all but the earliest occurrence are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricesieve.llm.anchors import BYTES
from pricesieve.llm.arrays import segment_offsets, find_true_ranges
from pricesieve.llm.passages import BUCKET_PASSAGES, remove_repeats
from pricesieve.llm.rows import text_of
from pricesieve.llm.suffix_sort import rank_suffixes


def remove_repeated_bytes(
    docs: DataFrame, *, length: int = 100, bucket_passages: int = BUCKET_PASSAGES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. Adds ``n_bytes``, ``removed`` (the
    maximal spans, as UTF-8 byte offsets), ``kept_bytes`` and ``kept_text``, in which partially removed characters
    become U+FFFD. ``bucket_passages`` limits the size of an indivisible unit of work and does not affect the result.

    Null text is treated as empty. Long texts are never truncated, and texts shorter than ``length`` are left unchanged.
    Rows with a null id are excluded from matching and left unchanged. Rows with the same id and text count as one
    document and all get its result; different texts with the same id are ordered by hash. Empty input gives empty
    output.
    """
    output_columns = ("n_bytes", "removed", "kept_bytes")
    result = remove_repeats(
        docs, BYTES, length, _find_first_occurrences, bucket_passages, output_columns
    )
    return result.withColumn("kept_text", text_of("kept_bytes"))


def _find_first_occurrences(buckets: pa.RecordBatch, length: int) -> Sequence:
    """Return the offset ranges of suffixes whose first ``length`` bytes do not start earlier in the corpus."""
    buckets = buckets.append_column("start", pc.list_element(buckets["starts"], 0))
    buckets = buckets.sort_by(
        [(name, "ascending") for name in ("doc_id", "variant", "start")]
    )
    # The separator keeps ranges of adjacent passages from merging. From here on, a smaller offset means earlier.
    data = b"\0".join(buckets["passage"].to_pylist())
    sizes = pc.binary_length(buckets["passage"]).to_numpy().astype(np.int64)
    passage_offsets = np.cumsum(sizes + 1) - sizes - 1

    suffix_counts = sizes - length + 1
    passage_ids = np.repeat(np.arange(len(sizes)), suffix_counts)
    local_offsets = segment_offsets(suffix_counts)
    suffix_starts = passage_offsets[passage_ids] + local_offsets
    _, anchor_ids = np.unique(buckets["anchor"].to_numpy(), return_inverse=True)
    anchor_offsets = buckets["anchor_offset"].to_numpy()[passage_ids] - local_offsets
    ranks = rank_suffixes(
        data, suffix_starts, anchor_ids[passage_ids] * length + anchor_offsets, length
    )

    earliest_starts = np.full(len(ranks), len(data))
    np.minimum.at(earliest_starts, ranks, suffix_starts)
    is_first = np.zeros(len(data), bool)
    is_first[earliest_starts[ranks]] = True
    starts, ends = find_true_ranges(is_first).T
    row_ids = passage_offsets.searchsorted(starts, "right") - 1
    doc_shifts = buckets["start"].to_numpy()[row_ids] - passage_offsets[row_ids]
    return (
        buckets["doc_id"].take(row_ids),
        buckets["variant"].take(row_ids),
        starts + doc_shifts,
        ends + doc_shifts,
    )
