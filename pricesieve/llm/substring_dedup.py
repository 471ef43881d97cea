"""Deduplicate word sequences across documents using relative Lempel-Ziv parsing.

Based on Kuruppu et al., "Relative Lempel-Ziv Compression of Genomes" (2010). The reference is the entire preceding
corpus, split into blocks. Any block that could yield a long factor for a passage shares its anchor and hence its
bucket (see ``passages``). Each passage is factorized greedily against those blocks, then added to the reference.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricesieve.llm.anchors import WORDS
from pricesieve.llm.passages import BUCKET_PASSAGES, remove_repeats
from pricesieve.llm.spans import Span, find_gaps, merge_spans


def remove_repeated_words(
    docs: DataFrame, *, window: int = 50, bucket_passages: int = BUCKET_PASSAGES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within a document are ignored. Adds ``n_words``, ``removed`` (the maximal spans, as word offsets)
    and ``kept_text`` (the remaining words with their whitespace). ``bucket_passages`` limits the size of an
    indivisible unit of work and does not affect the result.

    Null text has no words. Long texts are never truncated, and texts shorter than one window are left unchanged.
    Rows with a null id are excluded from matching and left unchanged. Rows with the same id and text count as one
    document and all get its result; different texts with the same id are ordered by hash. Empty input gives empty
    output.
    """
    output_columns = ("n_words", "removed", "kept_text")
    result = remove_repeats(
        docs, WORDS, window, _find_unmatched_windows, bucket_passages, output_columns
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))


class ReferenceBlocks:
    """A sorted suffix index over text blocks, in which each word is encoded as one character."""

    def __init__(self) -> None:
        self._suffixes: list[str] = []

    def add(self, block: str) -> None:
        """Add a block to the index. Matches never cross block boundaries."""
        for start in range(len(block)):
            insort(self._suffixes, block[start:])

    def factors(self, text: str) -> Iterator[Span]:
        """Parse ``text`` greedily from left to right, yielding the longest match in any block. Skips unknown words."""
        start = 0
        while self._suffixes and start < len(text):
            length = self._longest_match(text[start:])
            if length:
                yield start, start + length
            start += max(length, 1)

    def matched_windows(self, text: str, window: int) -> list[Span]:
        """Return the ranges of start offsets of all windows of ``text`` that occur in some block.

        A matching window either lies within one long factor or straddles two: a factor that starts inside the window
        is greedy, so it extends at least to the window's end.
        """
        factors = list(self.factors(text))
        matched = [
            (start, end - window + 1) for start, end in factors if end - start >= window
        ]
        for (left_start, boundary), (_, right_end) in pairwise(factors):
            straddling = range(
                max(left_start, boundary - window + 1),
                min(boundary, right_end - window + 1),
            )
            matched += [
                (start, start + 1)
                for start in straddling
                if self._holds(text[start : start + window])
            ]
        return merge_spans(matched)

    def _longest_match(self, text: str) -> int:
        index = bisect_left(self._suffixes, text)
        return max(
            len(commonprefix([text, suffix]))
            for suffix in self._suffixes[max(index - 1, 0) : index + 1]
        )

    def _holds(self, text: str) -> bool:
        index = bisect_left(self._suffixes, text)
        return index < len(self._suffixes) and self._suffixes[index].startswith(text)


def _find_unmatched_windows(buckets: pa.RecordBatch, window: int) -> Sequence:
    columns = (
        buckets[name].to_pylist()
        for name in ("anchor", "doc_id", "variant", "passage", "starts")
    )
    by_anchor = groupby(sorted(zip(*columns)), itemgetter(0))
    return list(
        zip(*(row for _, bucket in by_anchor for row in _parse_bucket(bucket, window)))
    )


def _parse_bucket(
    bucket: Iterator[tuple], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Parse each document's passages against those of all preceding documents."""
    reference = ReferenceBlocks()
    word_to_char = defaultdict(map(chr, count()).__next__)
    pending_blocks: list[str] = []
    for doc_key, passages in groupby(bucket, itemgetter(1, 2)):
        while pending_blocks:
            reference.add(pending_blocks.pop())
        for *_, passage, offsets in passages:
            text = "".join(map(word_to_char.__getitem__, passage.split()))
            pending_blocks.append(text)
            for start, end in find_gaps(
                reference.matched_windows(text, window), len(text) - window + 1
            ):
                yield from (
                    (*doc_key, offset + start, offset + end) for offset in offsets
                )
