"""Utilities for half-open ``[start, end)`` text spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

Span = tuple[int, int]
LabelledSpan = tuple[str, int, int]


def merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    """Merge overlapping and adjacent spans, returning them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_gaps(spans: Iterable[Span], length: int) -> Iterator[Span]:
    """Yield the ranges in ``[0, length)`` not covered by ``spans``, which must be sorted and disjoint."""
    prev_end = 0
    for start, end in [*spans, (length, length)]:
        if start > prev_end:
            yield prev_end, start
        prev_end = end


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace spans in the text. Overlapping spans are merged and use the earliest, then longest, span's replacement."""
    parts, prev_end = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda edit: (edit[0], -edit[1])
    ):
        if start >= prev_end:
            parts += [text[prev_end:start], replacement]
        prev_end = max(prev_end, end)
    return "".join([*parts, text[prev_end:]])
