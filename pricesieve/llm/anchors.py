"""Content-defined chunking of texts into runs of windows, so that identical windows can be co-partitioned.

A window's anchor (minimizer) is its ``anchor_size``-gram with the lowest hash (Schleimer et al., "Winnowing",
2003). Identical windows have the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from pricesieve.llm.arrays import (
    chain,
    segment_offsets,
    mix64,
    sliding_reduce,
    word_hashes,
)
from pricesieve.llm.spans import Span, find_gaps

# Anchors are computed in cache-sized blocks. The low bits of each sort key hold the hash's position in the block.
_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
MAX_WINDOW = 1 << 19


class TextUnits(NamedTuple):
    """A tokenisation scheme: functions to split text into units, join them, encode them as integers and remove spans."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]
    without: Callable[[bytes, Sequence[Span]], bytes]


def _remove_byte_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    return b"".join(text[start:end] for start, end in find_gaps(spans, len(text)))


def _remove_word_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove the words in ``spans`` along with their trailing whitespace. All other whitespace is preserved."""
    starts = (
        [*(word.start() for word in re.finditer(rb"\S+", text)), len(text)]
        if spans
        else []
    )
    return _remove_byte_spans(
        text, [(starts[first], starts[end]) for first, end in spans]
    )


BYTES = TextUnits(
    bytes, bytes, lambda text: np.frombuffer(text, np.uint8), _remove_byte_spans
)
WORDS = TextUnits(bytes.split, b" ".join, word_hashes, _remove_word_spans)


class AnchorRuns(NamedTuple):
    """Maximal runs of windows sharing an anchor, in text order. Positions are in units from the start of the text."""

    text: np.ndarray
    ordinal: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_offset: np.ndarray

    def where(self, mask: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(values[mask] for values in self))


def find_anchor_runs(
    texts: Sequence[Sequence], units: TextUnits, window_size: int, anchor_size: int
) -> AnchorRuns:
    """Find the anchor runs in a batch of tokenised texts. Each text's runs are independent of the rest of the batch."""
    lengths = np.array([len(text) for text in texts])
    if lengths.max(initial=0) < window_size:
        return AnchorRuns(*[np.empty(0, np.int64)] * len(AnchorRuns._fields))
    text_ends = np.cumsum(lengths)
    text_starts = text_ends - lengths
    changes, positions, hashes = _find_anchor_changes(
        np.concatenate([units.codes(text) for text in texts]), window_size, anchor_size
    )

    starts = np.union1d(changes, text_starts[lengths >= window_size])
    text_idx = text_ends.searchsorted(starts, "right")
    n_windows = (
        np.minimum(
            np.append(starts[1:], text_ends[-1]), text_ends[text_idx] - window_size + 1
        )
        - starts
    )
    starts, text_idx, n_windows = (
        values[n_windows > 0] for values in (starts, text_idx, n_windows)
    )
    change_idx = changes.searchsorted(starts, "right") - 1
    ordinals = segment_offsets(np.bincount(text_idx))
    return AnchorRuns(
        text_idx,
        ordinals,
        starts - text_starts[text_idx],
        n_windows,
        hashes[change_idx],
        positions[change_idx] - starts,
    )


def _find_anchor_changes(
    codes: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of the windows where the anchor changes, and the position and hash of each new anchor."""
    results, previous_position = [], -1
    for block_start in range(0, len(codes) - window_size + 1, _BLOCK):
        hashes = sliding_reduce(
            mix64(codes[block_start : block_start + _BLOCK + window_size - 1]),
            anchor_size,
            chain,
        )
        sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            sliding_reduce(sort_keys, window_size - anchor_size + 1, np.minimum)
            & _POSITION_MASK
        ).view(np.int64)
        changes = np.flatnonzero(
            np.diff(positions, prepend=previous_position - block_start)
        )
        results.append(
            (
                changes + block_start,
                positions[changes] + block_start,
                hashes[positions[changes]].view(np.int64),
            )
        )
        previous_position = positions[-1] + block_start
    return tuple(np.concatenate(values) for values in zip(*results))
