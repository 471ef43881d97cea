"""An Aho-Corasick automaton that matches the word windows (n-grams) of many items, using under one state per item word.

Each word is encoded as one symbol, a byte of its hash. Instead of indexing the overlapping windows, the automaton
indexes each item's consecutive half-window blocks, since every window fully contains at least one. The few candidate
windows around a match are then verified against their 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricesieve.llm.arrays import chain
from pricesieve.llm.spans import Span

PATTERNS_SCHEMA = "blocks array<string>, windows array<long>"


def build_patterns(words: np.ndarray, window: int) -> tuple[list[str], np.ndarray]:
    """Build an item's ``PATTERNS_SCHEMA`` fields from its word hashes, which must be non-empty.

    An item no longer than one window becomes a single block.
    """
    length = min(window, len(words))
    block_size = length if length == len(words) else _half_window(window)
    encoded = _encode_as_string(words)
    blocks = [
        encoded[start : start + block_size]
        for start in range(0, len(words) - block_size + 1, block_size)
    ]
    return blocks, np.unique(
        _hash_windows(words, np.arange(len(words) - length + 1), length)
    )


class WindowAutomaton:
    """Window matcher built from a table with each item's ``item_id`` and ``PATTERNS_SCHEMA`` columns."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._window = window
        self._item_ids = items["item_id"].to_pylist()
        window_hashes = pc.list_flatten(items["windows"]).to_numpy()
        order = window_hashes.argsort()
        self._windows = window_hashes[order]
        self._owners = (
            pc.list_parent_indices(items["windows"]).to_numpy().astype(np.int32)[order]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for blocks in items["blocks"]:
            for block in blocks.as_py():
                self._automaton.add_word(block)
        self._automaton.make_automaton()

    @property
    def n_states(self) -> int:
        """The number of states in the automaton. Each state takes about 80 bytes."""
        return self._automaton.get_stats()["nodes_count"]

    def find(self, words: np.ndarray) -> tuple[list[Span], set[str]]:
        """Return the spans of matching windows in a text's word hashes, and the ids of the matched items."""
        spans, index_ranges = [], set()
        for length, starts in self._candidates(words):
            hashes = _hash_windows(words, starts, length)
            left, right = self._windows.searchsorted(
                hashes
            ), self._windows.searchsorted(hashes, "right")
            is_match = left < right
            spans += [(start, start + length) for start in starts[is_match].tolist()]
            index_ranges.update(zip(left[is_match].tolist(), right[is_match].tolist()))
        item_indices = {
            index
            for left, right in index_ranges
            for index in self._owners[left:right].tolist()
        }
        return spans, {self._item_ids[index] for index in item_indices} - {None}

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(length, starts)`` for the blocks matched in one scan and for the full windows containing them."""
        starts_by_length = defaultdict(list)
        for end_index, length in (
            self._automaton.iter(_encode_as_string(words)) if self._item_ids else ()
        ):
            starts_by_length[length].append(end_index + 1 - length)
        yield from (
            (length, np.array(starts)) for length, starts in starts_by_length.items()
        )
        if (block_size := _half_window(self._window)) in starts_by_length:
            window_starts = np.unique(
                np.subtract.outer(
                    starts_by_length[block_size],
                    np.arange(self._window - block_size + 1),
                )
            )
            yield self._window, window_starts[
                (window_starts >= 0) & (window_starts <= len(words) - self._window)
            ]


def _half_window(window: int) -> int:
    return (window + 1) // 2


def _encode_as_string(words: np.ndarray) -> str:
    return words.astype(np.uint8).tobytes().decode("latin-1")


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return reduce(chain, (words[starts + offset] for offset in range(length))).view(
        np.int64
    )
