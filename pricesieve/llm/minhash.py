"""Shingling, MinHash signatures and LSH banding.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each
bin. Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in a per-bin probe
sequence shared by all documents. Two sets then match in a bin with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np

from pricesieve.llm.arrays import chain, mix64, sliding_reduce, word_hashes

BAND_BINS = 6

# Limits on the number of signatures and densification probes held in memory at once.
_SET_BATCH_SIZE = 512
_PROBE_BATCH_SIZE = 1 << 15


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes, ignoring ASCII case. A text shorter than ``words`` is one shingle."""
    hashes = word_hashes(text.lower().split())
    shingles = np.sort(mix64(sliding_reduce(hashes, min(words, len(hashes)), chain)))
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def bands_needed(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at ``similarity``."""
    return (
        1
        if similarity == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_BINS)))
    )


def compute_signatures(shingle_sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Return a densified MinHash signature of ``n_bins`` values for each set. All sets must be non-empty."""
    hashes = np.concatenate(shingle_sets)
    bin_indices = np.repeat(
        np.arange(len(shingle_sets)) * n_bins,
        [len(shingles) for shingles in shingle_sets],
    ) + (hashes % n_bins).astype(int)
    min_hashes = np.full(len(shingle_sets) * n_bins, np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, bin_indices, hashes)
    filled = np.zeros(len(min_hashes), bool)
    filled[bin_indices] = True

    empty_bins = np.flatnonzero(~filled)
    n_attempts = 0
    while len(empty_bins):
        attempts = np.arange(
            n_attempts,
            n_attempts + np.clip(_PROBE_BATCH_SIZE // len(empty_bins), 1, n_bins),
        )
        probes = (
            mix64(np.arange(n_bins)[:, None] + attempts * n_bins) % n_bins
        ).astype(int)
        probed_bins = (empty_bins - empty_bins % n_bins)[:, None] + probes[
            empty_bins % n_bins
        ]
        source_bins = probed_bins[
            np.arange(len(empty_bins)), filled[probed_bins].argmax(axis=1)
        ]
        min_hashes[empty_bins] = min_hashes[source_bins]
        empty_bins = empty_bins[~filled[source_bins]]
        n_attempts = n_attempts + len(attempts)
    return min_hashes.reshape(len(shingle_sets), n_bins)


def band_buckets(shingle_sets: Sequence[np.ndarray], n_bands: int) -> list[np.ndarray]:
    """Return each set's LSH bucket ids, one per band. Empty sets get no buckets."""
    buckets = [np.empty(0, np.int64)] * len(shingle_sets)
    non_empty = [i for i, shingles in enumerate(shingle_sets) if len(shingles)]
    for batch_start in range(0, len(non_empty), _SET_BATCH_SIZE):
        indices = non_empty[batch_start : batch_start + _SET_BATCH_SIZE]
        signatures = compute_signatures(
            [shingle_sets[i] for i in indices], n_bands * BAND_BINS
        )
        band_hashes = reduce(
            chain,
            np.hsplit(signatures, BAND_BINS),
            mix64(np.tile(np.arange(n_bands), (len(indices), 1))),
        )
        for i, row in zip(indices, band_hashes.view(np.int64)):
            buckets[i] = row
    return buckets
