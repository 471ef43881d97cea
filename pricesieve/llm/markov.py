"""Distinguish random strings from ordinary identifiers using second-order character Markov models."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricesieve.llm.rows import flat_map_batches, text_of

# Characters used in secret keys. Two extra symbols represent out-of-alphabet characters and the start of a string.
KEY_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_OTHER, _START, _SYMBOLS = range(len(KEY_ALPHABET), len(KEY_ALPHABET) + 3)
_SYMBOL_OF_BYTE = bytes(
    KEY_ALPHABET.find(chr(byte)) % (_OTHER + 1) for byte in range(256)
)

# Pseudo-count given to the lower-order estimate when smoothing a higher-order context.
_BACKOFF_WEIGHT = 32


class RandomnessModel(NamedTuple):
    """Log2 likelihood ratios (random vs. ordinary) of each trigram's last character, per identifier class."""

    log_ratios: np.ndarray

    def score(self, text: str) -> float:
        """Return the log-likelihood ratio in bits per character against the most likely class, or 0 for empty text."""
        return float(
            self.log_ratios[:, _encode_trigrams(text)].sum(axis=1).min()
        ) / max(len(text), 1)


def train_randomness_model(*samples: DataFrame) -> RandomnessModel:
    """Train on all rows of the ``text`` and ``is_random`` columns. Only trigram counts are collected to the driver.

    All random strings share one model. Each DataFrame gets its own identifier model, so that a large corpus does not
    outweigh a few thousand real names. Rows with a null are ignored. If either label has no samples, every score is 0.
    """
    ordinary_counts, random_counts = zip(*map(_count_trigrams, samples))
    class_counts = [counts for counts in ordinary_counts if counts.any()]
    if not (class_counts and np.any(random_counts)):
        return RandomnessModel(np.zeros((1, _SYMBOLS**3), np.float32))
    log_ratios = [
        np.log2(
            _transition_probabilities(sum(random_counts))
            / _transition_probabilities(counts)
        ).ravel()
        for counts in class_counts
    ]
    return RandomnessModel(np.array(log_ratios, np.float32))


def _count_trigrams(samples: DataFrame) -> np.ndarray:
    """Return trigram counts for ordinary identifiers (index 0) and random strings (index 1)."""

    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows = zip(batch["text"].to_pylist(), batch["is_random"].to_pylist())
        flat_indices = [
            _encode_trigrams(text) + label * _SYMBOLS**3 for text, label in rows
        ]
        return np.unique(np.concatenate(flat_indices), return_counts=True)

    labelled_df = samples.select(
        text_of().alias("text"), col("is_random").cast("boolean")
    ).dropna()
    totals = (
        flat_map_batches(labelled_df, "cell long, n long", count_batch)
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((2, _SYMBOLS, _SYMBOLS, _SYMBOLS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_trigrams(text: str) -> np.ndarray:
    padded = bytes([_START, _START]) + text.encode("ascii", "replace").translate(
        _SYMBOL_OF_BYTE
    )
    symbols = np.frombuffer(padded, np.uint8).astype(np.int64)
    return (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(symbol | previous two symbols), interpolated with the bigram, unigram and uniform distributions."""
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probabilities = (ngram_counts + _BACKOFF_WEIGHT * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
        )
    return probabilities
