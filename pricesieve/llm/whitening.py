"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Vectors are never shuffled. Tasks aggregate the covariance matrix, whose size depends only on the dimension;
``spectral`` computes its eigendecomposition, and the whitening matrix is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, when

from pricesieve.llm.rows import add_columns
from pricesieve.llm.spectral import eigenpairs
from pricesieve.llm.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    beside,
    with_pushdown_barrier,
    has_integer_elements,
    is_valid_vector,
    aggregate_matrix,
    most_common_length,
)

# At this dimension the covariance matrix, and therefore the broadcast, takes 128 MB.
MAX_DIMENSIONS = 4096
# The norm of the covariance matrix involves fourth powers of the elements, which must not overflow.
_MAX_ENTRY = 1e70
# Components below this explained variance ratio are mostly rounding error.
_MIN_EXPLAINED_VARIANCE = 1e-11


class Moments(NamedTuple):
    """Count, sum (exact for integers) and population covariance (divisor ``n``) of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """Fitted model: principal ``components`` as columns in descending order of variance, and their source moments."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors (see ``whiten``). Vectors are centred before being multiplied."""
    element_type = "bigint" if has_integer_elements(df, column) else "double"
    vectors = df.select(
        with_pushdown_barrier(col(column).cast(f"array<{element_type}>"))
    )
    vectors = vectors.where(is_valid_vector(col("vector"), _MAX_ENTRY))
    if not (length := most_common_length(vectors)):
        return Moments(0, np.zeros(0, np.int64), np.zeros((0, 0)))
    if length > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {length} entries are too long to whiten; the limit is {MAX_DIMENSIONS}"
        )
    vectors = vectors.where(array_size("vector") == length)

    def count_and_sum(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, np.append(
            len(batch), vectors_to_matrix(batch["vector"], length).sum(axis=0)
        )

    (totals,) = aggregate_matrix(vectors, count_and_sum, element_type)
    n, sums = int(totals[0]), totals[1:]

    def compute_scatter_matrix(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        centred = vectors_to_matrix(batch["vector"], length) - sums / n
        return enumerate(centred.T @ centred)

    return Moments(n, sums, aggregate_matrix(vectors, compute_scatter_matrix) / n)


def fit_whitening(
    df: DataFrame, column: str = "embedding", *, components: int | None = None
) -> Whitening:
    """Fit the top ``components`` principal components of the valid vectors, or all components by default.

    Zero-variance directions cannot be whitened and are dropped, so empty input, a single row or identical vectors
    yield no components.
    """
    moments = compute_moments(df, column)
    # The mean has rounding error, so even identical vectors can show this much variance.
    noise_floor = ((16 * np.spacing(moments.sums / max(moments.n, 1))) ** 2).sum()
    min_variance = max(
        np.trace(moments.covariance) * _MIN_EXPLAINED_VARIANCE, noise_floor
    )
    pairs = list(
        takewhile(
            lambda pair: pair[0] > min_variance,
            islice(eigenpairs(moments.covariance), components),
        )
    )
    eigenvectors = np.array([vector for _, vector in pairs]).reshape(
        len(pairs), len(moments.sums)
    )
    return Whitening(moments, np.array([value for value, _ in pairs]), eigenvectors.T)


def whiten(df: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: each centred vector projected onto the components, in units of standard deviation.

    A vector is invalid, and its result null, if it is null or empty, contains a null, a non-finite value or a magnitude
    above 1e70, or differs from the most common length in the fitted data. Components with equal variance use an
    arbitrary orthonormal basis of their eigenspace, the same for all rows. Duplicate rows are all counted and get the
    same result. Empty input yields empty output.
    """
    n, sums, _ = whitening.moments
    length = len(sums)
    whitening_matrix = whitening.components / np.sqrt(whitening.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (sums / max(n, 1), whitening_matrix)
    )

    def transform(vectors: pa.Array) -> pa.StructArray:
        mean, matrix = broadcast_params.value
        return beside(
            vectors,
            whitened=matrix_to_vectors(
                (vectors_to_matrix(vectors, length) - mean) @ matrix
            ),
        )

    return add_columns(
        df,
        "whitened array<double>",
        transform,
        _valid_vector_or_null(col(column), length),
    )


def identity_error(whitened_df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity matrix."""
    covariance = compute_moments(whitened_df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _valid_vector_or_null(vector: Column, length: int) -> Column:
    return when(
        is_valid_vector(vector, _MAX_ENTRY) & (array_size(vector) == length), vector
    )
