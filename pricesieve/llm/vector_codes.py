"""Compress embeddings to one byte per subvector using product quantisation, with codebooks trained by Lloyd's algorithm.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest centroid
in its subspace's codebook. Vectors are integers, as produced by ``vectors.fixed_point``, so the result is independent
of summation order. Vectors are never shuffled: each batch of a partition is indexed as one cover tree per subspace,
and each iteration shuffles only the partial sums from those trees.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    lit,
    sqrt,
    try_divide,
    when,
)

from pricesieve.llm.cover_tree import CoverTree, build_tree, squared_distances
from pricesieve.llm.rows import add_columns
from pricesieve.llm.vectors import (
    vectors_to_matrix,
    beside,
    with_pushdown_barrier,
    has_integer_elements,
    is_valid_vector,
    aggregate_matrix,
    most_common_length,
)
from pricesieve.scratch import checkpoint

MAX_CODEBOOK_ENTRIES = 256


def train_codebooks(
    df: DataFrame,
    column: str = "embedding",
    *,
    order_by: str = "vec_id",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> np.ndarray:
    """Train codebooks on all valid vectors and return an array indexed by subspace, centroid and dimension.

    Centroids are initialised from the first ``entries`` vectors by ``order_by``, with nulls last and ties broken by
    the lower vector. Fewer vectors yield fewer centroids, and no vectors yield empty codebooks. Each iteration moves
    every centroid to the mean of its assigned subvectors, rounded down; centroids of empty clusters are unchanged.
    Duplicate rows are all counted. See ``encode_vectors`` for which vectors are valid; the expected length is the
    most common one that is divisible by ``parts``.
    """
    if not 0 < entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"a code has a byte per part, so a codebook needs 1 to {MAX_CODEBOOK_ENTRIES} entries"
        )
    vectors = df.select(
        col(order_by).alias("place"), with_pushdown_barrier(_as_long_array(df, column))
    )
    vectors = vectors.where(
        _is_within_safe_range(col("vector")) & (array_size("vector") % parts == 0)
    )
    if not (length := most_common_length(vectors)):
        return np.zeros((parts, 0, 0), np.int64)
    vectors = vectors.where(array_size("vector") == length)
    seeds = vectors.orderBy(asc_nulls_last("place"), "vector").limit(entries).collect()
    codebooks = _split_subvectors(np.array([seed["vector"] for seed in seeds]), parts)

    trees = checkpoint(_build_cover_trees(vectors, length, parts))
    for _ in range(rounds):
        codebooks, previous_codebooks = (
            _run_lloyd_iteration(trees, codebooks),
            codebooks,
        )
        if np.array_equal(codebooks, previous_codebooks):
            break
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: np.ndarray, column: str = "embedding"
) -> DataFrame:
    """Add ``code``, the nearest centroid index per subvector as bytes, and ``error``, the squared reconstruction error.

    Ties go to the first centroid. Both columns are null for an invalid vector: one that is null or empty, does not
    match the codebooks' length, or contains a null or a value large enough for squared distances to overflow 64 bits
    (190 million at length 64). Rows are encoded independently, regardless of id. Empty input yields empty output.
    """
    parts, _, subvector_length = codebooks.shape

    def encode(vectors: pa.Array) -> pa.StructArray:
        matrix = vectors_to_matrix(vectors, parts * subvector_length)
        codes = np.zeros((len(matrix), parts), np.uint8)
        for part, points in enumerate(
            _split_subvectors(matrix, parts) if len(matrix) else ()
        ):
            tree, order = build_tree(points)
            codes[order, part] = tree.nearest(codebooks[part])[0]
        errors = squared_distances(matrix, _reconstruct(codes, codebooks))
        return beside(
            vectors,
            code=pa.array(map(bytes, codes), pa.binary()),
            error=pa.array(errors),
        )

    vector = _as_long_array(df, column)
    is_valid = _is_within_safe_range(vector) & (
        array_size(vector) == parts * subvector_length
    )
    return add_columns(df, "code binary, error long", encode, when(is_valid, vector))


def decode_vectors(df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from ``code``, or null if the code is invalid for the codebooks."""
    parts, entries, _ = codebooks.shape

    def decode(code: bytes | None) -> tuple:
        is_valid = code is not None and len(code) == parts and max(code) < entries
        return (
            (
                _reconstruct(np.frombuffer(code, np.uint8)[None], codebooks)[0]
                if is_valid
                else None
            ),
        )

    return add_columns(
        df,
        "decoded array<long>",
        lambda codes: list(map(decode, codes.to_pylist())),
        col("code"),
    )


def _as_long_array(df: DataFrame, column: str) -> Column:
    if not has_integer_elements(df, column):
        raise TypeError(
            f"{column} must hold integers; scale it with vectors.fixed_point first"
        )
    return col(column).cast("array<long>")


def _is_within_safe_range(vector: Column) -> Column:
    return is_valid_vector(
        vector, sqrt(try_divide(lit(2.0**61), array_size(vector))) - 1
    )


def _split_subvectors(matrix: np.ndarray, parts: int) -> np.ndarray:
    return np.stack(np.split(matrix, parts, axis=1))


def _reconstruct(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    return np.hstack(
        [codebook[indexes] for codebook, indexes in zip(codebooks, codes.T)]
    )


def _build_cover_trees(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """Build one ``part, tree`` row per subspace for each Arrow batch. Spark caps batch size in both rows and bytes."""

    def build_batch_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            trees = [
                _serialise_tree(build_tree(points)[0])
                for points in _split_subvectors(
                    vectors_to_matrix(batch["vector"], length), parts
                )
            ]
            yield pa.record_batch(
                {"part": pa.array(range(parts), pa.int32()), "tree": trees}
            )

    return vectors.select("vector").mapInArrow(
        build_batch_trees, "part int, tree binary"
    )


def _run_lloyd_iteration(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for part, tree in zip(batch["part"].to_pylist(), batch["tree"]):
            yield part, _deserialise_tree(tree.as_py()).totals(codebooks[part]).ravel()

    totals = aggregate_matrix(trees, compute_partial_sums, "bigint").reshape(
        *codebooks.shape[:2], -1
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _serialise_tree(tree: CoverTree) -> bytes:
    """Serialise a tree's arrays in NumPy format, downcasting integers to the smallest dtype that fits."""
    buffer = io.BytesIO()
    for array in tree:
        min_dtype = (
            np.min_scalar_type(-1 - np.abs(array).max())
            if array.dtype.kind == "i"
            else array.dtype
        )
        np.save(buffer, array.astype(min_dtype))
    return buffer.getvalue()


def _deserialise_tree(data: bytes) -> CoverTree:
    stream = io.BytesIO(data)
    return CoverTree(*(np.load(stream) for _ in CoverTree._fields))
