"""Shared helpers for embedding operators: vector validation and distributed matrix aggregation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    desc,
    explode,
    floor,
    forall,
    lit,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

# Maps a batch to the (row index, values) pairs that it contributes to a matrix sum.
PartialSumsFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]


def is_valid_vector(vector: Column, limit: Column | float) -> Column:
    """Check that a vector is non-empty and all elements are numbers of magnitude at most ``limit``. Never null."""
    in_range = forall(vector, lambda element: element.between(-limit, limit))
    return coalesce((array_size(vector) > 0) & in_range, lit(False))


def fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Convert each element to ``floor(element * scale) + offset``. Non-finite or out-of-range values become null."""

    def scale_element(element: Column) -> Column:
        product = element.cast("double") * scale
        return when(F.abs(product) < 2.0**52, floor(product) + offset)

    return transform(vector, scale_element)


def has_integer_elements(df: DataFrame, column: str) -> bool:
    """Return whether an array column has an integral element type."""
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def with_pushdown_barrier(vector: Column) -> Column:
    """Wrap an expression in a generator aliased ``vector``, so filters cannot be pushed down and re-evaluate it."""
    return explode(array(vector)).alias("vector")


def most_common_length(vectors: DataFrame) -> int:
    """Return the most common length of the ``vector`` column, preferring the longest on ties, or 0 for empty input."""
    length_counts = vectors.groupBy(array_size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    return most_common["length"] if most_common else 0


def vectors_to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, length)
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def beside(vectors: pa.Array, **results: pa.Array) -> pa.StructArray:
    """Align results computed for the non-null vectors with their input positions, filling the rest with nulls."""
    is_not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
    return (
        pa.record_batch(results)
        .take(pa.array(np.cumsum(is_not_null) - 1, mask=~is_not_null))
        .to_struct_array()
    )


def aggregate_matrix(
    df: DataFrame, partial_sums_fn: PartialSumsFn, element_type: str = "double"
) -> np.ndarray:
    """Sum the partial results from all batches of ``df`` into a small matrix.

    Each task pre-aggregates its own batches; the partial sums are then shuffled by row index and merged incrementally.
    No task holds more than one matrix, and only one matrix is collected to the driver, regardless of the task count.
    """
    schema = f"number int, entries array<{element_type}>"

    def make_aggregator(get_partial_sums: PartialSumsFn) -> Callable:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for batch in batches:
                for row_index, values in get_partial_sums(batch):
                    sums[row_index] += values
            if sums:
                columns = [
                    pa.array(sums, pa.int32()),
                    matrix_to_vectors(np.stack(list(sums.values()))),
                ]
                yield pa.record_batch(columns, names=["number", "entries"])

        return sum_batches

    def read_partial_sums(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        return zip(
            batch["number"].to_pylist(), batch["entries"].to_numpy(zero_copy_only=False)
        )

    totals = (
        df.mapInArrow(make_aggregator(partial_sums_fn), schema)
        .repartition("number")
        .mapInArrow(make_aggregator(read_partial_sums), schema)
    )
    return np.stack(totals.toArrow().sort_by("number")["entries"].to_numpy())
