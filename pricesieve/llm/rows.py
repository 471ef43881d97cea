"""Helpers for passing rows to Python in size-bounded Arrow batches and joining results back to their source rows."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricesieve.operators.joins import join_lookup

# Composite document key. The variant is a hash of the text, which distinguishes different texts that share an id.
DOCUMENT_KEY = ("doc_id", "variant")
SPANS_TYPE = "array<struct<start: int, end: int>>"
LABELLED_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ASCII_WHITESPACE = r"\x20\x09-\x0D"

_SLICE_BYTES = 1 << 20

# Maps an input batch to its output columns, or to an empty sequence if there are no output rows.
BatchTransform = Callable[[pa.RecordBatch], Sequence]


def text_of(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, treating null as an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_to_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty bytes."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{ASCII_WHITESPACE}]"), "")


def variant() -> Column:
    """Return the text hash in ``DOCUMENT_KEY``. It is 64-bit because many rows may share an id or have a null id."""
    return xxhash64(text_to_bytes())


def select_keyed_texts(docs: DataFrame, text: Column) -> DataFrame:
    """Select only ``doc_id``, ``variant`` and ``text`` to avoid name collisions with the caller's other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        variant().alias("variant"),
        text.alias("text"),
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def left_join_as_struct(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: dict[str, Column],
    *,
    few: bool = False,
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` to ``rows`` as a single struct column, and return the result and that column's name.

    ``join_keys`` maps each key column of ``lookup`` to an expression on ``rows``; the join is null-safe. Set
    ``few`` if ``lookup`` is likely to be small, so that its size is checked and it is broadcast if small enough.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    left = rows.withColumn(
        key_col, struct(*(expr.alias(name) for name, expr in join_keys.items()))
    )
    right = lookup.select(
        struct(*join_keys).alias(key_col),
        struct(*lookup.drop(*join_keys).columns).alias(struct_col),
    )
    joined = (
        join_lookup(left, right, [key_col], "left")
        if few
        else left.join(right, key_col, "left")
    )
    return joined.drop(key_col), struct_col


def left_join_to_documents(
    docs: DataFrame, lookup: DataFrame, *, few: bool = False
) -> tuple[DataFrame, str]:
    """Apply ``left_join_as_struct`` to a lookup table with at most one row per ``DOCUMENT_KEY``."""
    return left_join_as_struct(
        docs,
        lookup,
        {"doc_id": col("doc_id").cast("long"), "variant": variant()},
        few=few,
    )


def add_columns(
    rows: DataFrame, schema: str, compute: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` takes one Arrow array per input and returns one tuple per row."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(struct_type))

    @arrow_udf(struct_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield pa.array(compute(*chunk.flatten()), arrow_type)

    result_col = temp_column_name()
    input_struct = struct(*(expr.alias(f"input{i}") for i, expr in enumerate(inputs)))
    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    rows = rows.withColumn(result_col, compute_udf.asNondeterministic()(input_struct))
    return rows.withColumns(
        {name: col(result_col)[name] for name in struct_type.names}
    ).drop(result_col)


def row_by_row(func: Callable[..., tuple]) -> Callable[..., list[tuple]]:
    """Wrap a per-row function as a batch function for ``add_columns``."""
    return lambda *columns: list(map(func, *(column.to_pylist() for column in columns)))


def flat_map_batches(
    rows: DataFrame, schema: str, compute: BatchTransform
) -> DataFrame:
    """Map each size-bounded batch of ``rows`` to zero or more output rows."""
    return _map_batches(
        rows,
        schema,
        compute,
        lambda batches: (chunk for batch in batches for chunk in _split_batch(batch)),
    )


def derive_from_groups(
    rows: DataFrame, key: str, schema: str, compute: BatchTransform
) -> DataFrame:
    """Like ``flat_map_batches``, but batches hold complete groups sorted by ``key``. Group sizes must be bounded."""

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk in _split_batch(batch):
                chunk = pa.concat_batches([*pending, chunk])
                keys = chunk[key].to_numpy()
                last_group_start = int(keys.searchsorted(keys[-1]))
                pending = [chunk.slice(last_group_start)]
                if last_group_start:
                    yield chunk.slice(0, last_group_start)
        yield from pending

    return _map_batches(
        rows.repartition(key).sortWithinPartitions(key),
        schema,
        compute,
        rebatch_by_group,
    )


def _map_batches(
    rows: DataFrame, schema: str, compute: Callable, rebatch: Callable
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches):
            if columns := [
                pa.array(values, field.type)
                for values, field in zip(compute(chunk), arrow_schema)
            ]:
                yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Recursively halve a batch until each chunk fits in ``_SLICE_BYTES`` or is a single row."""
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch
