"""A plain Parquet table that tracks the items a job has processed, such as source files or responses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pricesieve import files
from pricesieve.scratch import checkpoint
from pricesieve.sinks.parquet import read_table


@contextmanager
def open_items(items: DataFrame, path: str) -> Iterator[DataFrame | None]:
    """Yield the ``items`` not yet recorded at ``path``, or None if the table does not exist and all are pending.

    The items are recorded as processed only if the ``with`` block succeeds. After a failure they remain pending.
    """
    spark = items.sparkSession
    items = items.distinct()
    if table_exists := files.exists(spark, path):
        items = checkpoint(
            items.join(
                read_table(spark, path, items.schema), items.columns, "left_anti"
            )
        )
    yield items if table_exists else None
    if not (table_exists and items.isEmpty()):
        items.write.mode("append").parquet(path)
