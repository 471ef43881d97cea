"""Parquet directories bucketed by a key, so that windows, aggregations and joins on that key avoid a shuffle.

Spark tracks bucketing metadata only in its catalog, so a directory is temporarily registered as an external table to
write or open it. This works with or without a metastore, and only the data files need to be persisted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricesieve import files


class BucketSpec(NamedTuple):
    """A layout of ``count`` bucket files, hash-partitioned by ``key`` and each sorted by ``order``."""

    key: str
    order: Sequence[str]
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new bucketed directory. No shuffle occurs if its partitioning already matches."""
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(*self.order)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=files.qualify_path(df.sparkSession, path),
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a directory written with this spec as a bucketed table, so Spark knows it is partitioned by the key."""
        with _temp_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({', '.join(self.order)}) INTO {self.count:d} BUCKETS"
            statement = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION :folder"
            spark.sql(statement, {"folder": files.qualify_path(spark, path)})
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"pricesieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
