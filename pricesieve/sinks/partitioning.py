"""Partitioning strategies for output tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pricesieve import files
from pricesieve.functions.times import month_label, utc_date


class Partitioning(NamedTuple):
    """A partition column name and the expression that derives its value from a row's key. Values must be path-safe."""

    name: str
    value: Column

    def of_rows(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. The result is bounded by the calendar or bucket count."""
        return [value for (value,) in df.select(self.value).distinct().collect()]

    def of_folder(self, spark: SparkSession, path: str) -> list[str]:
        """List the partition values stored under ``path``."""
        prefix = f"{self.name}="
        return [
            name.removeprefix(prefix)
            for name in files.children(spark, path)
            if name.startswith(prefix)
        ]

    def spread(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it, so a small partition gets one task and a large one many."""
        return df.withColumn(self.name, self.value).hint("rebalance", self.name)

    def write(self, df: DataFrame, path: str) -> list[str]:
        """Write ``df`` to a new partitioned directory and return its partition values."""
        self.spread(df).write.partitionBy(self.name).parquet(path)
        return self.of_folder(df.sparkSession, path)


def partition_by_column(column_name: str) -> Partitioning:
    """Partition by an existing string column."""
    return Partitioning(column_name, col(column_name))


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by month. Suits time series, whose loads mostly affect the latest dates."""
    return Partitioning("month", month_label(date_column))


def partition_by_day(timestamp_column: str) -> Partitioning:
    """Partition by UTC date. Suits logs, whose loads cover a day or two."""
    return Partitioning("day", utc_date(timestamp_column).cast("string"))


def partition_by_hash(key_column: str, buckets: int = 16) -> Partitioning:
    """Partition by hash bucket of a key. Suits tables that are looked up by instrument."""
    return Partitioning(
        "bucket", pmod(xxhash64(key_column), lit(buckets)).cast("string")
    )
