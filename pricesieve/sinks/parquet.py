"""Plain Parquet tables that are overwritten in full or by partition."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pricesieve import files
from pricesieve.session import session_setting
from pricesieve.sinks.partitioning import Partitioning

_VERSIONS_DIR = "_versions"
_REPLACED_SUFFIX = "-replaced"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in the column order of ``schema``, or return an empty DataFrame if it does not exist."""
    return read_folders(spark, [path] if files.exists(spark, path) else [], schema)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read zero or more Parquet directories in the column order of ``schema``."""
    if not paths:
        return empty_dataframe(spark, schema)
    # Cap the listing parallelism: by default, Spark starts one task per directory.
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        return (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(*schema.names)
        )


class PartitionedTable:
    """A Parquet table with Hive-style partition directories."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partitioning = partitioning

    def partitions(self, among: Sequence[str] | None = None) -> list[str]:
        """List the existing partition values, optionally restricted to those in ``among``."""
        existing_partitions = self.partitioning.of_folder(self.spark, self.path)
        return [
            value for value in existing_partitions if among is None or value in among
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        paths = [
            f"{self.path}/{self.partitioning.name}={value}"
            for value in self.partitions(partitions)
        ]
        return read_folders(self.spark, paths, self.schema, basePath=self.path)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` only if the ``with`` block succeeds.

    Nothing is deleted: the previous version stays in ``_versions``, next to ``path``, until it is expired manually.
    The swap takes two renames. If the last run crashed between them, the previous version is restored first.
    """
    parent_dir, table_name = posixpath.split(path.rstrip("/"))
    versions_dir = posixpath.join(parent_dir, _VERSIONS_DIR)
    if not files.exists(spark, path):
        versions = files.children(spark, versions_dir)
        if interrupted_swaps := [
            version
            for version in versions
            if version.rsplit("-", 2)[0] == table_name
            and version + _REPLACED_SUFFIX in versions
        ]:
            files.move(
                spark, f"{versions_dir}/{interrupted_swaps[-1]}{_REPLACED_SUFFIX}", path
            )
    staging_path = f"{versions_dir}/{table_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    yield staging_path
    if files.exists(spark, path):
        files.move(spark, path, staging_path + _REPLACED_SUFFIX)
    files.move(spark, staging_path, path)


def replace_table(
    rows: DataFrame, path: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back. A failed write leaves the old table intact."""
    with new_version(rows.sparkSession, path) as staging_path:
        if partitioning:
            partitioning.write(rows, staging_path)
        else:
            rows.write.parquet(staging_path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def truncate_partition(
    spark: SparkSession, path: str, **partition_spec: object
) -> None:
    """Empty one partition without running a Spark job. ``replace_partitions`` cannot, as it needs a row to write."""
    partition_dir = "/".join(
        f"{name}={value}" for name, value in partition_spec.items()
    )
    if files.children(spark, f"{path}/{partition_dir}"):
        archive_partitions(spark, path, [partition_dir])
    files.make_folder(spark, f"{path}/{partition_dir}")


def archive_partitions(
    spark: SparkSession, path: str, partition_dirs: Sequence[str]
) -> None:
    """Move partition directories from the table at ``path`` to the adjacent ``_versions`` directory."""
    parent_dir, table_name = posixpath.split(path)
    archive_path = posixpath.join(
        parent_dir, _VERSIONS_DIR, f"{table_name}-{uuid.uuid4().hex}"
    )
    for partition_dir in partition_dirs:
        files.move(spark, f"{path}/{partition_dir}", f"{archive_path}/{partition_dir}")
