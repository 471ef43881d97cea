"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructType

from pricesieve import files
from pricesieve.sources.layout import (
    DATE_PARTITION_PATTERNS,
    HOT_KEY_COLUMN,
    folder_days,
)
from pricesieve.sources.schemas import SCHEMAS

BATCH_BYTES = 64 * 1024**3


class MissingColumnsError(ValueError):
    """Raised when an input table lacks a declared column, which Spark would otherwise read as all null."""


class Inputs:
    """The input tables under ``folder``. Each is a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @cached_property
    def instruments(self) -> DataFrame:
        return self.read("instruments")

    @cached_property
    def candles(self) -> DataFrame:
        """The candle feed, with any ``sources.layout`` columns that can be derived from its partitions."""
        schema = self._scan_schema("candles")
        partition_columns = self._partition_columns("candles")
        date_columns = [
            name for name in partition_columns if name in DATE_PARTITION_PATTERNS
        ]
        layout_columns = [folder_days(date_columns)] if date_columns else []
        for name in date_columns:
            schema.add(name, "string")
        if HOT_KEY_COLUMN in partition_columns:
            schema.add(HOT_KEY_COLUMN, "string")
            layout_columns.append(
                col(HOT_KEY_COLUMN).eqNullSafe("true").alias(HOT_KEY_COLUMN)
            )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path("candles"))
            .select(*_cast_to_declared_schema("candles"), *layout_columns)
        )

    def read(self, table: str, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given ``file_paths``, with exactly its declared columns and types."""
        reader = self.spark.read.schema(self._scan_schema(table))
        paths = [self.path(table)]
        if file_paths and not files.is_file(self.spark, self.path(table)):
            reader = reader.option("basePath", self.path(table))
            paths = list(map(_escape_glob, file_paths))
        df = reader.parquet(*paths).select(*_cast_to_declared_schema(table))
        return df if file_paths or file_paths is None else df.limit(0)

    def files(self, table: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modified_at`` of a table's files without opening them."""
        files_df = self.spark.read.load(
            self.path(table), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            "path", "length", col("modificationTime").alias("modified_at")
        )

    def stream(
        self,
        table: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int = BATCH_BYTES,
    ) -> DataFrame:
        """Stream a table's files, oldest first. Micro-batches are capped by file count if given, otherwise by bytes."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": bytes_per_batch}
        )
        reader = self.spark.readStream.schema(self._scan_schema(table)).options(
            **rate_limit
        )
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The file source treats a plain path as a directory, whereas a glob can also match a single file.
            path = f"{self.folder}/{{{table}}}.parquet"
        return reader.parquet(path).select(*_cast_to_declared_schema(table))

    def stored_bytes(self) -> int:
        """Return the size in bytes of the largest table, or of the whole directory if it is itself a table."""
        max_table_bytes = max(
            files.total_bytes(self.spark, self.path(table)) for table in SCHEMAS
        )
        return max_table_bytes or files.total_bytes(self.spark, self.folder)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def _scan_schema(self, table: str) -> StructType:
        """Return the declared schema with the stored numeric types, since prices may be stored as decimals."""
        declared_schema = StructType.fromDDL(SCHEMAS[table])
        stored_types = {
            field.name: field.dataType
            for field in self.spark.read.parquet(self.path(table)).schema
        }
        if missing_columns := [
            name for name in declared_schema.names if name not in stored_types
        ]:
            raise MissingColumnsError(
                f"{self.path(table)} lacks the column(s) {', '.join(missing_columns)}"
            )
        for field in declared_schema:
            if isinstance(field.dataType, NumericType) and isinstance(
                stored_types[field.name], NumericType
            ):
                field.dataType = stored_types[field.name]
        return declared_schema

    def _partition_columns(self, table: str) -> list[str]:
        """Return the names of a table's partition columns, outermost first."""
        current_dir, columns = self.path(table), []
        while partition_dirs := [
            name
            for name in files.children(self.spark, current_dir)
            if re.match(r"[^_.].*=", name)
        ]:
            current_dir = f"{current_dir}/{partition_dirs[0]}"
            columns.append(partition_dirs[0].partition("=")[0])
        return columns


def _cast_to_declared_schema(table: str) -> list[Column]:
    return [
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[table])
    ]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)
