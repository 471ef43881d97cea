"""Append-only partitioned Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricesieve import files
from pricesieve.scratch import computed_once
from pricesieve.sinks.parquet import PartitionedTable
from pricesieve.sinks.partitioning import Partitioning


class AppendOnlyTable(PartitionedTable):
    """An append-only table that is unique on ``keys``. Retrying an interrupted insert completes it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ) -> None:
        super().__init__(spark, path, schema, partitioning)
        self.keys = list(keys)

    def insert(self, df: DataFrame) -> None:
        """Insert rows whose keys are not yet stored, without modifying existing files. ``df`` must have unique keys."""
        if self.partitions():
            df = computed_once(df)
            df = df.join(
                self.read(self.partitioning.of_rows(df)), self.keys, "left_anti"
            )
        # Use a unique staging directory: a plain append would also commit files left behind by a killed append.
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        for partition_value in self.partitioning.write(
            df.select(*self.schema.names), staging_dir
        ):
            partition_dir = f"{self.partitioning.name}={partition_value}"
            for filename in files.children(
                self.spark, f"{staging_dir}/{partition_dir}"
            ):
                files.move(
                    self.spark,
                    f"{staging_dir}/{partition_dir}/{filename}",
                    f"{self.path}/{partition_dir}/{filename}",
                )
        files.remove_owned_folder(self.spark, staging_dir)
