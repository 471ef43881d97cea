"""Merge-on-read Parquet tables: each load appends its own directories, and reads deduplicate by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricesieve import files
from pricesieve.sinks.parquet import PartitionedTable, read_folders, archive_partitions
from pricesieve.sinks.partitioning import Partitioning

# Deduplicates to one row per key. The result must not depend on how the input rows are grouped or repeated.
DeduplicateFn = Callable[[DataFrame], DataFrame]


class LoadPartitionedTable(PartitionedTable):
    """A table subpartitioned by ``load``. Each load appends its own rows and never modifies existing files.

    A crash therefore loses no data, and replaying a load only adds duplicates that ``deduplicate_fn`` removes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        deduplicate_fn: DeduplicateFn,
    ) -> None:
        super().__init__(spark, path, schema, partitioning)
        self._settle = deduplicate_fn

    def add(self, df: DataFrame, is_spread: bool = False) -> None:
        """Append ``df``, which must already be deduplicated, as a new load.

        Set ``is_spread`` to skip the shuffle when ``df`` is already distributed by the table's partitioning.
        """
        load_id = lit(f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}")
        df = df.select(*self.schema.names)
        partitioned_df = (
            df.withColumn(*self.partitioning)
            if is_spread
            else self.partitioning.spread(df)
        )
        load_df = partitioned_df.withColumn("load", load_id)
        load_df.write.mode("append").partitionBy(
            self.partitioning.name, "load"
        ).parquet(self.path)

    def read(
        self, partitions: Sequence[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read and deduplicate the given partitions (default: all), optionally filtered to the keys in ``among``.

        A partition with a single load has no duplicates and is read without a shuffle.
        """
        loads_by_partition = self._loads(partitions)

        def scan_partitions(multi_load: bool) -> DataFrame:
            df = self._scan(
                {
                    partition: load_dirs
                    for partition, load_dirs in loads_by_partition.items()
                    if (len(load_dirs) > 1) == multi_load
                }
            )
            return df if among is None else df.join(among, among.columns, "left_semi")

        deduplicated_df = self._settle(scan_partitions(multi_load=True)).select(
            *self.schema.names
        )
        return (
            scan_partitions(multi_load=False)
            .select(*self.schema.names)
            .unionByName(deduplicated_df)
        )

    def compact(self, min_loads: int = 2) -> list[str]:
        """Compact each partition with at least ``min_loads`` loads into one load, and return those partitions.

        The old loads are archived only after the new one is fully written, so a crash at any point loses no data.
        """
        loads_to_compact = {
            partition: load_dirs
            for partition, load_dirs in self._loads().items()
            if len(load_dirs) >= max(min_loads, 2)
        }
        if loads_to_compact:
            self.add(self._settle(self._scan(loads_to_compact)))
            archive_partitions(
                self.spark,
                self.path,
                [
                    load_dir
                    for load_dirs in loads_to_compact.values()
                    for load_dir in load_dirs
                ],
            )
        return list(loads_to_compact)

    def _loads(self, partitions: Sequence[str] | None = None) -> dict[str, list[str]]:
        """Map each partition to its load directories, relative to the table root."""

        def list_load_dirs(partition_dir: str) -> list[str]:
            names = files.children(self.spark, f"{self.path}/{partition_dir}")
            return [
                f"{partition_dir}/{name}" for name in names if name.startswith("load=")
            ]

        return {
            partition: list_load_dirs(f"{self.partitioning.name}={partition}")
            for partition in self.partitions(partitions)
        }

    def _scan(self, loads_by_partition: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.path}/{load_dir}"
            for load_dirs in loads_by_partition.values()
            for load_dir in load_dirs
        ]
        return read_folders(self.spark, paths, self.schema)
