"""Plain Parquet tables that are derived from other tables and updated by partition overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from pricesieve import files
from pricesieve.scratch import checkpoint, computed_once
from pricesieve.sinks.parquet import (
    PartitionedTable,
    truncate_partition,
    replace_partitions,
)
from pricesieve.sinks.partitioning import Partitioning

_BUILT = "_BUILT"


class DerivedTable(PartitionedTable):
    """A table with one row per key, which any Parquet reader can query without deduplicating."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_columns: Sequence[str],
        partitioning: Partitioning,
    ) -> None:
        super().__init__(spark, path, schema, partitioning)
        self.keys = list(key_columns)

    def is_built(self) -> bool:
        """Return whether at least one upsert or overwrite has completed."""
        return files.exists(self.spark, f"{self.path}/{_BUILT}")

    def outdated(self, changed_keys: DataFrame, instruments: DataFrame) -> DataFrame:
        """Return the keys to recompute: ``changed_keys``, plus all ``instruments`` in their missing partitions.

        A missing partition is either new or was lost in a crash while Spark was swapping its directory.
        """
        keys_df = checkpoint(changed_keys.distinct())
        if not (
            missing_partitions := sorted(
                set(self.partitioning.of_rows(keys_df)) - set(self.partitions())
            )
        ):
            return keys_df
        partition_column, partition_expr = self.partitioning
        figis_df = instruments.select("figi").distinct()
        rebuild_keys = figis_df.select(
            "figi", explode(lit(missing_partitions)).alias(partition_column)
        ).where(partition_expr == col(partition_column))
        # Rebuild keys may far outnumber changed keys, so drop the overlap from the latter to avoid shuffling the former.
        is_rebuild_key = col("figi").eqNullSafe(col("listed")) & partition_expr.isin(
            missing_partitions
        )
        remaining_keys = keys_df.join(
            figis_df.toDF("listed"), is_rebuild_key, "left_anti"
        )
        return checkpoint(remaining_keys.union(rebuild_keys.select(*keys_df.columns)))

    def upsert(self, df: DataFrame, delete: DataFrame | None = None) -> None:
        """Upsert ``df`` by key and remove the existing rows whose keys are in ``delete``.

        Only the affected partitions are rewritten.
        """
        df = df.select(*self.schema.names)
        empty_partitions = set()
        if self.partitions():
            df = computed_once(df)
            keys_df = df.select(*self.keys)
            if delete is not None:
                keys_df = checkpoint(keys_df.union(delete.select(*self.keys)))
            affected_partitions = self.partitioning.of_rows(keys_df)
            df = df.unionByName(
                self.read(affected_partitions).join(keys_df, self.keys, "left_anti")
            )
            if delete is not None:
                empty_partitions = set(affected_partitions) - set(
                    self.partitioning.of_rows(df)
                )
        self.overwrite(df)
        for partition_value in empty_partitions:
            truncate_partition(
                self.spark, self.path, **{self.partitioning.name: partition_value}
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        partitioned_df = self.partitioning.spread(df.select(*self.schema.names))
        replace_partitions(partitioned_df, self.path, [self.partitioning.name])
        files.touch(self.spark, f"{self.path}/{_BUILT}")
