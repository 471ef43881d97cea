"""Storage for published report editions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, lit
from pyspark.sql.types import StructType

from pricesieve import files
from pricesieve.functions.prices import round_for_comparison
from pricesieve.operators.reports import EDITION_KEYS, REPORT_COLUMNS
from pricesieve.scratch import checkpoint
from pricesieve.sinks.appending import AppendOnlyTable
from pricesieve.sinks.parquet import truncate_partition, read_table, replace_partitions
from pricesieve.sinks.partitioning import Partitioning, partition_by_column

_BACKFILLED = "_BACKFILLED"
_SCHEMA = (
    "report string, period_from date, period_to date, currency string, screen string, rank bigint, caption string, "
    "figi string, name string, std_incr_rate double, total_incr double, count bigint, revision bigint"
)


class ReportTable:
    """``<output>/reports``, partitioned by edition so that an edition is always overwritten in full.

    The publish methods return checkpointed rows, which callers can reuse without recomputing them.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._path = f"{output}/reports"
        self._schema = StructType.fromDDL(_SCHEMA)

    def read(self) -> DataFrame:
        """Read all published rows."""
        return read_table(self._spark, self._path, self._schema)

    def holds(self, report: str, period_to: date) -> bool:
        """Return whether an edition has been published, even if it is empty."""
        return files.exists(
            self._spark, f"{self._path}/report={report}/period_to={period_to}"
        )

    def is_backfilled(self) -> bool:
        """Return whether a ``backfill`` has completed."""
        return files.exists(self._spark, f"{self._path}/{_BACKFILLED}")

    def publish(self, df: DataFrame, revision: int = 1) -> DataFrame:
        """Overwrite the editions present in ``df``, leaving all others unchanged."""
        df = checkpoint(df)
        self._write(_with_revision(df, revision))
        return df

    def publish_edition(self, df: DataFrame, report: str, period_to: date) -> DataFrame:
        """Publish one edition, overwriting any earlier version even if ``df`` is empty."""
        df = self.publish(df)
        if df.isEmpty():
            truncate_partition(
                self._spark, self._path, report=report, period_to=period_to
            )
        return df

    def publish_missing(self, df: DataFrame) -> DataFrame:
        """Publish only the editions that are not in the table yet."""
        return self.publish(
            df.join(
                self.read().select(*EDITION_KEYS).distinct(),
                list(EDITION_KEYS),
                "left_anti",
            )
        )

    def backfill(self, df: DataFrame) -> None:
        """Publish the missing editions from a full history, then write a completion marker."""
        self.publish_missing(df)
        files.touch(self._spark, f"{self._path}/{_BACKFILLED}")

    def republish(self, df: DataFrame, predicate: Column, revision: int) -> DataFrame:
        """Replace the editions matching ``predicate`` with the matching rows of ``df``, and return those rows.

        Only missing or changed editions are written. Matching editions that are absent from ``df`` are truncated.
        """
        df = checkpoint(df.where(predicate))
        incoming_df = _with_revision(df, revision)
        if files.exists(self._spark, self._path):
            changed_editions = checkpoint(
                _find_changed_editions(self.read().where(predicate), incoming_df)
            )
            incoming_df = incoming_df.join(
                changed_editions, list(EDITION_KEYS), "left_semi"
            )
            # Safe to collect: there is at most one edition per report and day.
            for edition in (
                changed_editions.where(~col("has_rows")).select(*EDITION_KEYS).collect()
            ):
                truncate_partition(self._spark, self._path, **edition.asDict())
        self._write(incoming_df)
        return df

    def _write(self, df: DataFrame) -> None:
        # Writing many small files dominates the cost, so use all cores regardless of the row count.
        repartitioned_df = df.repartition(
            self._spark.sparkContext.defaultParallelism, *EDITION_KEYS
        )
        replace_partitions(repartitioned_df, self._path, EDITION_KEYS)


def _with_revision(df: DataFrame, revision: int) -> DataFrame:
    return df.select(*REPORT_COLUMNS, lit(revision).cast("bigint").alias("revision"))


def _find_changed_editions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the editions whose rows differ between the inputs, with statistics rounded as they are for ranking.

    ``has_rows`` is true if the edition is present in ``incoming_df``.
    """
    combined_df = existing_df.withColumn("side", lit(-1)).unionByName(
        incoming_df.withColumn("side", lit(1))
    )
    rounded_df = combined_df.withColumns(
        {name: round_for_comparison(name) for name in ("std_incr_rate", "total_incr")}
    )
    row_diffs = rounded_df.groupBy(*incoming_df.columns).agg(
        F.sum("side").alias("balance"), F.max("side").alias("side")
    )
    editions = row_diffs.groupBy(*EDITION_KEYS).agg(
        bool_or(col("balance") != 0).alias("differs"),
        bool_or(col("side") == 1).alias("has_rows"),
    )
    return editions.where("differs")


def get_catch_up_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return ``<output>/caught_up``: the incomplete editions that a catch-up run has processed."""
    schema = "report string, period_to date, cause string"
    return AppendOnlyTable(
        spark,
        f"{output}/caught_up",
        schema,
        EDITION_KEYS,
        partition_by_column("report"),
    )


class Outbox:
    """``<output>/outbox``: messages queued for a notifier, partitioned by edition."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "report string, period_to date, seq bigint, message_type string, currency string, screen string, "
            "caption string, figis array<string>, message string"
        )
        partitioning = Partitioning("edition", concat_ws("-", *EDITION_KEYS))
        self._table = AppendOnlyTable(
            spark, f"{output}/outbox", schema, [*EDITION_KEYS, "seq"], partitioning
        )

    def queue(self, messages: DataFrame) -> DataFrame:
        """Insert the messages that are not queued yet, and return all queued messages for their editions."""
        messages = checkpoint(messages)
        self._table.insert(messages)
        return self._table.read(self._table.partitioning.of_rows(messages))
