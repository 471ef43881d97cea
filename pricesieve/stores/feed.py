"""A partitioned copy of the raw feed with precomputed counts, so downstream jobs can prune it and scan it once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pricesieve.functions.times import month_label, utc_date
from pricesieve.operators.joins import join_lookup
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.parquet import empty_dataframe, replace_partitions, replace_table
from pricesieve.sinks.partitioning import Partitioning, partition_by_column
from pricesieve.sources.layout import HOT_KEY_COLUMN
from pricesieve.sources.schemas import SCHEMAS
from pricesieve.sources.tables import Inputs


class FeedStore:
    """A data folder whose ``candles.parquet`` is partitioned by the ``month`` of the candles' time and by ``load``.

    ``delivery_counts`` holds each figi's totals. From the load in which its deliveries pass ``flood_rows``, its rows
    go to folders marked ``flooding``. A job then knows what to reduce before its shuffle without counting anything.
    """

    def __init__(self, spark: SparkSession, folder: str, flood_rows: int) -> None:
        self._spark = spark
        self._tables = Inputs(spark, folder)
        self._by_month = Partitioning("month", month_label(utc_date("time")))
        self._floods = col("n_deliveries") > flood_rows
        # Loads alternate between two partitions, so a retried load can still read the previous totals.
        schema = "figi string, n_rows bigint, n_deliveries bigint, first_dt date, last_dt date, turn string"
        self._totals = DerivedTable(
            spark,
            f"{folder}/delivery_counts",
            schema,
            ["figi", "turn"],
            partition_by_column("turn"),
        )

    def absorb(self, candles: DataFrame, load: int) -> None:
        """Ingest the next load and update the counts. Retrying the last load overwrites it without duplicating rows."""
        current_slot = str(load % 2)
        previous_slot = str(1 - load % 2)
        candle_date = utc_date("time")
        increments = candles.select(
            "figi",
            lit(1),
            (col("resolution") == "day").cast("int"),
            candle_date,
            candle_date,
        )
        combined_counts = (
            self._totals.read([previous_slot]).drop("turn").union(increments)
        )
        self._totals.overwrite(
            _aggregate_counts_by_figi(combined_counts, F.sum).withColumn(
                "turn", lit(current_slot)
            )
        )

        hot_keys = (
            self._totals.read([current_slot])
            .where(self._floods)
            .select("figi", lit(True).alias(HOT_KEY_COLUMN))
        )
        flagged_df = join_lookup(candles, hot_keys, ["figi"], "left").fillna(
            False, [HOT_KEY_COLUMN]
        )
        flagged_df = flagged_df.withColumn("load", lit(load))
        partition_cols = ["month", HOT_KEY_COLUMN, "load"]
        # This sort order lets Parquet min/max statistics skip other resolutions and other days within a month.
        sorted_df = self._by_month.spread(flagged_df).sortWithinPartitions(
            *partition_cols, "resolution", "time"
        )
        replace_partitions(sorted_df, self._tables.path("candles"), partition_cols)

    def counts(self) -> DataFrame:
        """Return each figi's row count, daily candle count, first and last date, and hot key flag (``floods``)."""
        return _aggregate_counts_by_figi(self._totals.read(), F.max).withColumn(
            "floods", self._floods
        )

    def complete(self, instruments: DataFrame) -> None:
        """Finalize the store by writing the instrument catalog, which jobs need alongside the candles."""
        replace_table(instruments, self._tables.path("instruments"))
        if not self._by_month.of_folder(
            self._spark, candles_path := self._tables.path("candles")
        ):
            # Write an empty file, because Spark cannot infer the schema of a table with no files.
            empty_df = empty_dataframe(
                self._spark, StructType.fromDDL(SCHEMAS["candles"])
            )
            empty_df.write.parquet(
                f"{candles_path}/month=none/{HOT_KEY_COLUMN}=false/load=0"
            )


def _aggregate_counts_by_figi(
    counts: DataFrame, count_agg: Callable[[str], Column]
) -> DataFrame:
    aggregations = {
        "n_rows": count_agg,
        "n_deliveries": count_agg,
        "first_dt": F.min,
        "last_dt": F.max,
    }
    return counts.groupBy("figi").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
