"""Stores for daily close prices and the monthly statistics derived from them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, struct, when

from pricesieve.functions.times import month_label, month_start
from pricesieve.operators.closes import (
    PRECEDENCE,
    prepare_deliveries,
    deduplicate_by_month,
    winners,
)
from pricesieve.operators.growth import compute_monthly_stats
from pricesieve.periods import Period, midnight
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.loads import LoadPartitionedTable
from pricesieve.sinks.partitioning import partition_by_column, partition_by_month
from pricesieve.sources.layout import build_period_filter


class CloseStore:
    """Stores one candle per instrument, day and load in ``<output>/closes``, partitioned by month and load.

    Load numbers increase monotonically. Each row records the load that first inserted its key and the load that
    supplied its current candle, so the effect of a load can be audited and replaying a load is idempotent.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "figi string, dt date, time timestamp, loaded_at timestamp, closed double, "
            "first_load bigint, last_load bigint"
        )
        self.table = LoadPartitionedTable(
            spark, f"{output}/closes", schema, partition_by_month("dt"), _settle
        )

    def absorb(
        self, candles: DataFrame, load: int, counts: DataFrame | None = None
    ) -> None:
        """Upsert raw candles. An existing row is replaced only by a candle with higher precedence.

        Passing the ``counts`` used by ``deduplicate_by_month`` shuffles the candles once instead of twice.
        """
        load_number = lit(load).cast("bigint")
        deliveries = prepare_deliveries(candles)
        closes = (
            winners(deliveries)
            if counts is None
            else deduplicate_by_month(deliveries, counts)
        )
        self.table.add(
            closes.withColumns({"first_load": load_number, "last_load": load_number}),
            is_spread=counts is not None,
        )

    def effect_of(self, load: int) -> DataFrame:
        """Return all closes with the ``action`` that ``load`` applied to each: ``inserted``, ``updated`` or ``kept``."""
        action = when(col("first_load") == load, "inserted").when(
            col("last_load") == load, "updated"
        )
        return self.table.read().select(
            "figi", "dt", *PRECEDENCE, action.otherwise("kept").alias("action")
        )


def _settle(rivals: DataFrame) -> DataFrame:
    preferred_candle = F.max(
        struct(*PRECEDENCE, (-col("last_load")).alias("seniority"))
    ).alias("best")
    deduplicated_df = rivals.groupBy("figi", "dt").agg(
        preferred_candle, F.min("first_load").alias("first_load")
    )
    return deduplicated_df.select("figi", "dt", "best.*", "first_load").withColumn(
        "last_load", -col("seniority")
    )


class MonthlyStatsStore:
    """Stores one row per instrument and month in ``<output>/monthly_stats``, partitioned by month."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "figi string, month string, currency string, kind string, "
            "std_incr_rate double, total_incr double, count bigint"
        )
        self.table = DerivedTable(
            spark,
            f"{output}/monthly_stats",
            schema,
            ["figi", "month"],
            partition_by_column("month"),
        )

    def fill(self, catalog: DataFrame, candles: DataFrame) -> None:
        """Compute and write the statistics for every instrument-month in ``candles``."""
        self.table.overwrite(
            compute_monthly_stats(catalog, winners(prepare_deliveries(candles)))
        )

    def refresh(
        self, catalog: DataFrame, candles: DataFrame, new_candles: DataFrame
    ) -> None:
        """Recompute the instrument-months affected by ``new_candles`` from the full ``candles`` history."""
        stale_keys = self.table.outdated(get_instrument_months(new_candles), catalog)
        instrument_months = stale_keys.select(
            "figi", col("month").cast("date").alias("first_day")
        )
        self.table.upsert(
            compute_monthly_stats(
                catalog, get_closes_for_months(candles, instrument_months)
            )
        )


def get_instrument_months(candles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each ``figi, month`` with daily candles. ``extra_columns`` may include ``first_day`` and ``count``."""
    monthly_counts = (
        prepare_deliveries(candles)
        .groupBy("figi", month_start("dt").alias("first_day"))
        .count()
    )
    return monthly_counts.select(
        "figi", month_label("first_day").alias("month"), *extra_columns
    )


def get_closes_for_months(
    candles: DataFrame, instrument_months: DataFrame
) -> DataFrame:
    """Return the closes for the ``figi, first_day`` keys in ``instrument_months``, pruning other months from the scan."""
    month_ranges = (
        instrument_months.select("first_day", add_months("first_day", 1))
        .distinct()
        .collect()
    )
    month_filters = (
        build_period_filter(candles, Period(midnight(start), midnight(end)))
        for start, end in sorted(month_ranges)
    )
    closes = winners(
        prepare_deliveries(candles.where(reduce(or_, month_filters, lit(False)))),
        catalog=instrument_months,
    )
    return closes.withColumn("first_day", month_start("dt")).join(
        instrument_months, ["figi", "first_day"], "left_semi"
    )
