"""Compute series statistics by merging partial aggregates of consecutive segments, without rescanning closes.

A segment summary holds ``n_rows``, ``first_closed`` and ``last_closed``, plus aggregates of the ratios within the
segment: their product (``growth``), the sum of ``ratio - 1`` (``excess``) and its sum of squares (``excess_squared``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    element_at,
    get,
    lag,
    lit,
    max_by,
    min_by,
    product,
    size,
    struct,
    transform,
)

from pricesieve.functions.prices import (
    nan_to_null,
    stddev_from_sums,
    finite_or_null,
    growth_ratio,
)
from pricesieve.functions.times import month_label, month_start
from pricesieve.operators.catalog import IDENTITY_COLUMNS
from pricesieve.operators.growth import with_ratio
from pricesieve.operators.history import MIN_CLOSES
from pricesieve.operators.joins import join_lookup
from pricesieve.operators.ordering import accumulate_before


def _segment_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge segments. Each segment must have the preceding close in ``previous_closed``."""
    boundary_ratio = growth_ratio(col("first_closed"), col("previous_closed"))
    excess = F.sum(col("excess") + (boundary_ratio - 1))
    excess_squared = F.sum(col("excess_squared") + (boundary_ratio - 1) ** 2)
    return [
        stddev_from_sums(F.sum("n_rows"), excess, excess_squared).alias(
            "std_incr_rate"
        ),
        product(col("growth") * boundary_ratio).alias("growth"),
    ]


def build_month_segments(closes: DataFrame) -> DataFrame:
    """Build one segment summary per instrument and month, including the month's ``last_dt``."""
    excess = col("incr_rate") - 1
    monthly_groups = with_ratio(
        closes.withColumn("month", month_start("dt")), "month"
    ).groupBy("figi", "month")
    return monthly_groups.agg(
        count("*").alias("n_rows"),
        min_by("closed", "dt").alias("first_closed"),
        max_by("closed", "dt").alias("last_closed"),
        F.max("dt").alias("last_dt"),
        product("incr_rate").alias("growth"),
        F.sum(excess).alias("excess"),
        F.sum(excess * excess).alias("excess_squared"),
    ).withColumn("month", month_label("month"))


def merge_month_segments(segments: DataFrame) -> DataFrame:
    """Return all-time statistics and the latest close for each instrument with at least ``MIN_CLOSES`` closes."""
    previous_close = lag("last_closed").over(
        Window.partitionBy("figi").orderBy("month")
    )
    stats = (
        segments.withColumn("previous_closed", previous_close)
        .groupBy("figi")
        .agg(
            *_segment_merge_aggregates(),
            F.sum("n_rows").alias("count"),
            F.max("last_dt").alias("last_dt"),
            max_by("last_closed", "last_dt").alias("last_closed"),
        )
    )
    return (
        stats.where(col("count") >= MIN_CLOSES)
        .withColumn("total_incr", nan_to_null(col("growth")))
        .drop("growth")
    )


def _build_list_segments(assets: DataFrame) -> DataFrame:
    """Build one segment summary per saved list of closes, using array functions within each row."""
    ratios = transform(
        "closes", lambda closed, index: growth_ratio(closed, get("closes", index - 1))
    )
    return (
        assets.withColumn(
            "closes", transform("closed.value", lambda value: finite_or_null(value))
        )
        .withColumn("ratios", ratios)
        .select(
            "asset_pos",
            *IDENTITY_COLUMNS,
            size("closes").alias("n_rows"),
            size(array_compact("closed.dttm")).alias("n_dated"),
            get("closes", 0).alias("first_closed"),
            element_at("closes", -1).alias("last_closed"),
            aggregate("ratios", lit(1.0), lambda acc, ratio: acc * ratio).alias(
                "growth"
            ),
            aggregate("ratios", lit(0.0), lambda acc, ratio: acc + (ratio - 1)).alias(
                "excess"
            ),
            aggregate(
                "ratios", lit(0.0), lambda acc, ratio: acc + (ratio - 1) ** 2
            ).alias("excess_squared"),
        )
    )


def compute_stats_in_load_order(assets: DataFrame) -> DataFrame:
    """Compute statistics for saved lists of closes in load order, without sorting by date.

    All lists of a figi form one series. Volatility and the count of dated points are computed per saved
    name and currency, while growth is computed over the whole series.
    """
    last_close_cols = {"previous": struct("asset_pos", "last_closed")}
    segments = accumulate_before(
        _build_list_segments(assets), ["figi"], ["asset_pos"], F.max, last_close_cols
    )
    group_stats = (
        segments.withColumn("previous_closed", col("previous.last_closed"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*_segment_merge_aggregates(), F.sum("n_dated").alias("count"))
    )
    total_growth = group_stats.groupBy("figi").agg(
        nan_to_null(product("growth")).alias("total_incr")
    )
    return join_lookup(group_stats, total_growth, ["figi"]).select(
        *IDENTITY_COLUMNS, "std_incr_rate", "total_incr", "count"
    )
