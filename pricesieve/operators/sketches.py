"""Feed-wide aggregates whose shuffle size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from pricesieve.functions.times import floor_div, month_label, month_start
from pricesieve.operators.growth import MARKET_KEYS

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 kB.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_active_instruments(
    candles: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Return each trading day's row count and ``active_<n>d``, the approximate distinct figi count over ``n`` days.

    One HyperLogLog sketch is built per day. Sketches are partitioned into blocks as long as the longest
    window, and each block also receives the previous block's sketches, which covers its full lookback.
    """
    figi_sketch = hll_sketch_agg(xxhash64("figi"), _SKETCH_BITS).alias("figis")
    daily = (
        candles.groupBy("dt")
        .agg(count("*").alias("n_rows"), figi_sketch)
        .withColumn("day", unix_date("dt"))
    )
    block_id = floor_div(col("day"), max(window_days))
    blocks = daily.withColumn("block", explode(array(block_id, block_id + 1)))
    block_window = Window.partitionBy("block").orderBy("day")
    estimates = {
        f"active_{days}d": hll_sketch_estimate(
            hll_union_agg("figis").over(block_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return (
        blocks.withColumns(estimates)
        .where(col("block") == block_id)
        .select("dt", "n_rows", *estimates)
    )


def estimate_move_quantiles(moves: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the price move count and approximate percentiles (``p05`` etc.) per market and month."""
    quantiles = percentile_approx(
        "move", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    monthly = moves.groupBy(month_start("dt").alias("month"), *MARKET_KEYS).agg(
        count("*").alias("n_moves"), quantiles.alias("quantiles")
    )
    columns = [
        col("quantiles")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
    return monthly.select(
        *MARKET_KEYS, month_label("month").alias("month"), "n_moves", *columns
    )


def find_heavy_hitters(candles: DataFrame, min_share: float) -> DataFrame:
    """Return the figis that account for at least ``min_share`` of all rows.

    Partial aggregation shuffles one count per figi per task, so exact counts cost no more than estimates.
    """
    counts = candles.groupBy("figi").agg(count("*").alias("est_rows"))
    with_total = counts.withColumn("total_rows", candles.agg(count("*")).scalar())
    return with_total.where(col("est_rows") / col("total_rows") >= min_share)
