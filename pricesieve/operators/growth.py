"""Growth and volatility statistics of daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lag,
    lead,
    lit,
    log,
    struct,
    unix_date,
    when,
)

from pricesieve.functions.prices import (
    round_for_comparison,
    nan_to_null,
    stddev_from_sums,
    growth_aggregates,
    growth_ratio,
)
from pricesieve.functions.times import month_label, month_start
from pricesieve.operators.closes import build_daily_closes
from pricesieve.operators.history import (
    MIN_CLOSES,
    date_ordered_window,
    full_series_window,
)
from pricesieve.periods import Period

STAT_COLUMNS = ("std_incr_rate", "total_incr", "count")
MARKET_KEYS = ("kind", "currency")


def with_ratio(closes: DataFrame, *group_keys: str) -> DataFrame:
    """Add ``incr_rate``, the ratio of each close to the previous one regardless of date gaps. The first row gets 1."""
    return closes.withColumn(
        "incr_rate",
        growth_ratio(
            col("closed"), lag("closed").over(date_ordered_window(*group_keys))
        ),
    )


def with_growth(closes: DataFrame) -> DataFrame:
    """Add ``incr_rate``, its running product ``cum_incr``, and the final product ``total_incr``."""
    cumulative_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    product = F.product("incr_rate")
    return with_ratio(closes).withColumns(
        {
            "cum_incr": nan_to_null(product.over(cumulative_window)),
            "total_incr": nan_to_null(product.over(full_series_window())),
        }
    )


def compute_series_stats(
    closes: DataFrame, *group_keys: str, min_closes: int = MIN_CLOSES
) -> DataFrame:
    """Compute volatility, growth and row count, grouped by instrument and ``group_keys``."""
    stats = (
        with_ratio(closes, *group_keys)
        .groupBy("figi", *group_keys)
        .agg(*growth_aggregates())
    )
    return stats.where(col("count") >= min_closes)


def compute_stats_with_catalog(catalog: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the catalog attributes and statistics of each instrument with enough closes."""
    return (
        compute_series_stats(closes)
        .join(catalog, "figi")
        .select("figi", "name", "currency", "kind", *STAT_COLUMNS)
    )


def compute_period_stats(
    catalog: DataFrame, candles: DataFrame, period: Period
) -> DataFrame:
    """Build a period's daily closes from raw candles and apply ``compute_stats_with_catalog``."""
    return compute_stats_with_catalog(
        catalog, build_daily_closes(catalog, candles, period)
    )


def compute_monthly_stats(catalog: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute statistics independently for each calendar month, with no carryover between months."""
    stats = compute_series_stats(
        closes.withColumn("month", month_start("dt")), "month"
    ).join(catalog, "figi")
    return stats.select(
        "figi", month_label("month").alias("month"), "currency", "kind", *STAT_COLUMNS
    )


def compute_rolling_stats(closes: DataFrame, days: int) -> DataFrame:
    """Compute statistics over the trailing ``days`` calendar days of each row, skipping windows with too few closes.

    A window's first ratio is 1, not the move from the close before it. Each row therefore stores its move to the
    *next* close, and the window frame covers only the preceding rows; the initial 1 only adds to the count.
    """
    day_window = Window.partitionBy("figi").orderBy("day")
    preceding_window = day_window.rangeBetween(1 - days, -1)
    moves = (
        closes.withColumn("day", unix_date("dt"))
        .withColumn(
            "move", growth_ratio(lead("closed").over(day_window), col("closed"))
        )
        .withColumn("excess", col("move") - 1)
    )
    rolling_sums = moves.withColumns(
        {
            "count": count("*").over(preceding_window) + 1,
            "excess": F.sum("excess").over(preceding_window),
            "excess_squared": F.sum(col("excess") ** 2).over(preceding_window),
            "total_incr": nan_to_null(F.product("move").over(preceding_window)),
        }
    )
    volatility = stddev_from_sums(col("count"), col("excess"), col("excess_squared"))
    stats = rolling_sums.where(col("count") >= MIN_CLOSES).withColumn(
        "std_incr_rate", volatility
    )
    return stats.select("figi", "dt", *STAT_COLUMNS)


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown over its positive closes, or 0 with null dates if it never declined.

    Ties go to the earliest drawdown, which starts on the last day at the peak price. Closes are compared by
    rounded log price, so that rounding errors from split adjustment do not register as drawdowns.
    """
    cumulative_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_prices = closes.withColumn("level", round_for_comparison(log("closed")))
    with_peaks = log_prices.withColumn(
        "peak", F.max(struct("level", "dt", "closed")).over(cumulative_window)
    )
    log_drawdown = round_for_comparison(col("level") - col("peak.level"))
    drawdown = when(
        log_drawdown < 0, struct(log_drawdown.alias("depth"), "dt", "closed", "peak")
    )
    max_drawdowns = with_peaks.groupBy("figi").agg(F.min(drawdown).alias("fall"))
    return max_drawdowns.select(
        "figi",
        col("fall.peak.dt").alias("peak_dt"),
        col("fall.peak.closed").alias("peak_closed"),
        col("fall.dt").alias("trough_dt"),
        col("fall.closed").alias("trough_closed"),
        coalesce(1 - col("fall.closed") / col("fall.peak.closed"), lit(0.0)).alias(
            "drawdown"
        ),
    )


def compute_market_moves(catalog: DataFrame, closes: DataFrame) -> DataFrame:
    """Return ``kind, currency, dt, move`` for each pair of consecutive closes that are both positive."""
    with_previous = closes.withColumn(
        "previous", lag("closed").over(date_ordered_window())
    )
    valid_pairs = with_previous.where((col("closed") > 0) & (col("previous") > 0)).join(
        catalog, "figi"
    )
    return valid_pairs.select(
        *MARKET_KEYS, "dt", (col("closed") / col("previous")).alias("move")
    )


def compute_equal_weight_index(moves: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute each market's index by compounding its daily geometric mean move, starting from ``base``."""
    daily_returns = moves.groupBy(*MARKET_KEYS, "dt").agg(
        count("*").alias("n_instruments"), avg(log("move")).alias("log_rate")
    )
    cumulative_log_return = F.sum("log_rate").over(
        Window.partitionBy(*MARKET_KEYS).orderBy("dt")
    )
    index_levels = daily_returns.withColumns(
        {"mean_rate": exp("log_rate"), "index_level": base * exp(cumulative_log_return)}
    )
    return index_levels.drop("log_rate")
