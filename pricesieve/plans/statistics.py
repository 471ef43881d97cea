"""Jobs that compute growth and volatility statistics.

``incr_rate`` is the ratio of a close to the previous close. ``std_incr_rate`` is the sample standard deviation of
those ratios, ``total_incr`` their product and ``count`` the number of closes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricesieve.functions.jumps import JUMP_DOWN, JUMP_UP
from pricesieve.operators.adjusting import adjust_closes
from pricesieve.operators.growth import (
    MARKET_KEYS,
    STAT_COLUMNS,
    compute_max_drawdowns,
    compute_stats_with_catalog,
    compute_equal_weight_index,
    compute_market_moves,
    compute_monthly_stats,
    compute_rolling_stats,
    with_growth,
)
from pricesieve.operators.history import filter_valid_assets, drop_short_series
from pricesieve.operators.many_periods import compute_lookback_stats
from pricesieve.operators.screens import rank_all
from pricesieve.operators.segments import compute_stats_in_load_order
from pricesieve.operators.sketches import estimate_move_quantiles
from pricesieve.periods import ALL_TIME, Period
from pricesieve.plans.defaults import ANALYSIS_DAY, ETF_DUE, FOUR_YEARS, SIXTY_DAYS
from pricesieve.plans.loaders import load_closes, load_history, load_market
from pricesieve.scratch import resolve_output_dir
from pricesieve.sources.tables import Inputs
from pricesieve.stores.arrivals import pending_loads
from pricesieve.stores.closes import MonthlyStatsStore, get_instrument_months


def period_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = SIXTY_DAYS,
    kind: str | None = None,
) -> DataFrame:
    """Aggregate each instrument's closes in a period into the volatility, growth and count used by the screens."""
    return compute_stats_with_catalog(*load_closes(spark, data_dir, period, kind))


def enriched_history(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return the price history with each day's ratio, cumulative growth and total growth."""
    history = with_growth(load_history(spark, data_dir, period))
    return history.select("figi", "dt", "closed", "incr_rate", "cum_incr", "total_incr")


def nested_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for the saved asset lists as analysts saw them: in load order, without deduplication."""
    return compute_stats_in_load_order(
        filter_valid_assets(Inputs(spark, data_dir).read("assets"))
    )


def monthly_stats(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compute statistics per instrument and calendar month, treating each month independently."""
    return compute_monthly_stats(*load_closes(spark, data_dir, period))


def monthly_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: datetime = ANALYSIS_DAY,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update ``<output>/monthly_stats`` with candles loaded at or after ``new_since``.

    Only unprocessed files (all files on the first run) are ingested, including any earlier candles they contain.
    Only the affected instrument-months are recomputed. ``refreshed`` flags those with a candle loaded at or after
    ``new_since``.
    """
    inputs = Inputs(spark, data_dir)
    store = MonthlyStatsStore(spark, resolve_output_dir(spark, output))
    with pending_loads(inputs, "candles", "loaded_at", new_since, store.table.path) as (
        earlier_candles,
        new_candles,
    ):
        catalog, candles = load_market(spark, data_dir)
        if store.table.is_built():
            new_candles = new_candles.unionByName(earlier_candles)
        else:
            store.fill(catalog, earlier_candles)
        store.refresh(catalog, candles, new_candles)
    refreshed_months = get_instrument_months(
        candles.where(Period(start=new_since).holds("loaded_at"))
    )
    flagged_stats = store.table.read().join(
        refreshed_months.withColumn("refreshed", lit(True)), ["figi", "month"], "left"
    )
    return flagged_stats.fillna(False, ["refreshed"])


def multi_lookback_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    end: datetime = ETF_DUE,
    lookbacks: Sequence[int] = (5, 35, 60, 365, 1460),
) -> DataFrame:
    """Compute each instrument's statistics and growth rank within its market for each lookback window."""
    stats = compute_lookback_stats(*load_market(spark, data_dir), end, lookbacks)
    ranked = rank_all(stats, ["days", *MARKET_KEYS], "total_incr", "growth_rank")
    return ranked.select("days", "figi", *MARKET_KEYS, *STAT_COLUMNS, "growth_rank")


def rolling_stats(
    spark: SparkSession, data_dir: str, *, days: int = 60, period: Period = ALL_TIME
) -> DataFrame:
    """Compute statistics over a rolling window of ``days`` calendar days ending on each trading day."""
    _, closes = load_closes(spark, data_dir, period)
    return compute_rolling_stats(closes, days)


def max_drawdown(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    kind: str | None = None,
) -> DataFrame:
    """Compute each instrument's maximum drawdown, which captures gradual declines that a volatility screen misses.

    Closes are adjusted as in ``adjusted_history``, so stock splits and bad prints do not count as declines. An
    instrument that never declined has a ``drawdown`` of 0 and null dates.
    """
    _, closes = load_closes(spark, data_dir, period, kind)
    return compute_max_drawdowns(
        adjust_closes(drop_short_series(closes), JUMP_UP, JUMP_DOWN)
    )


def market_index(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Build an equal-weighted index (base 100) per kind and currency, as a benchmark for the picks' growth."""
    return compute_equal_weight_index(
        compute_market_moves(*load_closes(spark, data_dir, period))
    )


def approx_ratio_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 50, 95, 99),
    period: Period = ALL_TIME,
) -> DataFrame:
    """Estimate quantiles of daily price moves per market and month, to help identify outliers."""
    return estimate_move_quantiles(
        compute_market_moves(*load_closes(spark, data_dir, period)), percents
    )
