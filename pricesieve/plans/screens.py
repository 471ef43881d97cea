"""Jobs that rank instruments within their market. Prices are never converted between currencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricesieve.operators.frontier import compute_pareto_layers
from pricesieve.operators.growth import MARKET_KEYS, STAT_COLUMNS, compute_series_stats
from pricesieve.operators.screens import (
    GROWTH_SIDES,
    VOLATILITY_SIDES,
    run_requested_screens,
    apply_screens,
    rank_extremes,
    rank_monthly_leaders,
    build_standard_screens,
    build_volatility_shortlists,
)
from pricesieve.periods import Period
from pricesieve.plans.defaults import ONE_YEAR, SIXTY_DAYS
from pricesieve.plans.loaders import load_market, load_recent
from pricesieve.plans.statistics import monthly_stats, period_stats
from pricesieve.sources.tables import Inputs


def top_volatility(
    spark: SparkSession, data_dir: str, *, size: int = 20, period: Period = SIXTY_DAYS
) -> DataFrame:
    """List each market's least and most volatile instruments, regardless of growth."""
    ranked = rank_extremes(
        period_stats(spark, data_dir, period=period),
        "std_incr_rate",
        VOLATILITY_SIDES,
        size,
    )
    return ranked.select(*MARKET_KEYS, "side", "rank", "figi", "name", *STAT_COLUMNS)


def top_growth(
    spark: SparkSession, data_dir: str, *, size: int = 10, period: Period = SIXTY_DAYS
) -> DataFrame:
    """List each market's top and bottom instruments by growth."""
    ranked = rank_extremes(
        period_stats(spark, data_dir, period=period), "total_incr", GROWTH_SIDES, size
    )
    return ranked.select(*MARKET_KEYS, "side", "rank", "figi", "name", *STAT_COLUMNS)


def two_stage_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    top_std: int = 20,
    top_incr: int = 5,
    period: Period = SIXTY_DAYS,
) -> DataFrame:
    """List the top and bottom instruments by growth within each market's low- and high-volatility shortlists."""
    shortlists = build_volatility_shortlists(
        period_stats(spark, data_dir, period=period), top_std
    )
    ranked = rank_extremes(
        shortlists, "total_incr", GROWTH_SIDES, top_incr, [*MARKET_KEYS, "std_side"]
    )
    return ranked.select(
        *MARKET_KEYS,
        "std_side",
        col("side").alias("incr_side"),
        "rank",
        "std_rank",
        "figi",
        *STAT_COLUMNS,
    )


def research_screens(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ONE_YEAR,
    keep_days: int = 35,
    top_std: int = 100,
    top_incr: int = 10,
    kind: str = "etf",
    currencies: Sequence[str] = ("rub", "usd"),
) -> DataFrame:
    """Run broad ``calm``, ``volatile`` and ``growth`` screens on the last ``keep_days`` days of a longer period.

    Eligibility is based on closes over the whole period, so an instrument with only one recent close is still included.
    """
    catalog, recent_closes = load_recent(
        spark, data_dir, period, keep_days, kind, currencies
    )
    stats = compute_series_stats(recent_closes, min_closes=1).join(catalog, "figi")
    ranked = apply_screens(
        stats, build_standard_screens(top_std, top_incr), ["currency"]
    )
    return ranked.select("currency", "screen", "rank", "figi", "name", *STAT_COLUMNS)


def requested_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every screen in ``screen_requests``, each with its own period and settings, in one pass over the feed."""
    ranked = run_requested_screens(
        *load_market(spark, data_dir), Inputs(spark, data_dir).read("screen_requests")
    )
    return ranked.select("request_id", "rank", "figi", "name", *STAT_COLUMNS)


def monthly_leaders(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """List the top instruments by growth per month and market, with the previous month's rank to show persistence."""
    leaders = rank_monthly_leaders(monthly_stats(spark, data_dir), size)
    return leaders.select(
        "month", *MARKET_KEYS, "rank", "figi", "total_incr", "previous_rank"
    )


def frontier_layers(
    spark: SparkSession, data_dir: str, *, layers: int = 5, period: Period = SIXTY_DAYS
) -> DataFrame:
    """Rank each market into Pareto layers by low volatility and high growth; layer 1 is the non-dominated set."""
    pareto_layers = compute_pareto_layers(
        period_stats(spark, data_dir, period=period), layers
    )
    return pareto_layers.select(
        "figi", *MARKET_KEYS, "layer", "std_incr_rate", "total_incr"
    )
