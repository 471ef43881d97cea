"""Jobs that group instruments by price behavior, to show when several picks carry the same exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricesieve.operators.similarity import (
    correlated_pairs,
    families,
    build_movement_profiles,
)
from pricesieve.operators.styles import cluster_styles
from pricesieve.periods import Period
from pricesieve.plans.defaults import SIXTY_DAYS
from pricesieve.plans.loaders import load_market
from pricesieve.plans.statistics import period_stats
from pricesieve.scratch import checkpoint


def _load_fund_profiles(
    spark: SparkSession, data_dir: str, period: Period, min_closes: int
) -> DataFrame:
    return checkpoint(
        build_movement_profiles(
            *load_market(spark, data_dir, "etf"), period, min_closes
        )
    )


def lookalike_funds(
    spark: SparkSession,
    data_dir: str,
    *,
    correlation: float = 0.95,
    min_closes: int = 20,
    period: Period = SIXTY_DAYS,
) -> DataFrame:
    """Find pairs of same-currency ETFs whose daily returns have at least the given correlation.

    The reported correlations are exact, but the search is approximate: it misses about 0.1% of pairs at the threshold.
    """
    return correlated_pairs(
        _load_fund_profiles(spark, data_dir, period, min_closes), correlation
    )


def fund_families(
    spark: SparkSession,
    data_dir: str,
    *,
    correlation: float = 0.99,
    min_closes: int = 20,
    period: Period = SIXTY_DAYS,
) -> DataFrame:
    """Group correlated ETFs into families (connected components) and flag the highest-growth fund in each.

    A family is identified by its lowest figi. The grouping is exact.
    """
    return families(
        _load_fund_profiles(spark, data_dir, period, min_closes), correlation
    )


def risk_return_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 6,
    period: Period = SIXTY_DAYS,
) -> DataFrame:
    """Cluster the instruments of each kind into styles by their volatility and growth percentile ranks."""
    return cluster_styles(period_stats(spark, data_dir, period=period), clusters)
