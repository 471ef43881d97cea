"""Jobs that evaluate the screens across all past report editions.

If ``published`` is set to the report jobs' ``output`` directory, a job reads the editions from that report table
instead of recomputing them from the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricesieve.operators.closes import prepare_deliveries, profile_feed
from pricesieve.operators.editions import (
    compute_first_known_stats,
    filter_on_time_deliveries,
    compact_hot_keys,
)
from pricesieve.operators.reports import ETF_REPORT, REPORTS, places, with_period_dates
from pricesieve.operators.track_record import (
    compute_forward_growth,
    find_rank_changes,
    find_streaks,
    sweep_settings,
    compute_turnover,
)
from pricesieve.plans.loaders import compute_final_picks, load_market, load_picks
from pricesieve.scratch import checkpoint


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks that changed between first publication and now because of late or corrected candles."""
    catalog, candles = load_market(spark, data_dir)
    hot_key_flag, latest_load_time = profile_feed(candles)
    # Share these inputs so the two versions do not each clean the catalog and detect and compact hot keys.
    catalog = checkpoint(catalog.drop("name"))
    candles = compact_hot_keys(candles, hot_key_flag, REPORTS)
    first_known_stats = compute_first_known_stats(
        catalog,
        filter_on_time_deliveries(catalog, prepare_deliveries(candles), REPORTS),
        REPORTS,
        latest_load_time,
    )
    return find_rank_changes(
        with_period_dates(places(first_known_stats, REPORTS)),
        compute_final_picks(catalog, candles, latest_load_time),
    )


def screen_turnover(
    spark: SparkSession, data_dir: str, *, published: str | None = None
) -> DataFrame:
    """List the instruments that entered and exited each screen per edition, i.e. the trades needed to track it."""
    return compute_turnover(load_picks(spark, data_dir, published), REPORTS)


def screen_streaks(
    spark: SparkSession, data_dir: str, *, published: str | None = None
) -> DataFrame:
    """Find each instrument's streaks of consecutive editions in a screen, with the best rank in each streak."""
    return find_streaks(load_picks(spark, data_dir, published), REPORTS)


def screen_forward_growth(
    spark: SparkSession, data_dir: str, *, horizon_days: int = 7
) -> DataFrame:
    """Compare the picks' growth with their market's over the ``horizon_days`` days after each edition."""
    return compute_forward_growth(*load_market(spark, data_dir), REPORTS, horizon_days)


def screen_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[int] = (35, 60),
    top_stds: Sequence[int] = (20, 100),
    top_incrs: Sequence[int] = (5, 10),
    horizon_days: int = 7,
) -> DataFrame:
    """Backtest the ETF report's two-stage screens over a parameter grid and aggregate the picks' forward growth."""
    return sweep_settings(
        *load_market(spark, data_dir),
        ETF_REPORT,
        lookbacks,
        top_stds,
        top_incrs,
        horizon_days,
    )
