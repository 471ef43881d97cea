"""Turnover of screen picks across report editions, and backtests of their forward growth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lag,
    median,
    size,
    sort_array,
    unix_date,
    when,
)

from pricesieve.functions.literals import explode_distinct
from pricesieve.functions.prices import finite_or_null
from pricesieve.functions.times import MICROS_PER_DAY, micros_to_date
from pricesieve.operators.closes import get_latest_load_time
from pricesieve.operators.editions import compute_final_stats
from pricesieve.operators.joins import join_lookup
from pricesieve.operators.ordering import compute_exact_median, sized_checkpoint
from pricesieve.operators.reports import EDITION_KEYS, Report, places, setting
from pricesieve.operators.screens import rank_extremes, build_volatility_shortlists
from pricesieve.periods import Period, to_micros
from pricesieve.scratch import checkpoint

SCREEN_KEYS = ("report", "currency", "screen")


def find_rank_changes(first_picks: DataFrame, final_picks: DataFrame) -> DataFrame:
    """Return the picks whose rank differs between two versions of the same editions; a missing rank is null."""
    join_keys = [*EDITION_KEYS, "currency", "screen", "figi"]
    joined = first_picks.select(*join_keys, col("rank").alias("first_rank")).join(
        final_picks.select(*join_keys, col("rank").alias("final_rank")),
        join_keys,
        "full",
    )
    return joined.where(~col("first_rank").eqNullSafe(col("final_rank")))


def compute_turnover(picks: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Return the figis that ``entered`` and ``exited`` each screen since the previous scheduled edition."""
    pick_lists = picks.groupBy(*SCREEN_KEYS, "period_to").agg(
        sort_array(collect_list("figi")).alias("figis")
    )
    screen_window = Window.partitionBy(*SCREEN_KEYS).orderBy("period_to")
    is_consecutive = datediff(
        "period_to", lag("period_to").over(screen_window)
    ) == setting(reports, "every_days")
    with_previous = pick_lists.withColumn(
        "before",
        when(is_consecutive, lag("figis").over(screen_window)).otherwise(array()),
    )
    return with_previous.select(
        *EDITION_KEYS,
        "currency",
        "screen",
        array_except("figis", "before").alias("entered"),
        array_except("before", "figis").alias("exited"),
        size(array_intersect("figis", "before")).cast("bigint").alias("n_kept"),
    )


def find_streaks(picks: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Return the runs of consecutive editions in which an instrument appears in a screen."""
    row_number = F.row_number().over(
        Window.partitionBy(*SCREEN_KEYS, "figi").orderBy("period_to")
    )
    # Gaps and islands: the date minus the scaled row number stays constant until an edition is skipped.
    streak_id = unix_date("period_to") - row_number * setting(reports, "every_days")
    streaks = picks.withColumn("streak", streak_id).groupBy(
        *SCREEN_KEYS, "figi", "streak"
    )
    return streaks.agg(
        F.min("period_to").alias("first_edition"),
        F.max("period_to").alias("last_edition"),
        count("*").alias("n_editions"),
        F.min("rank").alias("best_rank"),
    ).drop("streak")


def _compute_past_and_forward_stats(
    catalog: DataFrame, candles: DataFrame, reports: Sequence[Report], horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return statistics for editions whose horizon has elapsed, and each instrument's ``forward`` growth.

    An edition's forward window is the lookback of a later edition of that length, so one pass computes both.
    """
    if horizon_days < 1 or any(horizon_days % report.every_days for report in reports):
        raise ValueError(
            "the horizon must be a whole number of intervals between editions"
        )
    latest_load_time = get_latest_load_time(candles)
    variants = {
        (report.kind, days): replace(report, days=days)
        for report in reports
        for days in (report.days, horizon_days)
    }
    stats = compute_final_stats(
        catalog, candles, list(variants.values()), Period(end=latest_load_time)
    )
    # These rows outnumber the candles, so checkpoint only the metrics used for ranking.
    volatility = when(
        col("days").isin(*(report.days for report in reports)), col("std_incr_rate")
    )
    stats = sized_checkpoint(
        stats.withColumn("std_incr_rate", volatility).drop("count")
    )
    horizon_micros = horizon_days * MICROS_PER_DAY
    forward_growth = stats.where(col("days") == horizon_days).select(
        "report",
        (col("end") - horizon_micros).alias("end"),
        "currency",
        "figi",
        finite_or_null("total_incr").alias("forward"),
    )
    return stats.where(
        col("end") <= to_micros(latest_load_time) - horizon_micros
    ), forward_growth.where(col("forward").isNotNull())


def _with_forward_growth(picks: DataFrame, forward_growth: DataFrame) -> DataFrame:
    """Add each pick's ``forward`` growth, using the small set of picks as a lookup to prefilter the large side."""
    join_keys = ["figi", "end"]
    picks = checkpoint(picks)
    return picks.join(
        join_lookup(
            forward_growth.select(*join_keys, "forward"),
            picks.select(join_keys).distinct(),
            join_keys,
        ),
        join_keys,
        "left",
    )


def compute_forward_growth(
    catalog: DataFrame, candles: DataFrame, reports: Sequence[Report], horizon_days: int
) -> DataFrame:
    """Return the picks' mean forward growth and the market median for each screen and edition."""
    past_stats, forward_growth = _compute_past_and_forward_stats(
        catalog, candles, reports, horizon_days
    )
    market_keys = ["end", "report", "currency"]
    picks = places(past_stats.where(col("days") == setting(reports, "days")), reports)
    scores = (
        _with_forward_growth(picks, forward_growth)
        .groupBy(*market_keys, "screen")
        .agg(
            count("*").alias("n_picks"),
            count("forward").alias("n_scored"),
            avg("forward").alias("picks_incr"),
        )
    )
    with_benchmark = scores.join(
        compute_exact_median(
            forward_growth, market_keys, "forward", "figi", "market_incr"
        ),
        market_keys,
        "left",
    )
    return with_benchmark.withColumn("period_to", micros_to_date(col("end"))).select(
        *EDITION_KEYS,
        "currency",
        "screen",
        "n_picks",
        "n_scored",
        "picks_incr",
        "market_incr",
    )


def sweep_settings(
    catalog: DataFrame,
    candles: DataFrame,
    report: Report,
    lookbacks: Sequence[int],
    top_stds: Sequence[int],
    top_incrs: Sequence[int],
    horizon_days: int,
) -> DataFrame:
    """Backtest the low- and high-volatility screens for every combination of the given settings.

    A smaller top-N list is a prefix of a larger one, so each stage is ranked once, at its largest N.
    """
    past_stats, forward_growth = _compute_past_and_forward_stats(
        catalog,
        candles,
        [replace(report, days=days) for days in lookbacks],
        horizon_days,
    )
    edition_keys = ["end", "days", "currency"]
    shortlists = (
        build_volatility_shortlists(
            past_stats.where(col("days").isin(*lookbacks)), max(top_stds), edition_keys
        )
        .withColumn("top_std", explode_distinct(top_stds))
        .where(col("std_rank") <= col("top_std"))
    )
    picks = (
        rank_extremes(
            shortlists,
            "total_incr",
            {"best": False},
            max(top_incrs),
            [*edition_keys, "std_side", "top_std"],
        )
        .withColumn("top_incr", explode_distinct(top_incrs))
        .where(col("rank") <= col("top_incr"))
    )
    # A group holds at most top_incr picks per edition, few enough for the built-in median.
    trials = _with_forward_growth(picks, forward_growth).groupBy(
        "days", "top_std", "top_incr", "currency", col("std_side").alias("screen")
    )
    return trials.agg(
        count_if(col("rank") == 1).alias("n_editions"),
        count("*").alias("n_picks"),
        count("forward").alias("n_scored"),
        avg("forward").alias("mean_incr"),
        median("forward").alias("median_incr"),
    )
