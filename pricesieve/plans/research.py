"""End-to-end research pipeline that loads the price history once and reuses it for every analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, collect_set, lit, zeroifnull

from pricesieve.functions.fitting import ModelSettings
from pricesieve.operators.evaluation import backtest, compute_holdout_errors
from pricesieve.operators.growth import STAT_COLUMNS
from pricesieve.operators.history import compute_date_ranges
from pricesieve.operators.screens import build_standard_screens
from pricesieve.periods import Period
from pricesieve.plans.defaults import FOUR_YEARS, TEST_SHARE
from pricesieve.plans.history import price_history
from pricesieve.plans.loaders import load_history, load_split
from pricesieve.plans.screens import research_screens
from pricesieve.plans.statistics import period_stats
from pricesieve.scratch import resolve_output_dir
from pricesieve.sinks.parquet import replace_table
from pricesieve.stores.history import HistoryTable


def research_run(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    screen_days: int = 365,
    keep_days: int = 35,
    top_std: int = 100,
    top_incr: int = 10,
    test_share: float = TEST_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Materialize the price history once, run four analyses on it, and return a summary per instrument.

    Writes the tables ``coverage``, ``statistics``, ``screens`` (the research screens of the last ``screen_days``) and
    ``backtest`` to ``<output>/research``. To try other screen sizes or another test share without rereading the raw
    data, pass ``<output>/price_history`` as ``data_dir``. In the summary, ``screens`` lists the screens that selected
    the instrument, and the error metrics match those of ``forecast_errors``.
    """
    output, history_dir = resolve_output_dir(spark, output), data_dir
    if not HistoryTable(spark, history_dir).exists():
        price_history(spark, data_dir, period=period, output=output)
        history_dir = f"{output}/price_history"

    def save_table(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{output}/research/{name}")

    screen_options = {"keep_days": keep_days, "top_std": top_std, "top_incr": top_incr}
    coverage = save_table(
        "coverage", compute_date_ranges(load_history(spark, history_dir, period))
    )
    stats = save_table("statistics", period_stats(spark, history_dir, period=period))
    picks = save_table(
        "screens",
        research_screens(
            spark, history_dir, period=period.last_days(screen_days), **screen_options
        ),
    )
    predictions = backtest(
        load_split(spark, history_dir, period, test_share), ModelSettings()
    )
    errors = compute_holdout_errors(
        save_table(
            "backtest", predictions.select("figi", "ds", "split", "y", "yhat", "last_y")
        )
    )

    screens_by_figi = picks.groupBy("figi").agg(collect_set("screen").alias("placed"))
    screen_names = lit(
        [screen.screen for screen in build_standard_screens(top_std, top_incr)]
    )
    summary = (
        stats.join(coverage, "figi")
        .join(screens_by_figi, "figi", "left")
        .join(errors, "figi", "left")
    )
    return summary.select(
        *(
            "figi",
            "name",
            "currency",
            "kind",
            "first_dt",
            "last_dt",
            "n_closed",
            *STAT_COLUMNS,
        ),
        F.filter(screen_names, lambda name: array_contains("placed", name)).alias(
            "screens"
        ),
        zeroifnull("n_test").alias("n_test"),
        "mae",
        "naive_mae",
    )
