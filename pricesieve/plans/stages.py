"""Jobs that expose the intermediate stages of the larger pipelines.

Use them to trace an incorrect value in a report or forecast to the stage that introduced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from pricesieve.functions import times
from pricesieve.operators.catalog import (
    IDENTITY_COLUMNS,
    filter_complete_entries,
    with_lower_currency,
)
from pricesieve.operators.closes import (
    filter_day_candles,
    prepare_deliveries,
    deduplicate_by_instrument,
    winners,
)
from pricesieve.operators.growth import (
    STAT_COLUMNS,
    compute_series_stats,
    compute_period_stats,
    with_growth,
    with_ratio,
)
from pricesieve.operators.history import position, drop_short_series
from pricesieve.operators.reports import REPORTS, caption, heading
from pricesieve.operators.splits import to_model_columns
from pricesieve.periods import ALL_TIME, Period
from pricesieve.plans.defaults import FOUR_YEARS, ONE_YEAR, TEST_SHARE
from pricesieve.plans.loaders import (
    load_history,
    load_market,
    load_picks,
    load_recent,
    load_split,
)
from pricesieve.sources.layout import LAYOUT_COLUMNS
from pricesieve.sources.tables import Inputs


def scan_instruments(
    spark: SparkSession, data_dir: str, *, kinds: Sequence[str] = ("etf", "stock")
) -> DataFrame:
    """Return the broker's raw instrument records for the given kinds."""
    return Inputs(spark, data_dir).instruments.where(col("kind").isin(*kinds))


def project_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the instrument columns used by the screens: figi, name and lowercased currency."""
    return with_lower_currency(Inputs(spark, data_dir).instruments).select(
        *IDENTITY_COLUMNS
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments with a non-null figi, name and currency, before deduplication by figi."""
    return filter_complete_entries(Inputs(spark, data_dir).instruments)


def scan_candles(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return the raw daily candles in a period."""
    return filter_day_candles(Inputs(spark, data_dir).candles, period).drop(
        *LAYOUT_COLUMNS
    )


def project_closes(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return every daily candle delivery with its date and close, before deduplication."""
    return prepare_deliveries(Inputs(spark, data_dir).candles, period).drop(
        *LAYOUT_COLUMNS
    )


def min_history(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return the deduplicated closes of every figi that has at least two, including figis not in the catalog."""
    return drop_short_series(
        winners(project_closes(spark, data_dir, period=period)).select(
            "figi", "dt", "closed"
        )
    )


def attach_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    kind: str | None = None,
) -> DataFrame:
    """Join the catalog to the deduplicated closes and their delivery metadata, including short series."""
    catalog, candles = load_market(spark, data_dir, kind)
    return deduplicate_by_instrument(prepare_deliveries(candles, period), catalog).join(
        catalog.select(*IDENTITY_COLUMNS), "figi"
    )


def filter_currency(
    spark: SparkSession,
    data_dir: str,
    *,
    currencies: Sequence[str] = ("rub", "usd"),
    period: Period = FOUR_YEARS,
) -> DataFrame:
    """Return the price history of instruments quoted in the given currencies."""
    return load_history(spark, data_dir, period, currencies=currencies).select(
        "figi", "currency", "dt", "closed"
    )


def filter_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_days: int = 35,
    period: Period = ONE_YEAR,
) -> DataFrame:
    """Return the last ``keep_days`` days of a longer history, as used by the research screens."""
    _, closes = load_recent(spark, data_dir, period, keep_days)
    return closes


def distinct_instruments(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return the distinct figis in the price history."""
    return load_history(spark, data_dir, period).select("figi").distinct()


def row_count(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Count the rows in each instrument's series."""
    return (
        load_history(spark, data_dir, period)
        .groupBy("figi")
        .agg(count("*").alias("n_rows"))
    )


def row_position(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return each row's zero-based position in its series."""
    return load_history(spark, data_dir, period).select(
        "figi", "dt", position().alias("position")
    )


def month_label(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return each row's month label, which the monthly jobs group by."""
    return load_history(spark, data_dir, period).select(
        "figi", "dt", times.month_label("dt").alias("month")
    )


def lookback_bounds(
    spark: SparkSession, data_dir: str, *, lookbacks: Sequence[int] = (5, 60, 1460)
) -> DataFrame:
    """Return the bounds of lookback windows ending at each figi's latest load time, for querying its recent data."""
    latest_loads = (
        project_closes(spark, data_dir)
        .groupBy("figi")
        .agg(F.max("loaded_at").alias("date_to"))
    )
    periods = latest_loads.withColumn(
        "days", explode(lit(list(lookbacks)).cast("array<bigint>"))
    )
    return periods.select(
        "figi",
        "days",
        times.days_before("date_to", col("days")).alias("date_from"),
        "date_to",
    )


def growth_ratio(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Compute the ratio of each close to the previous close."""
    return with_ratio(load_history(spark, data_dir, period)).select(
        "figi", "dt", "closed", "incr_rate"
    )


def cumulative_growth(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Compute each instrument's cumulative growth from the start of the period to each trading day."""
    return with_growth(load_history(spark, data_dir, period)).select(
        "figi", "dt", "cum_incr"
    )


def total_growth(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Compute each instrument's total growth over the period."""
    return compute_series_stats(load_history(spark, data_dir, period)).select(
        "figi", "total_incr"
    )


def instrument_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's volatility, growth and close count over the entire feed."""
    return compute_period_stats(*load_market(spark, data_dir), ALL_TIME).select(
        *IDENTITY_COLUMNS, *STAT_COLUMNS
    )


def report_captions(
    spark: SparkSession, data_dir: str, *, published: str | None = None
) -> DataFrame:
    """Build an index of the report archive: the heading, caption and row count of each table in every edition.

    If ``published`` (the report jobs' output directory) is set, editions are read from it instead of the feed.
    """
    grouped_picks = load_picks(spark, data_dir, published).groupBy(
        "report", "period_from", "period_to", "currency", "screen"
    )
    pick_counts = grouped_picks.agg(count("*").alias("n_places"))
    label_columns = (
        heading(REPORTS).alias("heading"),
        caption(REPORTS).alias("caption"),
    )
    return pick_counts.select(
        "report", "period_to", "currency", "screen", *label_columns, "n_places"
    )


def model_frame(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return the stock price history in the forecasting model's input schema."""
    return to_model_columns(load_history(spark, data_dir, period, "stock")).select(
        "figi", "ds", "y"
    )


def train_complement(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
) -> DataFrame:
    """Return the training set: the stock rows that are not held out for testing."""
    split_df = load_split(spark, data_dir, period, test_share)
    return split_df.where(col("split") == "train").select("figi", "ds", "y")
