"""Build and reshape the price history, which has one row per instrument and trading day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from pricesieve.functions.prices import finite_or_null
from pricesieve.operators.catalog import filter_complete_entries
from pricesieve.operators.ordering import add_global_row_number
from pricesieve.scratch import checkpoint

# Minimum closes per instrument in a period; growth is undefined for a single close.
MIN_CLOSES = 2


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by instrument and any additional ``keys``, ordered by date."""
    return Window.partitionBy("figi", *keys).orderBy("dt")


def full_series_window() -> WindowSpec:
    """Return a window over all of an instrument's rows, ordered by date to reuse the sort of ``date_ordered_window``."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def position(*keys: str) -> Column:
    """Return a row's 0-based index within its series."""
    return (row_number().over(date_ordered_window(*keys)) - 1).cast("bigint")


def drop_short_series(closes: DataFrame) -> DataFrame:
    """Drop instruments with fewer than ``MIN_CLOSES`` rows, counting rows with a null close."""
    with_counts = closes.withColumn("_rows", F.count("*").over(full_series_window()))
    return with_counts.where(col("_rows") >= MIN_CLOSES).drop("_rows")


def build_history(catalog: DataFrame, closes: DataFrame) -> DataFrame:
    """Join the cleaned catalog to the closes of instruments with enough history.

    The catalog is joined last, so that its long names are not shuffled or sorted with every row.
    """
    return drop_short_series(closes).join(catalog, "figi")


def get_figis_with_min_history(df: DataFrame) -> DataFrame:
    """Return the figis with more than one distinct ``dt``, i.e. enough closes. Rows are pre-aggregated before the shuffle."""
    return (
        df.groupBy("figi")
        .agg((F.min("dt") < F.max("dt")).alias("enough"))
        .where("enough")
        .select("figi")
    )


def get_latest_rows(history: DataFrame, count: int) -> DataFrame:
    """Return each instrument's latest ``count`` rows, with ``from_end`` equal to 1 for the most recent."""
    from_end = F.count("*").over(full_series_window()) - position()
    return history.withColumn("from_end", from_end).where(col("from_end") <= count)


def coverage(history: DataFrame) -> DataFrame:
    """Count non-null values per instrument, with a 0-based ``position`` that ranks the shortest history first."""
    counts = [
        F.count(column).alias(f"n_{column}") for column in ("currency", "closed", "dt")
    ]
    instrument_counts = checkpoint(history.groupBy("name", "figi").agg(*counts))
    return add_global_row_number(
        instrument_counts, ["n_dt", "figi"], "position", start=0
    )


def compute_date_ranges(history: DataFrame) -> DataFrame:
    """Return each instrument's ``first_dt`` and ``last_dt``, including null closes, and its non-null count ``n_closed``."""
    date_bounds = (F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    return history.groupBy("figi").agg(
        *date_bounds, F.count("closed").alias("n_closed")
    )


def nest_closes(catalog: DataFrame, closes: DataFrame) -> DataFrame:
    """Return one row per catalog instrument with its closes as a date-sorted array, at most one point per day."""
    point = struct(col("dt").alias("dttm"), col("closed").alias("value"))
    series = closes.groupBy("figi").agg(sort_array(collect_list(point)).alias("closed"))
    nested = catalog.join(series, "figi", "left")
    return nested.select(
        "name", "figi", "currency", coalesce("closed", array()).alias("closed")
    )


def filter_valid_assets(assets: DataFrame) -> DataFrame:
    """Keep the saved entries that are complete and have at least ``MIN_CLOSES`` points, counting null points."""
    return filter_complete_entries(assets).where(size("closed") >= MIN_CLOSES)


def explode_points(assets: DataFrame) -> DataFrame:
    """Explode each array into one row per point, with its index ``pos``. A null point yields a null date and close."""
    other_columns = [name for name in assets.columns if name != "closed"]
    return assets.select(
        *other_columns, posexplode("closed").alias("pos", "point")
    ).select(
        *other_columns,
        col("pos").cast("bigint"),
        col("point.dttm").alias("dt"),
        finite_or_null("point.value").alias("closed"),
    )
