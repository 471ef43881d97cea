"""Jobs that build, inspect, reshape and export the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricesieve.operators.catalog import count_entries_by_kind
from pricesieve.operators.closes import build_daily_closes, prepare_deliveries
from pricesieve.operators.history import (
    coverage,
    get_latest_rows,
    nest_closes,
    position,
    explode_points,
    filter_valid_assets,
)
from pricesieve.operators.ordering import add_global_row_number
from pricesieve.periods import Period
from pricesieve.plans.defaults import FOUR_YEARS
from pricesieve.plans.loaders import load_history, load_market
from pricesieve.scratch import resolve_output_dir
from pricesieve.sinks.csv import read_history_csv, write_history_csv
from pricesieve.sources.answers import extract_response_candles, parse_responses
from pricesieve.sources.tables import Inputs
from pricesieve.stores.history import HistoryTable


def price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    kind: str | None = None,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the base table for all analysis, with one close per instrument and trading day.

    Deduplication keeps the latest delivery of each day's latest candle. Instruments with fewer than two
    closes in the period are excluded. A rerun overwrites ``<output>/price_history``, which is bucketed
    by figi and sorted by date. Jobs that only need closes accept this table as their ``data_dir``.
    """
    table = HistoryTable(spark, f"{resolve_output_dir(spark, output)}/price_history")
    table.replace(load_history(spark, data_dir, period, kind), period, kind, buckets)
    return table.read(period, kind)


def history_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    kind: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the history to ``<output>/history_csv`` for other tools, then read it back and return it."""
    csv_dir = f"{resolve_output_dir(spark, output)}/history_csv"
    write_history_csv(load_history(spark, data_dir, period, kind), csv_dir)
    return read_history_csv(spark, csv_dir)


def instrument_series(
    spark: SparkSession,
    data_dir: str,
    *,
    figi: str = "ZZT000000000",
    period: Period = FOUR_YEARS,
) -> DataFrame:
    """Return one instrument's closes, numbered from 0. The figi filter is pushed down to both table scans."""
    series = load_history(spark, data_dir, period, figi=figi)
    return series.select(
        "figi", "name", "currency", "dt", "closed", position().alias("position")
    )


def limit_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: int = 80,
    kind: str = "stock",
    period: Period = FOUR_YEARS,
) -> DataFrame:
    """Return the history of the first N catalog entries, for trial runs. Invalid entries count toward the limit."""
    history = load_history(spark, data_dir, period, kind, entries=entries)
    return history.select("catalog_pos", "figi", "name", "currency", "dt", "closed")


def sort_history(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Add a zero-based global row number across all instruments, ordered by date and then figi."""
    history = load_history(spark, data_dir, period).select("dt", "figi", "closed")
    return add_global_row_number(history, ["dt", "figi"], "position", start=0).select(
        "position", "dt", "figi", "closed"
    )


def tail_rows(
    spark: SparkSession, data_dir: str, *, rows: int = 5, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return the latest rows for each instrument, including instruments that no longer trade."""
    return get_latest_rows(load_history(spark, data_dir, period), rows).select(
        "figi", "dt", "closed", "from_end"
    )


def history_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    kind: str = "stock",
    period: Period = FOUR_YEARS,
) -> DataFrame:
    """Count dates and closes per instrument, shortest history first, to show which have enough data to forecast."""
    return coverage(load_history(spark, data_dir, period, kind))


def catalog_counts(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Return counts per instrument kind at each stage, from raw catalog entries to instruments with a history."""
    return count_entries_by_kind(
        Inputs(spark, data_dir).instruments, load_history(spark, data_dir, period)
    )


def nest_series(
    spark: SparkSession, data_dir: str, *, period: Period = FOUR_YEARS
) -> DataFrame:
    """Collect each instrument's closes into an array for downstream use. The array is empty if there are none."""
    catalog, candles = load_market(spark, data_dir)
    return nest_closes(catalog, build_daily_closes(catalog, candles, period))


def explode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved asset arrays into long format, preserving their stored order and duplicates."""
    points = explode_points(filter_valid_assets(Inputs(spark, data_dir).read("assets")))
    return points.select("asset_pos", "pos", "name", "figi", "currency", "dt", "closed")


def append_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dated closes from the feed, responses and saved assets, tagged by ``source``. Duplicates are kept."""
    inputs = Inputs(spark, data_dir)

    def tag_source(source: str, df: DataFrame) -> DataFrame:
        return df.select(lit(source).alias("source"), "figi", "dt", "closed")

    return (
        tag_source("feed", prepare_deliveries(inputs.candles))
        .unionByName(
            tag_source(
                "response",
                extract_response_candles(parse_responses(inputs.read("responses"))),
            )
        )
        .unionByName(
            tag_source(
                "asset",
                explode_points(inputs.read("assets")).dropna(subset=["figi", "dt"]),
            )
        )
    )
