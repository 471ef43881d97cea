"""Loaders for the input DataFrames shared across jobs.

For jobs that only need closes, ``data_dir`` may point to a table written by ``price_history``. This gives the same
result as the raw tables, but skips deduplicating the feed and shuffling by instrument.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricesieve.functions.fitting import ModelSettings
from pricesieve.operators.catalog import clean_catalog, get_first_raw_entries
from pricesieve.operators.closes import (
    build_daily_closes,
    prepare_deliveries,
    get_latest_load_time,
)
from pricesieve.operators.editions import compute_final_stats
from pricesieve.operators.history import (
    build_history,
    get_figis_with_min_history,
    drop_short_series,
)
from pricesieve.operators.reports import REPORTS, places, with_period_dates
from pricesieve.operators.splits import to_model_columns, split_history
from pricesieve.periods import Period
from pricesieve.scratch import resolve_output_dir
from pricesieve.sources.tables import Inputs
from pricesieve.stores.history import HistoryMismatchError, HistoryTable
from pricesieve.stores.models import TrainedModelStore
from pricesieve.stores.reports import ReportTable


def load_market(
    spark: SparkSession,
    data_dir: str,
    kind: str | None = None,
    figi: str | None = None,
    entries: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the cleaned catalog, optionally filtered by kind, and the raw candles.

    The ``figi`` filter is pushed down to both scans. ``entries`` keeps only the first N raw entries of that kind.
    """
    inputs = Inputs(spark, data_dir)
    raw_catalog = (
        inputs.instruments
        if entries is None
        else get_first_raw_entries(inputs.instruments, kind, entries)
    )
    return clean_catalog(raw_catalog, kind).where(
        _figi_filter(figi)
    ), inputs.candles.where(_figi_filter(figi))


def load_closes(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    kind: str | None = None,
    figi: str | None = None,
    entries: int | None = None,
    currencies: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the selected instruments' catalog rows and their ``figi, dt, closed`` in a period, partitioned by figi.

    The feed is filtered before the shuffle. A stored history excludes instruments with only one close.
    """
    currency_filter = (
        lit(True) if currencies is None else col("currency").isin(*currencies)
    )
    if not (history_table := HistoryTable(spark, data_dir)).exists():
        catalog, candles = load_market(spark, data_dir, kind, figi, entries)
        return catalog.where(currency_filter), build_daily_closes(
            catalog.where(currency_filter), candles, period
        )
    if entries is not None:
        raise HistoryMismatchError(
            "a stored history does not know the order of the raw list; use the input tables"
        )
    history = history_table.read(period, kind).where(
        _figi_filter(figi) & currency_filter
    )
    return history.select(
        "figi", "name", "currency", "kind"
    ).distinct(), history.select("figi", "dt", "closed")


def load_history(
    spark: SparkSession, data_dir: str, period: Period, *args: object, **kwargs: object
) -> DataFrame:
    """Build the price history of the instruments selected by ``load_closes``, without materializing it."""
    return build_history(*load_closes(spark, data_dir, period, *args, **kwargs))


def load_recent(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    days: int,
    kind: str | None = None,
    currencies: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``load_closes``, but for the last ``days`` only and for instruments with enough closes in the full period.

    Only those days are shuffled and deduplicated. For the rest of the period, only each instrument's first and last
    date are shuffled.
    """
    catalog, closes = load_closes(
        spark, data_dir, period.last_days(days), kind, currencies=currencies
    )
    table = HistoryTable(spark, data_dir)
    period_df = (
        table.read(period, kind)
        if table.exists()
        else prepare_deliveries(Inputs(spark, data_dir).candles, period)
    )
    return catalog, closes.join(get_figis_with_min_history(period_df), "figi")


def compute_final_picks(
    catalog: DataFrame, candles: DataFrame, until: datetime
) -> DataFrame:
    """Compute the rankings of every report edition due before ``until``, including all late and corrected candles."""
    return with_period_dates(
        places(
            compute_final_stats(catalog, candles, REPORTS, Period(end=until)), REPORTS
        )
    )


def load_picks(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Read the rankings of all report editions from ``published_dir`` if given, or compute them from the feed."""
    if published_dir:
        return ReportTable(spark, published_dir).read()
    catalog, candles = load_market(spark, data_dir)
    return compute_final_picks(catalog, candles, get_latest_load_time(candles))


def load_split(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    test_share: float,
    figi: str | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Load stock closes in the model input schema, holding out the latest ``test_share`` of each stock's rows."""
    _, closes = load_closes(spark, data_dir, period, "stock", figi, entries)
    return to_model_columns(
        split_history(drop_short_series(closes), test_share=test_share)
    )


def get_trained_models(
    spark: SparkSession,
    output: str | None,
    period: Period,
    test_share: float,
    settings: ModelSettings,
    figi: str | None,
    entries: int | None,
) -> TrainedModelStore:
    """Return the model store for the train/test split that ``load_split`` produces with the same arguments."""
    split_params = {
        "period": period,
        "test_share": float(test_share),
        "figi": figi,
        "entries": entries,
    }
    return TrainedModelStore(
        spark, resolve_output_dir(spark, output), settings, **split_params
    )


def _figi_filter(figi: str | None) -> Column:
    return lit(True) if figi is None else col("figi") == figi
