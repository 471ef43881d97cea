"""Streaming jobs that process an input table's new files and return the output table they maintain.

A job rerun with the same ``output`` resumes from its checkpoint. To run one continuously, start its writer
from ``pricesieve.streaming`` with a custom trigger.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pricesieve.functions.fitting import FLEXIBILITY, ModelSettings
from pricesieve.operators.catalog import clean_catalog
from pricesieve.operators.closes import PRECEDENCE, get_latest_load_time, profile_feed
from pricesieve.operators.reports import REPORT_COLUMNS, REPORTS
from pricesieve.operators.splits import to_model_columns
from pricesieve.periods import Period
from pricesieve.plans.defaults import FOUR_YEARS, TEST_SHARE
from pricesieve.plans.loaders import load_split, get_trained_models
from pricesieve.scratch import resolve_output_dir
from pricesieve.session import create_stateful_session
from pricesieve.sources.layout import HOT_KEY_COLUMN
from pricesieve.sources.tables import Inputs
from pricesieve.stores.closes import CloseStore
from pricesieve.stores.reports import ReportTable
from pricesieve.streaming import closes, reports, responses, silences
from pricesieve.streaming.batches import drain

# Open editions keep about 40 weeks of state per ETF and five per stock.
_STATE_ROWS_PER_INSTRUMENT = 25


def streaming_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_minutes: int = 0,
    accept_missed: bool = False,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish each edition once its due time has passed, using the candles that had arrived by then.

    Late candles count toward later editions and never revise a published one. Each edition waits ``grace_minutes``
    for files that arrive out of ``loaded_at`` order. Candles that still miss an edition are logged to
    ``<output>/missed_deliveries`` and fail the job unless ``accept_missed`` is set.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    session = create_stateful_session(
        spark, inputs.instruments.count() * _STATE_ROWS_PER_INSTRUMENT
    )
    if reports.has_stream_started(spark, output):
        hot_key_flag = None
        latest_load_time = get_latest_load_time(inputs.candles)
    else:
        # The first run backfills the entire feed. Profile a stored feed too, as streams do not see its hot-key column.
        hot_key_flag, latest_load_time = profile_feed(
            inputs.candles.drop(HOT_KEY_COLUMN)
        )
    writer = reports.build_editions_writer(
        Inputs(session, data_dir).stream("candles", files_per_batch),
        clean_catalog(inputs.instruments),
        REPORTS,
        output,
        grace=timedelta(minutes=grace_minutes),
        accept_missed=accept_missed,
        landed_until=latest_load_time,
        flood_mark=hot_key_flag,
    )
    drain(writer)
    return ReportTable(spark, output).read().select(*REPORT_COLUMNS)


def stream_close_store(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest close per instrument and day, handling duplicates, corrections and late rows."""
    output = resolve_output_dir(spark, output)
    drain(
        closes.build_closes_writer(
            Inputs(spark, data_dir).stream("candles", files_per_batch), output
        )
    )
    return CloseStore(spark, output).table.read().select("figi", "dt", *PRECEDENCE)


def stream_running_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update each instrument's all-time volatility, growth and latest close."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    candles = inputs.stream("candles", files_per_batch)
    drain(
        closes.build_running_stats_writer(
            candles, clean_catalog(inputs.instruments), output
        )
    )
    return closes.get_running_stats_table(spark, output).read()


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = silences.INACTIVITY_THRESHOLD_HOURS,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Alert when an instrument receives no daily candles for long enough to drop out of the stock report."""
    output = resolve_output_dir(spark, output)
    drain(
        silences.build_inactivity_writer(
            Inputs(spark, data_dir).stream("candles", files_per_batch), hours, output
        )
    )
    return silences.get_inactivity_table(spark, output).read()


def stream_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    period: Period = FOUR_YEARS,
    files_per_batch: int | None = None,
    flexibility: float = FLEXIBILITY,
    yearly: bool = True,
    weekly: bool = False,
    figi: str | None = None,
    entries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score each close after a stock's training period against its saved model.

    Closes beyond the prediction interval are flagged as ``outside``. Models are fitted only if they are missing from
    ``<output>/models``; saved models trained with different settings are rejected.
    """
    output = resolve_output_dir(spark, output)
    split_df = load_split(spark, data_dir, period, test_share, figi, entries)
    settings = ModelSettings(flexibility, yearly, weekly)
    models = get_trained_models(
        spark, output, period, test_share, settings, figi, entries
    ).read_or_fit(split_df)
    drain(
        closes.build_scores_writer(
            Inputs(spark, data_dir).stream("candles", files_per_batch), models, output
        )
    )
    return to_model_columns(closes.get_score_table(spark, output).read()).select(
        "figi", "ds", "y", *closes.SCORE_COLUMNS
    )


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse incoming API responses into the latest close per instrument and day, and log failed responses."""
    output = resolve_output_dir(spark, output)
    drain(
        responses.build_response_closes_writer(
            Inputs(spark, data_dir).stream("responses", files_per_batch), output
        )
    )
    return (
        responses.get_response_close_table(spark, output)
        .read()
        .withColumnRenamed("loaded_at", "requested_at")
    )


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count the loader's requests per minute to monitor throttling and errors."""
    output = resolve_output_dir(spark, output)
    drain(
        responses.build_request_rates_writer(
            Inputs(spark, data_dir).stream("responses", files_per_batch), output
        )
    )
    return responses.get_request_rate_table(spark, output).read()
