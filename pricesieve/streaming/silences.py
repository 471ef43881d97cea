"""Inactivity alerts for instruments that stop receiving daily candles."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from pricesieve.functions.times import MICROS_PER_HOUR, floor_div, micros_between
from pricesieve.operators.closes import filter_day_candles, get_latest_load_time
from pricesieve.operators.reports import STOCK_REPORT
from pricesieve.periods import Period
from pricesieve.scratch import checkpoint
from pricesieve.sinks.appending import AppendOnlyTable
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.loads import LoadPartitionedTable
from pricesieve.sinks.partitioning import partition_by_day, partition_by_hash
from pricesieve.streaming.batches import BatchWatermarkTable, build_foreach_batch_writer

# After this long without a candle, an instrument drops out of the stock report.
INACTIVITY_THRESHOLD_HOURS = 24 * STOCK_REPORT.days
_ACTIVITY_SESSION_SCHEMA = "figi string, active_from timestamp, active_to timestamp"


def get_inactivity_table(spark: SparkSession, output: str) -> DerivedTable:
    """Return ``<output>/silences``: one row per inactivity period, with a null ``resumed_at`` while it is ongoing."""
    schema = "figi string, silent_from timestamp, resumed_at timestamp"
    return DerivedTable(
        spark,
        f"{output}/silences",
        schema,
        ["figi", "silent_from"],
        partition_by_hash("figi"),
    )


def get_activity_session_table(
    spark: SparkSession, output: str, gap_hours: int
) -> LoadPartitionedTable:
    """Return the table of activity sessions per instrument, within which no gap exceeds ``gap_hours``."""
    merge_sessions = partial(
        _merge_activity_sessions, longest_pause=gap_hours * MICROS_PER_HOUR
    )
    return LoadPartitionedTable(
        spark,
        f"{output}/silences_state/spells_{gap_hours}h",
        _ACTIVITY_SESSION_SCHEMA,
        partition_by_hash("figi"),
        merge_sessions,
    )


def _merge_activity_sessions(spells: DataFrame, longest_pause: int) -> DataFrame:
    """Merge an instrument's sessions that overlap or are at most ``longest_pause`` microseconds apart."""
    window = Window.partitionBy("figi").orderBy("active_from", "active_to")
    gap_micros = micros_between(
        F.max("active_to").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "active_from",
    )
    return (
        spells.withColumn("breaks", gap_micros > longest_pause)
        .withColumn("spell", count_if("breaks").over(window))
        .groupBy("figi", "spell")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("active_to").alias("active_to"),
        )
    )


def build_inactivity_writer(
    candles: DataFrame, gap_hours: int, output: str
) -> DataStreamWriter:
    """Build a writer that alerts on gaps of over ``gap_hours`` in daily candles and records when they resume.

    Arrivals are sessionized per instrument, and inactivity periods are the gaps between sessions. The watermark
    is the latest ``loaded_at`` of any candle, not wall-clock time. Before the shuffle, arrivals are pre-aggregated
    to the first and last per tumbling window of ``gap_hours``, so hot keys add no work.
    A batch checks only its own instruments and those that have timed out since the previous batch.
    """
    spark = candles.sparkSession
    state_path = f"{output}/silences_state"
    max_gap_micros = gap_hours * MICROS_PER_HOUR
    session_table = get_activity_session_table(spark, output, gap_hours)
    recent_session_table = AppendOnlyTable(
        spark,
        f"{state_path}/recent",
        _ACTIVITY_SESSION_SCHEMA,
        ["figi", "active_to"],
        partition_by_day("active_to"),
    )
    watermarks = BatchWatermarkTable(spark, f"{state_path}/clock")
    alert_table = get_inactivity_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_watermark = watermarks.after(batch_id - 1)
        watermark = max(previous_watermark, get_latest_load_time(batch_df))
        timeout_period = Period(
            previous_watermark - timedelta(hours=gap_hours),
            watermark - timedelta(hours=gap_hours),
        )
        grouped_by_window = filter_day_candles(batch_df).groupBy(
            "figi", floor_div(unix_micros("loaded_at"), max_gap_micros)
        )
        arrival_ranges = grouped_by_window.agg(
            F.min("loaded_at").alias("active_from"),
            F.max("loaded_at").alias("active_to"),
        )
        new_sessions = checkpoint(
            _merge_activity_sessions(arrival_ranges, max_gap_micros)
        )
        session_table.add(new_sessions)
        recent_session_table.insert(
            new_sessions.where(Period(start=timeout_period.end).holds("active_to"))
        )

        days = [
            day
            for day in recent_session_table.partitions()
            if str(timeout_period.start.date()) <= day <= str(timeout_period.end.date())
        ]
        timed_out_sessions = recent_session_table.read(days).where(
            timeout_period.holds("active_to")
        )
        update_alerts(
            alert_table.outdated(
                new_sessions.select("figi").union(timed_out_sessions.select("figi")),
                session_table.read(),
            ),
            watermark,
        )
        watermarks.record(batch_id, watermark)

    def update_alerts(instruments: DataFrame, watermark: datetime) -> None:
        resumed_at = lead("active_from").over(
            Window.partitionBy("figi").orderBy("active_from")
        )
        gaps = session_table.read(among=instruments).select(
            "figi",
            col("active_to").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        gap_micros = micros_between(
            "silent_from", coalesce("resumed_at", lit(watermark))
        )
        current_alerts = gaps.where(gap_micros > max_gap_micros)
        stored_alerts = alert_table.read().join(instruments, "figi", "left_semi")
        # An out-of-order arrival can invalidate an existing alert, which is then deleted.
        alert_table.upsert(
            current_alerts.subtract(stored_alerts),
            delete=stored_alerts.join(current_alerts, alert_table.keys, "left_anti"),
        )

    return build_foreach_batch_writer(candles, process_batch, output, "silences")
