"""Report editions from a candle stream ordered by ``loaded_at``.

Spark's state store holds one row per open edition, instrument and week, with the highest-precedence delivery so far
for each day. The watermark tracks ``loaded_at``. When it reaches the end of an edition, Spark emits that edition's
closes once and evicts them from state.

A long backlog would open all of its editions at once, so editions that also close within the backlog bypass the state
store. Their candles are buffered in files, one copy each, until the watermark has passed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from pricesieve import files
from pricesieve.functions.times import micros_to_date, floor_div, utc_date
from pricesieve.operators.bloom import apply_bloom_filter
from pricesieve.operators.closes import PRECEDENCE, prepare_deliveries, winners
from pricesieve.operators.editions import (
    get_report_candidates,
    explode_deliveries_by_edition,
    edition_rows,
    compute_first_known_stats,
    get_covered_period,
    filter_on_time_deliveries,
)
from pricesieve.operators.growth import compute_series_stats
from pricesieve.operators.reports import EDITION_KEYS, Report
from pricesieve.periods import EPOCH, Period, from_micros, to_micros
from pricesieve.scratch import checkpoint
from pricesieve.sinks.appending import AppendOnlyTable
from pricesieve.sinks.partitioning import partition_by_month
from pricesieve.sources.layout import HOT_KEY_COLUMN
from pricesieve.stores.reports import ReportTable
from pricesieve.streaming.backlog import Backlog
from pricesieve.streaming.batches import BatchWatermarkTable, build_foreach_batch_writer

# State store cost scales with row count. With a week per row, an edition of a few days needs one row per instrument.
_DAYS_PER_ROW = 7
_SERIES = ("figi", "report", "days", "end")


class OutOfOrderError(RuntimeError):
    """Candles arrived after an edition that should have included them was published."""


def get_missed_delivery_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return ``<output>/missed_deliveries``: per edition, closes that were loaded on time but reached the stream late."""
    schema = "report string, period_to date, figi string, time timestamp, loaded_at timestamp, closed double"
    keys = [*EDITION_KEYS, "figi", "time", "loaded_at"]
    return AppendOnlyTable(
        spark,
        f"{output}/missed_deliveries",
        schema,
        keys,
        partition_by_month("period_to"),
    )


def has_stream_started(spark: SparkSession, output: str) -> bool:
    """Return whether the stream under ``output`` has ingested any candles, even in an interrupted batch."""
    return any(
        files.exists(spark, f"{output}/checkpoints/{name}")
        for name in ("report_watermarks", "report_backlog")
    )


def aggregate_due_closes(
    candles: DataFrame,
    candidates: DataFrame,
    reports: Sequence[Report],
    grace: timedelta,
    after: datetime | None = None,
) -> DataFrame:
    """Aggregate each edition's ``closes`` by week, emitted in one batch once ``loaded_at`` is ``grace`` past its end.

    A Bloom filter on ``candidates`` replaces a join, which would shuffle all hot key deliveries before the aggregation
    could reduce them. False positives let a few closes of other instruments through. Editions due at or before
    ``after`` are skipped.
    """
    watermarked_df = candles.withWatermark(
        "loaded_at", f"{grace // timedelta(milliseconds=1)} milliseconds"
    )
    deliveries = apply_bloom_filter(
        explode_deliveries_by_edition(watermarked_df, reports, after),
        candidates.select("figi", "report"),
    )
    # Copy the watermark column's event-time metadata, so that the due time acts like the end of a time window.
    due_time = timestamp_micros("end").alias(
        "due", metadata=watermarked_df.schema["loaded_at"].metadata
    )
    age_days = datediff(micros_to_date(col("end")), "dt")
    keyed_df = deliveries.select(
        "*",
        due_time,
        floor_div(age_days, _DAYS_PER_ROW).alias("week"),
        (age_days % _DAYS_PER_ROW).alias("day"),
    )
    daily_close_aggs = (
        F.max(when(col("day") == day, struct(*PRECEDENCE)))
        for day in range(_DAYS_PER_ROW)
    )
    weeks = keyed_df.groupBy("figi", "due", "week", "report", "days").agg(
        array(*daily_close_aggs).alias("closes")
    )
    return weeks.withColumn("end", unix_micros("due")).select(*_SERIES, "closes")


def _affects_editions_after(cutoff: datetime, reports: Sequence[Report]) -> Column:
    """Match candles that can belong to or close an edition ending after ``cutoff``. Lets the scan skip other files."""
    longest_period = timedelta(days=max(report.days for report in reports))
    return Period(start=cutoff - longest_period).holds("time") | Period(
        start=cutoff
    ).holds("loaded_at")


def _explode_daily_closes(weeks: DataFrame, *kept: str) -> DataFrame:
    closes = weeks.select(*kept, inline("closes")).where(col("time").isNotNull())
    return closes.withColumn("dt", utc_date("time"))


def _compute_edition_stats(weeks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute statistics per edition and instrument. Weekly rows are shuffled before being exploded into days.

    Spark estimates a batch's size from its new files and ignores rows emitted from state. Without the merge hint,
    it would collect a batch with no new files to the driver for a broadcast join.
    """
    candidate_weeks = (
        weeks.select(*_SERIES, "closes")
        .hint("merge")
        .join(candidates, ["figi", "report"])
    )
    return compute_series_stats(
        _explode_daily_closes(candidate_weeks, *_SERIES, "currency"),
        *_SERIES[1:],
        "currency",
    )


def build_editions_writer(
    candles: DataFrame,
    catalog: DataFrame,
    reports: Sequence[Report],
    output: str,
    *,
    grace: timedelta = timedelta(0),
    accept_missed: bool = False,
    landed_until: datetime = EPOCH,
    flood_mark: Column | None = None,
) -> DataStreamWriter:
    """Build a writer that publishes each edition once, as soon as ``loaded_at`` passes its due time plus ``grace``.

    Spark silently drops late rows for closed editions, so the raw rows are sent to the sink along with the aggregated
    closes. Any that an edition missed are written to the table from ``get_missed_delivery_table``, and fail the
    stream unless ``accept_missed`` is set.

    ``landed_until`` is the latest ``loaded_at`` in the pending input. It does not affect results. It is used to detect
    a lag greater than the longest report period, in which case the backlog is kept out of the state store.

    ``flood_mark`` is the pending input's hot key flag from ``profile_feed``, and applies only to a stream that has not
    started yet. It does not affect results either, but lets the backlog be scanned once instead of the three times
    needed to count it and separate its hot keys.
    """
    spark, catalog = catalog.sparkSession, checkpoint(catalog)
    is_new_stream = not has_stream_started(spark, output)
    hot_key_cols = [flood_mark] if is_new_stream and flood_mark is not None else []
    candidates = get_report_candidates(catalog, reports)
    report_table = ReportTable(spark, output)
    watermarks = BatchWatermarkTable(spark, f"{output}/checkpoints/report_watermarks")
    needs_catch_up = landed_until - grace - watermarks.latest() > timedelta(
        days=max(report.days for report in reports)
    )
    backlog = Backlog(
        spark,
        f"{output}/checkpoints/report_backlog",
        landed_until - grace if needs_catch_up else EPOCH,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The watermark from batch N closes editions in batch N+1, and drops their late rows from batch N+2 onward.
        closed_until = watermarks.after(batch_id - 2)
        due_until = watermarks.after(batch_id - 1)
        is_aggregate = col("end").isNotNull()
        is_late = Period(end=closed_until).holds("loaded_at")
        observation = Observation()
        max_loaded_at = zeroifnull(unix_micros(F.max("loaded_at"))).alias("arrival")
        count_metrics = (
            count_if(is_aggregate).alias("closes"),
            count_if(is_late).alias("behind"),
        )
        observed_df = batch_df.observe(observation, max_loaded_at, *count_metrics)
        is_catching_up = closed_until < backlog.until
        if is_catching_up:
            df = backlog.keep(
                observed_df.where(is_aggregate | (col("resolution") == "day")).select(
                    "*", *hot_key_cols
                ),
                batch_id,
            )
        else:
            df = checkpoint(observed_df.where(is_aggregate | is_late))
        if observation.get["behind"]:
            handle_late_rows(df.where(is_late).select(*candles.columns), closed_until)
        if is_catching_up and any(
            report.last_due(due_until) > closed_until for report in reports
        ):
            report_table.publish(
                edition_rows(
                    catalog,
                    compute_backlog_stats(
                        df.where(is_aggregate), closed_until, due_until
                    ),
                    reports,
                )
            )
        elif observation.get["closes"]:
            report_table.publish(
                edition_rows(
                    catalog,
                    _compute_edition_stats(df.where(is_aggregate), candidates),
                    reports,
                )
            )
        watermarks.record(
            batch_id, max(due_until, from_micros(observation.get["arrival"]) - grace)
        )

    def compute_backlog_stats(
        weeks: DataFrame, after: datetime, until: datetime
    ) -> DataFrame:
        # An edition that was open before the catch-up has some of its closes in the state store.
        backlog_df = prepare_deliveries(
            backlog.read(after, weeks.schema), get_covered_period(reports, until, after)
        )
        state_df = _explode_daily_closes(
            weeks, "figi", *([HOT_KEY_COLUMN] if hot_key_cols else [])
        )
        on_time_df = filter_on_time_deliveries(
            catalog, backlog_df.unionByName(state_df), reports
        )
        return compute_first_known_stats(catalog, on_time_df, reports, until, after)

    def handle_late_rows(late_df: DataFrame, closed_until: datetime) -> None:
        dropped_df = explode_deliveries_by_edition(late_df, reports).where(
            col("end") <= to_micros(closed_until)
        )
        missed_df = checkpoint(
            winners(dropped_df, within=["report", "end"]).join(
                candidates, ["figi", "report"]
            )
        )
        if missed_df.isEmpty():
            return
        missed_delivery_table = get_missed_delivery_table(spark, output)
        missed_delivery_table.insert(
            missed_df.withColumn("period_to", micros_to_date(col("end")))
        )
        if not accept_missed:
            raise OutOfOrderError(
                f"candles came after the editions up to {closed_until.isoformat()} had gone out; see {missed_delivery_table.path}. "
                "Go on with accept_missed, and correct those editions with report_republish."
            )

    # Existing state may hold editions that fall due during the catch-up, so a resumed stream needs every candle
    # to advance the watermark.
    input_df = (
        candles.where(_affects_editions_after(backlog.until, reports))
        if is_new_stream
        else candles
    )
    closes = aggregate_due_closes(input_df, candidates, reports, grace, backlog.until)
    return build_foreach_batch_writer(
        closes.unionByName(candles, allowMissingColumns=True),
        process_batch,
        output,
        "editions",
    )
