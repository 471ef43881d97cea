"""Compute every scheduled report edition over a historical period in a single pass over the feed.

An edition is keyed by its ``end`` in epoch microseconds. The editions that contain a candle are derived
arithmetically from its timestamp, which avoids a range join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    desc_nulls_last,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from pricesieve.functions.literals import struct_array_literal
from pricesieve.functions.prices import finite_or_null
from pricesieve.functions.times import (
    MICROS_PER_DAY,
    micros_to_date,
    floor_div,
    micros_between,
    utc_date,
)
from pricesieve.operators.closes import (
    PRECEDENCE,
    prepare_deliveries,
    get_required_partitions,
    deduplicate_by_instrument,
    winners,
    with_floods,
)
from pricesieve.operators.growth import compute_series_stats
from pricesieve.operators.joins import join_lookup
from pricesieve.operators.many_periods import compute_price_steps, aggregate_step_stats
from pricesieve.operators.ordering import source_tasks, with_source_tasks
from pricesieve.operators.reports import (
    EDITION_KEYS,
    Report,
    is_report_candidate,
    places,
    to_report_rows,
)
from pricesieve.periods import Period, to_micros
from pricesieve.scratch import checkpoint
from pricesieve.sources.layout import HOT_KEY_COLUMN


def _build_schedule_array(reports: Sequence[Report]) -> Column:
    """Build an array of schedules. A report is due at ``anchor`` plus any multiple of ``step``, both in microseconds."""
    return struct_array_literal(
        (
            {
                "report": report.kind,
                "days": report.days,
                "currencies": report.currencies,
                "anchor": to_micros(report.first_due),
                "step": report.every_days * MICROS_PER_DAY,
            }
            for report in reports
        ),
        "report string, days bigint, currencies array<string>, anchor bigint, step bigint",
    )


def _build_market_array(reports: Sequence[Report]) -> Column:
    """Build an array of the separately ranked ``report, currency`` pairs. ``market`` is a 1-based index into it."""
    markets = sorted(
        {
            (report.kind, currency)
            for report in reports
            for currency in report.currencies
        }
    )
    market_records = (
        {"report": kind, "currency": currency} for kind, currency in markets
    )
    return struct_array_literal(market_records, "report string, currency string")


def _join_report_schedules(catalog: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Return one row per instrument and report that covers it, with its ``market`` and the report's schedule."""
    instrument_reports = catalog.select(
        "figi", "kind", "currency", inline(_build_schedule_array(reports))
    )
    is_covered = (col("kind") == col("report")) & array_contains(
        "currencies", col("currency")
    )
    market = array_position(
        _build_market_array(reports), struct("report", "currency")
    ).cast("int")
    return instrument_reports.where(is_covered).select(
        "figi", "report", market.alias("market"), "days", "anchor", "step"
    )


def _decode_market(stats: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Replace the ``market`` index with ``report`` and ``currency``.

    Decoding last keeps figi as the only string in the rows exploded per edition. Joining with the
    catalog instead would sort the statistics, which outnumber the closes.
    """
    market = element_at(_build_market_array(reports), col("market"))
    return stats.withColumns(
        {name: market[name] for name in ("report", "currency")}
    ).drop("market")


def _last_due_time(timestamp: Column) -> Column:
    return timestamp - pmod(timestamp - col("anchor"), col("step"))


def _next_due_time(timestamp: Column) -> Column:
    return _last_due_time(timestamp) + col("step")


def _due_times_between(after: Column, until: Column) -> Column:
    """Return the due times of a row's schedule in the interval ``(after, until]``."""
    first_due = _next_due_time(after)
    last_due = _last_due_time(until)
    return when(first_due <= last_due, sequence(first_due, last_due, col("step")))


def _clamp_to_earliest(timestamp: Column, earliest: datetime | None) -> Column:
    return greatest(timestamp, lit(to_micros(earliest))) if earliest else timestamp


def _schedule_slot_id(timestamp: Column, reports: Sequence[Report]) -> Column:
    """Return an ID that changes whenever any report is due, so all timestamps in a slot belong to the same editions."""
    cadences = sorted(
        {
            (to_micros(report.first_due), report.every_days * MICROS_PER_DAY)
            for report in reports
        }
    )
    return sum(
        floor_div(unix_micros(timestamp) - anchor, step) for anchor, step in cadences
    )


def get_covered_period(
    reports: Sequence[Report], until: datetime, after: datetime | None = None
) -> Period:
    """Return the period spanned by all editions that end in ``(after, until]``."""
    return Period(
        after and after - timedelta(days=max(report.days for report in reports)), until
    )


def compact_hot_keys(
    candles: DataFrame, hot_key_flag: Column, reports: Sequence[Report]
) -> DataFrame:
    """Deduplicate the feed's hot keys once, for a job that computes both the first and the final editions.

    ``hot_key_flag`` comes from ``profile_feed``. Deliveries with the same event-time slot and visibility slot are
    duplicates in both versions, so only one is kept. The flag is then cleared on every row, and no row is recounted.
    """
    flagged = candles.withColumn(HOT_KEY_COLUMN, hot_key_flag)
    is_hot_key = col(HOT_KEY_COLUMN)
    slots = {
        "slot": _schedule_slot_id(col("time"), reports),
        "visible_slot": _schedule_slot_id(greatest("time", "loaded_at"), reports),
    }
    deduplicated = winners(
        prepare_deliveries(flagged.where(is_hot_key)).withColumns(slots),
        within=list(slots),
    )
    compacted = deduplicated.select(
        "figi",
        "time",
        col("closed").alias("c"),
        lit("day").alias("resolution"),
        "loaded_at",
    )
    feed = flagged.where(~is_hot_key).unionByName(
        checkpoint(compacted), allowMissingColumns=True
    )
    return feed.drop(HOT_KEY_COLUMN).select(
        "*",
        lit(False).alias(
            HOT_KEY_COLUMN, metadata=flagged.schema[HOT_KEY_COLUMN].metadata
        ),
    )


def compute_final_stats(
    catalog: DataFrame,
    candles: DataFrame,
    reports: Sequence[Report],
    period: Period,
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute statistics per edition and instrument from all candles, including late-arriving ones.

    Covers the editions that lie entirely within ``period``. If given, ``only`` restricts them
    to its ``report, end`` rows.
    """
    deliveries = with_floods(
        prepare_deliveries(candles, period).withColumn(
            "slot", _schedule_slot_id(col("time"), reports)
        )
    )
    deduplicated = deduplicate_by_instrument(
        deliveries, catalog.where(is_report_candidate(reports)), within=["slot"]
    )
    period_micros = col("days") * MICROS_PER_DAY
    last_end = least(col("at") + period_micros, lit(to_micros(period.end)))
    edition_steps = (
        compute_price_steps(deduplicated, within=["slot"])
        .join(_join_report_schedules(catalog, reports), "figi")
        .withColumn("end", explode(_due_times_between(col("at"), last_end)))
        .withColumn("start", col("end") - period_micros)
    )
    if period.start:
        edition_steps = edition_steps.where(col("start") >= to_micros(period.start))
    if only is not None:
        edition_steps = join_lookup(
            edition_steps, only.select("report", "end"), ["report", "end"]
        )
    stats = _decode_market(
        aggregate_step_stats(edition_steps, ["market", "days", "end"]), reports
    )
    return with_source_tasks(stats, "end", get_required_partitions(deliveries))


def filter_on_time_deliveries(
    catalog: DataFrame, deliveries: DataFrame, reports: Sequence[Report]
) -> DataFrame:
    """Return the deliveries that can be a close in some edition as first published, partitioned by instrument.

    Deliveries that become visible between the same two due times are duplicates in every edition, so only
    one is kept. A delivery that arrives after the longest report period has elapsed is in no edition.
    """
    max_period_micros = max(report.days for report in reports) * MICROS_PER_DAY
    on_time = deliveries.where(micros_between("time", "loaded_at") < max_period_micros)
    with_slots = with_floods(
        on_time.withColumn(
            "slot", _schedule_slot_id(greatest("time", "loaded_at"), reports)
        )
    )
    deduplicated = deduplicate_by_instrument(
        with_slots, catalog.where(is_report_candidate(reports)), within=["slot"]
    ).drop("slot")
    return with_source_tasks(deduplicated, "time", get_required_partitions(with_slots))


def compute_first_known_stats(
    catalog: DataFrame,
    on_time_deliveries: DataFrame,
    reports: Sequence[Report],
    until: datetime,
    after: datetime | None = None,
) -> DataFrame:
    """Compute point-in-time statistics per edition and instrument from the data loaded before the edition's end.

    A delivery is its date's close from when it becomes visible until one with higher precedence supersedes it.
    Rows stay in their instrument's partition when they are exploded over the editions in that interval.

    Covers the editions that end in ``(after, until]``.
    """
    visible_at = unix_micros(greatest("time", "loaded_at"))
    precedence_window = Window.partitionBy("figi", "dt").orderBy(
        *map(desc_nulls_last, PRECEDENCE)
    )
    superseded_at = F.min(visible_at).over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = on_time_deliveries.withColumn("beaten", superseded_at)

    expires_at = least(
        unix_micros("time") + col("days") * MICROS_PER_DAY,
        col("beaten"),
        lit(to_micros(until)),
    )
    with_schedules = versions.join(_join_report_schedules(catalog, reports), "figi")
    edition_closes = with_schedules.withColumn(
        "end",
        explode(_due_times_between(_clamp_to_earliest(visible_at, after), expires_at)),
    )
    stats = _decode_market(
        compute_series_stats(edition_closes, "market", "days", "end"), reports
    )
    return with_source_tasks(stats, "end", source_tasks(on_time_deliveries))


def explode_deliveries_by_edition(
    candles: DataFrame, reports: Sequence[Report], after: datetime | None = None
) -> DataFrame:
    """Explode each daily candle into a delivery per ``report, days, end`` that covers it and ends after it was loaded.

    Other candles get a null schedule, because a filter would be pushed below a stream's watermark and stop them
    from advancing it. Editions that end at or before ``after`` are excluded.
    """
    with_schedules = candles.select(
        "*", inline(when(col("resolution") == "day", _build_schedule_array(reports)))
    )
    visible_at = unix_micros(greatest("time", "loaded_at"))
    edition_ends = _due_times_between(
        _clamp_to_earliest(visible_at, after),
        unix_micros("time") + col("days") * MICROS_PER_DAY,
    )
    delivery_columns = (
        "figi",
        utc_date("time").alias("dt"),
        "time",
        "loaded_at",
        finite_or_null("c").alias("closed"),
    )
    return with_schedules.select(
        "report", "days", explode(edition_ends).alias("end"), *delivery_columns
    )


def get_report_candidates(catalog: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Return ``figi, report, currency`` for the instruments covered by a report."""
    return catalog.where(is_report_candidate(reports)).select(
        "figi", col("kind").alias("report"), "currency"
    )


def edition_rows(
    catalog: DataFrame, stats: DataFrame, reports: Sequence[Report]
) -> DataFrame:
    """Build report rows from edition statistics. Names are joined after ranking, when few rows remain."""
    return to_report_rows(
        places(stats, reports).join(catalog.select("figi", "name"), "figi"), reports
    )


def find_unfinished_editions(runs: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Return ``report, period_to, end, cause`` for editions due within the run log's date range that never finished.

    An attempt is a run started on the edition's date, at or after its due time. The cause is
    ``crashed`` if there was an attempt, and ``missed`` otherwise.
    """
    started_at = unix_micros("started_at")
    previous_day_end = floor_div(started_at, MICROS_PER_DAY) * MICROS_PER_DAY - 1
    due_editions = (
        runs.agg(
            F.min(previous_day_end).alias("after"),
            F.max(previous_day_end + MICROS_PER_DAY).alias("until"),
        )
        .select("*", inline(_build_schedule_array(reports)))
        .select(
            "report",
            explode(_due_times_between(col("after"), col("until"))).alias("end"),
        )
        .withColumn("period_to", micros_to_date(col("end")))
    )
    daily_runs = runs.groupBy("report", utc_date("started_at").alias("period_to")).agg(
        F.max(started_at).alias("last_start"),
        F.max(when(col("finished_at").isNotNull(), started_at)).alias("last_success"),
    )
    is_unfinished = col("last_success").isNull() | (col("last_success") < col("end"))
    cause = when(col("last_start") >= col("end"), "crashed").otherwise("missed")
    return (
        due_editions.join(daily_runs, list(EDITION_KEYS), "left")
        .where(is_unfinished)
        .select(*EDITION_KEYS, "end", cause.alias("cause"))
    )
