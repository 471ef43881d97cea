"""Report definitions and the transformations that turn statistics into report rows.

An *edition* is one issue of a report, keyed by ``report`` and its end date, ``period_to``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_sub,
    inline,
    lit,
    unix_micros,
    upper,
    when,
)

from pricesieve.functions.literals import struct_array_literal
from pricesieve.functions.times import MICROS_PER_DAY, micros_to_date
from pricesieve.operators.catalog import clean_catalog, deduplicate_entries
from pricesieve.operators.closes import winners
from pricesieve.operators.growth import (
    STAT_COLUMNS,
    compute_series_stats,
    compute_period_stats,
)
from pricesieve.operators.joins import join_lookup
from pricesieve.operators.screens import (
    SCREEN_FIELDS,
    Screen,
    apply_screens,
    run_screens,
    build_standard_screens,
)
from pricesieve.periods import Period, as_utc, to_micros

EDITION_KEYS = ("report", "period_to")
PICK_COLUMNS = ("currency", "screen", "rank", "caption", "figi", "name", *STAT_COLUMNS)
REPORT_COLUMNS = ("report", "period_from", "period_to", *PICK_COLUMNS)


@dataclass(frozen=True)
class Report:
    """A set of screens over the last ``days`` days for one instrument ``kind``, which is also the report's name.

    The report is scheduled at ``first_due`` and every ``every_days`` days after that.
    """

    kind: str
    title: str
    days: int
    first_due: datetime
    every_days: int
    screens: tuple[Screen, ...]
    currencies: tuple[str, ...] = ("rub", "usd")

    def last_due(self, timestamp: datetime) -> datetime:
        """Return the latest scheduled time at or before ``timestamp``."""
        return as_utc(timestamp) - (as_utc(timestamp) - self.first_due) % timedelta(
            days=self.every_days
        )

    def dues_over(self, period: Period) -> list[datetime]:
        """Return the end times of the editions that overlap ``period``."""
        start, end = period.bounds()
        interval = timedelta(days=self.every_days)
        previous_due = self.last_due(start)
        return [
            previous_due + i * interval
            for i in range(
                1, -((previous_due - end - timedelta(days=self.days)) // interval)
            )
        ]

    def covers(self) -> Column:
        """Return a predicate matching the catalog rows eligible for this report."""
        return (col("kind") == self.kind) & col("currency").isin(*self.currencies)


ETF_REPORT = Report(
    kind="etf",
    title="ETF statistics",
    days=60,
    first_due=datetime(1970, 1, 5, 5, 0, tzinfo=UTC),  # a Monday
    every_days=7,
    screens=build_standard_screens(top_std=20, top_incr=5),
)
STOCK_REPORT = Report(
    kind="stock",
    title="Fastest growing stocks",
    days=5,
    first_due=datetime(1970, 1, 1, 5, 30, tzinfo=UTC),
    every_days=1,
    screens=(Screen("growth", top_incr=10),),
)
REPORTS = (ETF_REPORT, STOCK_REPORT)


def is_report_candidate(reports: Sequence[Report]) -> Column:
    """Return a predicate matching the catalog rows eligible for any of the reports."""
    return reduce(operator.or_, (report.covers() for report in reports))


def setting(reports: Sequence[Report], field_name: str) -> Column:
    """Look up a field of the ``Report`` identified by each row's ``report`` column."""
    return coalesce(
        *(
            when(col("report") == report.kind, getattr(report, field_name))
            for report in reports
        )
    )


def heading(reports: Sequence[Report]) -> Column:
    """The heading of a row's edition, such as ``ETF statistics for 2021-09-02 - 2021-11-01``."""
    return concat_ws(
        " ", setting(reports, "title"), lit("for"), "period_from", lit("-"), "period_to"
    )


def caption(reports: Sequence[Report]) -> Column:
    """Build the caption for each row's ``report``, ``currency`` and ``screen``, such as ``RUB Max incr``."""
    titles = [
        when(
            (col("report") == report.kind) & (col("screen") == screen.screen),
            screen.title,
        )
        for report in reports
        for screen in report.screens
    ]
    return concat_ws(" ", upper("currency"), coalesce(*titles))


def places(
    stats: DataFrame, reports: Sequence[Report], by: Sequence[str] = ("end",)
) -> DataFrame:
    """Rank instruments using the screens of each row's ``report``. The ``by`` columns identify the edition."""
    screens = [
        when(
            col("report") == report.kind,
            struct_array_literal(map(asdict, report.screens), SCREEN_FIELDS),
        )
        for report in reports
    ]
    max_shortlist_size = max(
        screen.width for report in reports for screen in report.screens
    )
    return run_screens(
        stats.select("*", inline(coalesce(*screens))),
        [*by, "report", "currency", "screen"],
        max_shortlist_size,
    )


def with_period_dates(df: DataFrame) -> DataFrame:
    """Add ``period_from`` and ``period_to``, derived from the ``end`` (epoch microseconds) and ``days`` columns."""
    period_to = micros_to_date(col("end"))
    return df.withColumns(
        {
            "period_from": date_sub(period_to, col("days").cast("int")),
            "period_to": period_to,
        }
    )


def to_report_rows(
    ranked_df: DataFrame, reports: Sequence[Report], *leading_cols: str
) -> DataFrame:
    """Project ranked rows, which must include the instrument name, to the report table schema."""
    return (
        with_period_dates(ranked_df)
        .withColumn("caption", caption(reports))
        .select(*leading_cols, *REPORT_COLUMNS)
    )


def edition_literals(report: Report, end: datetime) -> dict[str, Column]:
    """Return the ``report``, ``end`` and ``days`` literal columns for one edition."""
    return {
        "report": lit(report.kind),
        "end": lit(to_micros(end)).cast("bigint"),
        "days": lit(report.days),
    }


def build_edition(
    instruments: DataFrame, candles: DataFrame, report: Report, end: datetime
) -> DataFrame:
    """Build the rows of the edition whose period ends at ``end``."""
    catalog = clean_catalog(instruments).where(report.covers())
    stats = compute_period_stats(catalog, candles, Period.before(end, report.days))
    ranked_df = apply_screens(stats, report.screens, ["currency"])
    return to_report_rows(
        ranked_df.withColumns(edition_literals(report, end)), [report]
    )


def build_run_editions(
    runs: DataFrame,
    entries: DataFrame,
    deliveries: DataFrame,
    reports: Sequence[Report],
) -> DataFrame:
    """Build one edition per finished run from that run's entries and deliveries, ending at the run's start time."""
    lookbacks = struct_array_literal(
        ({"kind": report.kind, "days": report.days} for report in reports),
        "kind string, days bigint",
    )
    periods = (
        runs.where(col("finished_at").isNotNull())
        .select(
            "run_id",
            "report",
            unix_micros("started_at").alias("end"),
            inline(lookbacks),
        )
        .where(col("report") == col("kind"))
    )
    age_micros = col("end") - unix_micros("time")
    period_deliveries = join_lookup(deliveries, periods, ["run_id"]).where(
        (age_micros > 0) & (age_micros <= col("days") * MICROS_PER_DAY)
    )
    run_keys = ("run_id", "report", "end", "days")
    stats = compute_series_stats(winners(period_deliveries, within=run_keys), *run_keys)

    unique_entries = deduplicate_entries(
        entries, ["run_id", "kind", "figi"], ["page_id", "pos"]
    )
    catalog = unique_entries.where(is_report_candidate(reports)).withColumnRenamed(
        "kind", "report"
    )
    ranked_df = places(
        stats.join(catalog, ["run_id", "report", "figi"]), reports, ["run_id"]
    )
    return to_report_rows(ranked_df, reports, "run_id")
