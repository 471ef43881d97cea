"""Incrementally backfill report editions, recomputing only those whose input has changed since the last run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from pricesieve import files
from pricesieve.functions.literals import struct_array_literal
from pricesieve.functions.prices import round_for_comparison
from pricesieve.functions.times import utc_date
from pricesieve.operators.bloom import apply_bloom_filter
from pricesieve.operators.closes import prepare_deliveries
from pricesieve.operators.editions import edition_rows, compute_final_stats
from pricesieve.operators.reports import (
    EDITION_KEYS,
    REPORT_COLUMNS,
    Report,
    is_report_candidate,
)
from pricesieve.periods import Period, from_micros, merge_periods, midnight, to_micros
from pricesieve.scratch import checkpoint
from pricesieve.sinks.parquet import replace_table
from pricesieve.sources.layout import build_period_filter
from pricesieve.stores.reports import ReportTable

Edition = tuple[Report, datetime]


class Backfill:
    """Writes editions to the report table and change detection state to ``<output>/backfill_digests``.

    The state holds one digest per feed ``day``, catalog ``figi`` and published ``edition``, plus the feed's watermark
    (``clock``). Digests are sums of row hashes, so the feed needs one scan and no shuffle of its rows, and deletes and
    updates are detected as well as inserts.
    """

    def __init__(
        self, spark: SparkSession, output: str, reports: Sequence[Report]
    ) -> None:
        self._spark = spark
        self._path = f"{output}/backfill_digests"
        self._table = ReportTable(spark, output)
        self._reports = reports

    def run(self, catalog: DataFrame, candles: DataFrame) -> DataFrame:
        """Update every edition due by the feed's latest ``loaded_at`` to reflect all candles, and return them all."""
        row_digest = when(
            col("resolution") == "day", xxhash64("figi", "time", "loaded_at", "c")
        )
        candles_by_day = candles.groupBy(utc_date("time").alias("dt"))
        daily_digests = checkpoint(
            candles_by_day.agg(
                _sum_digests(row_digest),
                unix_micros(F.max("loaded_at")).alias("arrival"),
            )
        )
        watermark = from_micros(daily_digests.agg(F.max("arrival")).first()[0] or 0)
        catalog_digests = catalog.where(is_report_candidate(self._reports)).withColumn(
            "digest", xxhash64("name", "currency", "kind")
        )
        input_digests = _build_digest_rows(daily_digests, "day", "dt").union(
            _build_digest_rows(catalog_digests, "figi", "figi")
        )
        input_digests = input_digests.union(
            _build_digest_rows(
                self._spark.range(1).toDF("digest"), "clock", lit(to_micros(watermark))
            )
        )
        last_due_dates = (
            when(col("report") == report.kind, report.last_due(watermark).date())
            for report in self._reports
        )
        is_due = col("period_to") <= coalesce(*last_due_dates)

        def read_published() -> DataFrame:
            return checkpoint(self._table.read().where(is_due).select(*REPORT_COLUMNS))

        if not files.exists(self._spark, self._path):
            editions_df = self._publish(catalog, candles, watermark, is_due)
        else:
            editions_df = read_published()
            stored_digests = self._spark.read.parquet(self._path)
            current_digests = input_digests.union(_compute_edition_digests(editions_df))
            changes = checkpoint(
                current_digests.union(stored_digests)
                .groupBy(*stored_digests.columns)
                .count()
                .where("count = 1")
            )
            if changes.isEmpty():
                return editions_df
            past_days = [
                row.dt
                for row in daily_digests.where(col("dt") <= watermark.date()).collect()
            ]
            if stale_editions := self._stale(changes, candles, past_days, watermark):
                self._publish_only(stale_editions, catalog, candles, watermark)
                editions_df = read_published()
        replace_table(
            input_digests.union(_compute_edition_digests(editions_df)).hint(
                "rebalance"
            ),
            self._path,
        )
        return editions_df

    def _stale(
        self,
        changes: DataFrame,
        candles: DataFrame,
        past_days: list[date],
        watermark: datetime,
    ) -> set[Edition]:
        """Return the due editions affected by ``changes``.

        Only days and editions are collected to the driver, and both are bounded by the calendar.
        """

        def collect_changed_keys(subject: str) -> list[str]:
            return [
                row.key for row in changes.where(col("subject") == subject).collect()
            ]

        changed_days = set(map(date.fromisoformat, collect_changed_keys("day")))
        changed_figis = changes.where(col("subject") == "figi").select(
            col("key").alias("figi")
        )
        if not changed_figis.isEmpty():
            changed_days |= {
                row.dt
                for row in apply_bloom_filter(
                    prepare_deliveries(candles), changed_figis
                )
                .select("dt")
                .distinct()
                .collect()
            }
        processed_until = min(
            (from_micros(int(key)) for key in collect_changed_keys("clock")),
            default=watermark,
        )
        changed_edition_keys = set(collect_changed_keys("edition"))
        stale_editions = self._editions_of(
            day for day in changed_days if day <= watermark.date()
        )
        stale_editions |= {
            (report, end)
            for report, end in self._editions_of(past_days)
            if end > processed_until
        }
        period_last_days = (
            date.fromisoformat(key.rpartition(" ")[2]) - timedelta(days=1)
            for key in changed_edition_keys
        )
        stale_editions |= {
            edition
            for edition in self._editions_of(period_last_days)
            if _format_edition_key(edition) in changed_edition_keys
        }
        return {(report, end) for report, end in stale_editions if end <= watermark}

    def _editions_of(self, days: Iterable[date]) -> set[Edition]:
        periods = [
            Period(midnight(day), midnight(day) + timedelta(days=1)) for day in days
        ]
        return {
            (report, end)
            for period in merge_periods(periods)
            for report in self._reports
            for end in report.dues_over(period)
        }

    def _publish_only(
        self,
        stale_editions: set[Edition],
        catalog: DataFrame,
        candles: DataFrame,
        watermark: datetime,
    ) -> None:
        periods = merge_periods(
            Period.before(end, report.days) for report, end in stale_editions
        )
        period_candles = candles.where(
            reduce(or_, (build_period_filter(candles, period) for period in periods))
        )
        edition_ends = [
            {"report": report.kind, "end": to_micros(end)}
            for report, end in stale_editions
        ]
        target_editions = self._spark.range(1).select(
            inline(struct_array_literal(edition_ends, "report string, end bigint"))
        )
        self._publish(
            catalog,
            period_candles,
            watermark,
            concat_ws(" ", *EDITION_KEYS).isin(
                *map(_format_edition_key, stale_editions)
            ),
            target_editions,
        )

    def _publish(
        self,
        catalog: DataFrame,
        candles: DataFrame,
        watermark: datetime,
        replace_where: Column,
        target_editions: DataFrame | None = None,
    ) -> DataFrame:
        stats = compute_final_stats(
            catalog, candles, self._reports, Period(end=watermark), target_editions
        )
        return self._table.republish(
            edition_rows(catalog, stats, self._reports), replace_where, revision=1
        )


def _format_edition_key(edition: Edition) -> str:
    report, end = edition
    return f"{report.kind} {end.date()}"


def _sum_digests(row_digest: Column) -> Column:
    return F.sum(row_digest.cast("decimal(20)")).alias("digest")


def _build_digest_rows(
    df: DataFrame, subject: str, *key_columns: Column | str
) -> DataFrame:
    digest = col("digest").cast("string")
    return df.select(
        lit(subject).alias("subject"), concat_ws(" ", *key_columns).alias("key"), digest
    )


def _compute_edition_digests(editions_df: DataFrame) -> DataFrame:
    """Compute one digest per edition. Statistics are rounded as for ranking, to ignore floating-point noise."""
    rounded_df = editions_df.withColumns(
        {name: round_for_comparison(name) for name in ("std_incr_rate", "total_incr")}
    )
    return _build_digest_rows(
        rounded_df.groupBy(*EDITION_KEYS).agg(_sum_digests(xxhash64(*REPORT_COLUMNS))),
        "edition",
        *EDITION_KEYS,
    )
