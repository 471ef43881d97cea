"""Materialized price history that statistics, screens and forecasts can read instead of the raw feed."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricesieve import files
from pricesieve.periods import Period, midnight
from pricesieve.sinks.bucketing import BucketSpec
from pricesieve.sinks.parquet import new_version

HISTORY_COLUMNS = ("figi", "dt", "name", "currency", "kind", "closed")
_SCHEMA = (
    "figi string, dt date, name string, currency string, kind string, closed double"
)
_METADATA_FILE = "_HISTORY.json"


class HistoryMismatchError(ValueError):
    """The stored history does not cover the request, so results would differ from those of the raw feed."""


class HistoryTable:
    """Plain Parquet files, bucketed by figi and sorted by date, with metadata on the period and kind they cover.

    All rows for an instrument are in one file, so per-instrument window functions need no shuffle. Each file is
    clustered by date, so reading a short period skips most row groups and pages.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether a history table exists at the path."""
        return files.exists(self._spark, f"{self.path}/{_METADATA_FILE}")

    def replace(
        self,
        history: DataFrame,
        period: Period,
        kind: str | None,
        num_buckets: int | None = None,
    ) -> None:
        """Overwrite the table with the history of a period and kind. Defaults to one bucket per shuffle partition."""
        num_buckets = num_buckets or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        bounds = [bound and bound.isoformat() for bound in (period.start, period.end)]
        with new_version(self._spark, self.path) as staging_path:
            _build_bucketing(num_buckets).write(
                history.select(*HISTORY_COLUMNS), staging_path
            )
            metadata = {"period": bounds, "kind": kind, "buckets": num_buckets}
            files.write_text(
                self._spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata)
            )

    def read(self, period: Period, kind: str | None = None) -> DataFrame:
        """Read the rows for a period and kind, which the table must cover. A filtered series may have only one row.

        Only the last candle of each date is stored, so each bound must be at midnight or equal the stored bound.
        """
        metadata = json.loads(
            files.read_text(self._spark, f"{self.path}/{_METADATA_FILE}")
        )
        stored_period = Period(
            *(bound and datetime.fromisoformat(bound) for bound in metadata["period"])
        )
        if metadata["kind"] not in (None, kind):
            raise HistoryMismatchError(
                f"{self.path} holds only the kind {metadata['kind']}"
            )
        if not stored_period.covers(period):
            raise HistoryMismatchError(
                f"{self.path} covers {stored_period}, and not all of {period}"
            )
        df = _build_bucketing(metadata["buckets"]).read(self._spark, self.path, _SCHEMA)
        if period.start != stored_period.start:
            df = df.where(col("dt") >= self._date_at(period.start))
        if period.end != stored_period.end:
            df = df.where(col("dt") < self._date_at(period.end))
        return df if kind is None else df.where(col("kind") == kind)

    def _date_at(self, bound: datetime) -> Column:
        if bound != midnight(bound):
            raise HistoryMismatchError(
                f"{self.path} holds whole days, and cannot be cut at {bound.isoformat()}"
            )
        return lit(bound.date())


def _build_bucketing(num_buckets: int) -> BucketSpec:
    return BucketSpec("figi", ("dt", "figi"), num_buckets)
