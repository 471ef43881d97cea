"""Metadata derived from the feed's partition layout, exposed as two optional columns on the candles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    date_add,
    lit,
    struct,
    when,
)

from pricesieve.periods import Period

# Partition columns assumed to be derived from ``time``, each with the date pattern accepted when it is the innermost.
DATE_PARTITION_PATTERNS = {
    "year": r"\d{4}",
    "month": r"\d{4}-\d\d?(-01)?",
    "day": r"\d{4}-\d\d?-\d\d?",
}
PARTITION_DAYS_COLUMN = "folder_days"
# Flags skewed instruments with too many deliveries for one task. A wrong value affects performance, not results.
HOT_KEY_COLUMN = "flooding"
LAYOUT_COLUMNS = (PARTITION_DAYS_COLUMN, HOT_KEY_COLUMN)
# Partition dates may be in any time zone.
_MAX_TIMEZONE_OFFSET = timedelta(hours=14)


def folder_days(partition_columns: Sequence[str]) -> Column:
    """Return the date range ``[first, beyond)`` of a row's partition. Both are null if its value is not a date.

    Supports layouts such as ``month=2021-10``, ``day=2021-10-05`` and ``year=2021/month=10/day=5``.
    """
    date_string = concat_ws("-", *partition_columns)
    granularity = partition_columns[-1]
    start_date = when(
        date_string.rlike(rf"\A{DATE_PARTITION_PATTERNS[granularity]}\z"), date_string
    ).try_cast("date")
    end_date = (
        date_add(start_date, 1)
        if granularity == "day"
        else add_months(start_date, 12 if granularity == "year" else 1)
    )
    return struct(start_date.alias("first"), end_date.alias("beyond")).alias(
        PARTITION_DAYS_COLUMN
    )


def build_period_filter(candles: DataFrame, period: Period) -> Column:
    """Build a predicate for candles within ``period`` that enables partition pruning on a date-partitioned feed."""
    predicate = period.holds("time")
    partition_range = col(PARTITION_DAYS_COLUMN)
    if PARTITION_DAYS_COLUMN in candles.columns:
        if period.start:
            predicate &= coalesce(
                partition_range["beyond"]
                > (period.start - _MAX_TIMEZONE_OFFSET).date(),
                lit(True),
            )
        if period.end:
            predicate &= coalesce(
                partition_range["first"] <= (period.end + _MAX_TIMEZONE_OFFSET).date(),
                lit(True),
            )
    return predicate
