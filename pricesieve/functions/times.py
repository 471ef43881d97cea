"""Date and time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_to_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return micros_to_date(unix_micros(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def days_before(timestamp: Column | str, days: Column | int) -> Column:
    """Subtract the given number of 24-hour days from a timestamp."""
    return timestamp_micros(unix_micros(timestamp) - lit(days) * MICROS_PER_DAY)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first of its month, which is a cheaper grouping key than the month label."""
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date, "yyyy-MM")
