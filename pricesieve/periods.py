"""Time intervals. All timestamps in the library are UTC, regardless of the session or host time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (as_utc(timestamp) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class Period:
    """The half-open interval ``[start, end)``. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", self.start and as_utc(self.start))
        object.__setattr__(self, "end", self.end and as_utc(self.end))

    def __str__(self) -> str:
        return "/".join(
            bound.isoformat() if bound else "" for bound in (self.start, self.end)
        )

    @classmethod
    def before(cls, end: datetime, days: int) -> Period:
        """Return the period of ``days`` calendar days ending at ``end``."""
        return cls(as_utc(end) - timedelta(days=days), end)

    def bounds(self) -> tuple[datetime, datetime]:
        """Return ``(start, end)``, raising ``ValueError`` if either is missing."""
        if not (self.start and self.end):
            raise ValueError(f"the period {self} needs both a start and an end here")
        return self.start, self.end

    def last_days(self, days: int) -> Period:
        """Clip the period to start no earlier than midnight ``days`` days before its end date."""
        start, end = self.bounds()
        return Period(max(start, midnight(end) - timedelta(days=days)), end)

    def covers(self, other: Period) -> bool:
        """Return whether this period fully contains ``other``."""
        starts_within = not self.start or (
            other.start is not None and other.start >= self.start
        )
        return starts_within and (
            not self.end or (other.end is not None and other.end <= self.end)
        )

    def holds(self, column: str) -> Column:
        """Return a range filter on a timestamp column that supports Parquet predicate pushdown."""
        predicate = lit(True)
        if self.start:
            predicate &= col(column) >= lit(self.start)
        if self.end:
            predicate &= col(column) < lit(self.end)
        return predicate


ALL_TIME = Period()


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping or adjacent periods. All periods must be bounded."""
    merged: list[Period] = []
    for start, end in sorted(period.bounds() for period in periods):
        if merged and start <= merged[-1].end:
            merged[-1] = Period(merged[-1].start, max(end, merged[-1].end))
        else:
            merged.append(Period(start, end))
    return merged
