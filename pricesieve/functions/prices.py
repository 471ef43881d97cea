"""Column expressions for closing prices. Undefined results are null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    nanvl,
    product,
    rint,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

INFINITY = float("inf")

# Compare statistics at this precision so that floating-point summation order cannot affect rankings.
COMPARED_DECIMALS = 9


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null."""
    return when(F.abs(value) < INFINITY, _to_column(value))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def round_for_comparison(statistic: Column | str) -> Column:
    """Round a statistic to the precision used for ranking, with ties rounded away from zero.

    Uses double arithmetic because ``F.round`` allocates a BigDecimal per row, which costs more than the ranking.
    """
    scale = 10.0**COMPARED_DECIMALS
    scaled = _to_column(statistic) * scale
    rounded = rint(scaled)
    return (
        when(F.abs(scaled - rounded) == 0.5, scaled + signum(scaled) / 2).otherwise(
            rounded
        )
        / scale
    )


def growth_ratio(close: Column, previous_close: Column) -> Column:
    """Return ``close / previous_close``, where 1.02 means a 2% increase.

    The ratio is 1 if either close is null or both are zero. A non-zero close divided by zero
    gives infinity with the sign of that close.
    """
    return (
        when(close.isNull() | previous_close.isNull(), 1.0)
        .when(previous_close != 0, close / previous_close)
        .when(close == 0, 1.0)
        .otherwise(signum(close) * INFINITY)
    )


def growth_aggregates() -> list[Column]:
    """Return aggregate expressions for the volatility, compounded growth and row count of ``incr_rate``.

    Growth is the product of the ratios rather than last / first, because the two differ when a close is missing.
    """
    return [
        nan_to_null(stddev_samp("incr_rate")).alias("std_incr_rate"),
        nan_to_null(product("incr_rate")).alias("total_incr"),
        F.count("*").alias("count"),
    ]


def stddev_from_sums(
    count: Column, excess_sum: Column, excess_squared_sum: Column
) -> Column:
    """Compute the sample standard deviation of ratios from the sums of ``ratio - 1`` and of its square.

    Ratios are close to 1, so precision loss is negligible and constant closes give exactly 0.
    """
    sum_of_squares = greatest(
        excess_squared_sum - excess_sum * excess_sum / count, lit(0.0)
    )
    return nan_to_null(sqrt(try_divide(sum_of_squares, count - 1)))


def root_mean_square(error: Column) -> Column:
    """Return the root mean square of a group's non-null errors."""
    return sqrt(avg(error * error))
