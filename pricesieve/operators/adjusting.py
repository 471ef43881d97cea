"""Distinguish bad prints from stock splits, and adjust price series for both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    product,
    when,
)

from pricesieve.functions.prices import (
    round_for_comparison,
    nan_to_null,
    growth_aggregates,
)
from pricesieve.operators.growth import with_ratio
from pricesieve.operators.history import MIN_CLOSES, date_ordered_window

# A jump counts as reverted if the ratio of the next close to the pre-jump close is within this range.
REVERTED_RANGE = (0.9, 1.1)

EXCLUDED_STATUSES = ("unusable", "bad_print")


def _is_jump(ratio: Column, rise_threshold: float, fall_threshold: float) -> Column:
    return (round_for_comparison(ratio) >= rise_threshold) | (
        round_for_comparison(ratio) <= fall_threshold
    )


def _has_reverted() -> Column:
    return round_for_comparison(col("next_closed") / col("previous_closed")).between(
        *REVERTED_RANGE
    )


def _nearest_non_null(window_function: str, column: str) -> Column:
    """Return the instrument's previous (``lag``) or next (``lead``) non-null value of ``column``."""
    return expr(
        f"{window_function}({column}) IGNORE NULLS OVER (PARTITION BY figi ORDER BY dt)"
    )


def detect_jumps(
    closes: DataFrame, rise_threshold: float, fall_threshold: float
) -> DataFrame:
    """Return positive closes whose ratio to the previous positive close is >= ``rise_threshold`` or <= ``fall_threshold``.

    ``reverted`` distinguishes a bad print, where the price reverts, from a split, where it stays at the new level.
    """
    with_neighbours = closes.where(col("closed") > 0).withColumns(
        {
            "previous_closed": lag("closed").over(date_ordered_window()),
            "next_closed": lead("closed").over(date_ordered_window()),
        }
    )
    ratio = col("closed") / col("previous_closed")
    return with_neighbours.where(
        _is_jump(ratio, rise_threshold, fall_threshold)
    ).select(
        "figi",
        "dt",
        "previous_closed",
        "closed",
        ratio.alias("ratio"),
        _has_reverted().alias("reverted"),
    )


def with_status(
    closes: DataFrame, rise_threshold: float, fall_threshold: float
) -> DataFrame:
    """Add ``status``, ``move`` and ``adj_rate`` to each close.

    A close that is not positive is ``unusable``, and a jump that reverts is a ``bad_print``. All other closes are
    valid, and their ``move`` is the ratio to the previous valid close, skipping invalid rows. A valid close is a
    ``split`` if that ratio is a jump, and ``ok`` otherwise. ``adj_rate`` is ``move`` for ``ok`` closes and 1 otherwise.
    """
    closed = col("closed")
    neighbours = {
        "previous_closed": _nearest_non_null("lag", "positive"),
        "next_closed": _nearest_non_null("lead", "positive"),
    }
    is_bad_print = (
        _is_jump(closed / col("previous_closed"), rise_threshold, fall_threshold)
        & _has_reverted()
    )
    invalid_reason = when(col("positive").isNull(), "unusable").when(
        is_bad_print, "bad_print"
    )
    status = coalesce(
        "fault",
        when(_is_jump(col("move"), rise_threshold, fall_threshold), "split").otherwise(
            "ok"
        ),
    )
    return (
        closes.withColumn("positive", when(closed > 0, closed))
        .withColumns(neighbours)
        .withColumn("fault", invalid_reason)
        .withColumn("sound", when(col("fault").isNull(), closed))
        .withColumn("move", col("sound") / _nearest_non_null("lag", "sound"))
        .withColumn("status", status)
        .withColumn(
            "adj_rate", coalesce(when(col("status") == "ok", col("move")), lit(1.0))
        )
        .select(*closes.columns, "status", "move", "adj_rate")
    )


def with_split_adjustment(
    closes: DataFrame, rise_threshold: float, fall_threshold: float
) -> DataFrame:
    """Add ``status``, ``adj_rate`` and ``adj_closed``, which is each valid close back-adjusted for all later splits."""
    later_rows_window = (
        Window.partitionBy("figi")
        .orderBy(desc("dt"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_factor = coalesce(
        product(when(col("status") == "split", col("move"))).over(later_rows_window),
        lit(1.0),
    )
    adj_closed = when(
        ~col("status").isin(*EXCLUDED_STATUSES), col("closed") * split_factor
    )
    return (
        with_status(closes, rise_threshold, fall_threshold)
        .withColumn("adj_closed", adj_closed)
        .drop("move")
    )


def adjust_closes(
    closes: DataFrame, rise_threshold: float, fall_threshold: float
) -> DataFrame:
    """Replace each close with its adjusted value, preserving the input rows and columns."""
    return (
        with_split_adjustment(closes, rise_threshold, fall_threshold)
        .withColumn("closed", col("adj_closed"))
        .select(*closes.columns)
    )


def compute_adjusted_stats(
    closes: DataFrame, rise_threshold: float, fall_threshold: float
) -> DataFrame:
    """Compute per-instrument statistics of the adjusted rates, along with the unadjusted growth."""
    rates = with_status(
        with_ratio(closes), rise_threshold, fall_threshold
    ).withColumnRenamed("incr_rate", "raw_rate")
    n_jumps = count_if(col("status").isin("bad_print", "split"))
    stats = (
        rates.withColumnRenamed("adj_rate", "incr_rate")
        .groupBy("figi")
        .agg(
            *growth_aggregates(),
            n_jumps.alias("n_jumps"),
            nan_to_null(product("raw_rate")).alias("raw_incr"),
        )
    )
    return stats.where(col("count") >= MIN_CLOSES)
