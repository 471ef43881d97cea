"""Compute statistics for many overlapping periods in a single pass over the feed.

The ratio between consecutive closes does not depend on the period, except at its first row, so ratios
are computed once, as price *steps*. Each step is then replicated for every period that contains it and
hash-aggregated within its current partition: the replicated rows are never sorted or shuffled.

Timestamps in this module are epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    last,
    lead,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    unix_micros,
    when,
)

from pricesieve.functions.literals import explode_distinct
from pricesieve.functions.prices import growth_aggregates, growth_ratio
from pricesieve.functions.times import MICROS_PER_DAY, floor_div, utc_date
from pricesieve.operators.closes import (
    prepare_deliveries,
    deduplicate_by_instrument,
    with_floods,
)
from pricesieve.operators.growth import MARKET_KEYS
from pricesieve.operators.history import MIN_CLOSES
from pricesieve.operators.joins import join_lookup
from pricesieve.periods import Period, from_micros, to_micros

# Bucket width for the range join: a step is joined only to the requests that overlap its time bucket.
_TIME_BUCKET_MICROS = 32 * MICROS_PER_DAY


def compute_price_steps(
    candidate_closes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``figi, at, superseded_at, previous_at, ratio`` for deliveries with distinct timestamps.

    A date may have several candidate closes: if a period ends between two candles of the same date, the
    earlier one is that period's close. ``superseded_at`` is the time of the next candle on the same date.
    ``ratio`` is relative to the last candle of an earlier date, whose time is ``previous_at``.

    The ``within`` columns distinguish a date's candidates and must increase with time. Deduplication already
    sorted the rows in that order, so no additional sort is needed.
    """
    time_window = Window.partitionBy("figi").orderBy("dt", *within)
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lagged_df = candidate_closes.withColumn("at", unix_micros("time")).select(
        "figi",
        "dt",
        *within,
        "at",
        "closed",
        when(
            lead("dt").over(time_window) == col("dt"), lead("at").over(time_window)
        ).alias("superseded_at"),
        when(
            lag("dt").over(time_window) < col("dt"),
            struct(
                lag("at").over(time_window).alias("at"),
                lag("closed").over(time_window).alias("closed"),
            ),
        ).alias("previous"),
    )
    return lagged_df.withColumn(
        "previous", last("previous", ignorenulls=True).over(running_window)
    ).select(
        "figi",
        "at",
        "superseded_at",
        col("previous.at").alias("previous_at"),
        growth_ratio(col("closed"), col("previous.closed")).alias("ratio"),
    )


def aggregate_step_stats(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate statistics per instrument and ``by`` from steps that have a period's ``start`` and ``end``."""
    start, end = col("start"), col("end")
    is_period_close = (
        (col("at") >= start)
        & (col("at") < end)
        & (coalesce("superseded_at", end) >= end)
    )
    rate = when(col("previous_at") >= start, col("ratio")).otherwise(1.0)
    stats = (
        steps.where(is_period_close)
        .withColumn("incr_rate", rate)
        .groupBy("figi", *by)
        .agg(*growth_aggregates())
    )
    return stats.where(col("count") >= MIN_CLOSES)


def compute_lookback_stats(
    catalog: DataFrame, candles: DataFrame, end: datetime, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute statistics per instrument for each lookback period of ``days`` days before ``end``."""
    closes = deduplicate_by_instrument(
        prepare_deliveries(candles, Period.before(end, max(lookbacks))), catalog
    )
    period_steps = (
        compute_price_steps(closes)
        .withColumn("days", explode_distinct(lookbacks))
        .withColumns(
            {
                "start": to_micros(end) - col("days") * MICROS_PER_DAY,
                "end": lit(to_micros(end)),
            }
        )
    )
    return aggregate_step_stats(period_steps, ["days"]).join(
        catalog.select("figi", *MARKET_KEYS), "figi"
    )


def compute_requested_stats(
    catalog: DataFrame, candles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute statistics for each request and each instrument matching its ``kind`` and ``currency``.

    A request's period runs from ``date_from`` to ``date_to``; its other columns are passed through.
    """

    def time_bucket(col_name: str) -> Column:
        return floor_div(col(col_name), _TIME_BUCKET_MICROS)

    periods = requests.withColumns(
        {"start": unix_micros("date_from"), "end": unix_micros("date_to")}
    )
    # The requests exploded by time bucket are the largest of the three lookups below, so one size estimate covers all.
    exploded_bytes = octet_length(to_json(struct("*"))) * (
        F.abs(time_bucket("end") - time_bucket("start")) + 1
    )
    min_start, max_end, lookup_bytes = periods.agg(
        F.min("start"), F.max("end"), F.sum(exploded_bytes)
    ).first()
    lookup_join = partial(join_lookup, lookup_bytes=lookup_bytes or 0)
    deliveries = with_floods(
        prepare_deliveries(
            candles, Period(from_micros(min_start or 0), from_micros(max_end or 0))
        )
    )

    # Candles of the same date are deduplicated together only if no requested period ends between them.
    # The number of cutoffs per date is bounded by the number of requests, regardless of feed size.
    cutoffs = requests.groupBy(utc_date("date_to").alias("dt")).agg(
        collect_set("date_to").alias("cuts")
    )
    slot = array_size(F.filter("cuts", lambda cutoff: cutoff <= col("time")))
    slotted_df = lookup_join(deliveries, cutoffs, ["dt"], "left").withColumn(
        "slot", slot
    )
    instruments = lookup_join(
        catalog.select("figi", *MARKET_KEYS),
        requests.select(*MARKET_KEYS).distinct(),
        MARKET_KEYS,
        "left_semi",
    )
    steps = compute_price_steps(
        deduplicate_by_instrument(slotted_df, instruments, within=["slot"]),
        within=["slot"],
    ).join(instruments, "figi")

    passthrough_cols = [
        name
        for name in requests.columns
        if name not in ("date_from", "date_to", *MARKET_KEYS)
    ]
    buckets = explode(sequence(time_bucket("start"), time_bucket("end"))).alias(
        "stretch"
    )
    lookup_df = periods.select(*MARKET_KEYS, "start", "end", *passthrough_cols, buckets)
    return aggregate_step_stats(
        lookup_join(
            steps.withColumn("stretch", time_bucket("at")),
            lookup_df,
            [*MARKET_KEYS, "stretch"],
        ),
        passthrough_cols,
    )
