"""Deduplicate the raw feed to one close per instrument and day.

A *delivery* is one received record of a day candle: ``figi, dt, time, loaded_at, closed``. The feed can be heavily
skewed towards one instrument, so such hot keys are pre-aggregated before any shuffle. After deduplication, an
instrument's row count is bounded by the number of dates, so window functions over it are safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    lit,
    map_from_arrays,
    pmod,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from pricesieve.functions.prices import finite_or_null
from pricesieve.functions.times import month_start, utc_date
from pricesieve.operators.bloom import prefilter_for_semi_join
from pricesieve.operators.joins import ROWS_PER_TASK, estimate_size_bytes
from pricesieve.periods import ALL_TIME, Period, from_micros
from pricesieve.scratch import checkpoint
from pricesieve.sources.layout import HOT_KEY_COLUMN, build_period_filter

# Deduplication order: keep the latest candle time, then the latest load time, then the highest close.
PRECEDENCE = ("time", "loaded_at", "closed")

_MAX_LISTED_FLOODS = 1000
_UNCOUNTED_FEED_BYTES = 16 * 1024 * 1024
# A task holds a partition's rows in several sorts and aggregations at once, using up to 1 KB per row in total.
_ROWS_PER_PARTITION = 500_000
_CALM_ROWS = "calm_rows"
# Size bounds for each write partition of a month. It is sorted twice and becomes one file, so it should be
# neither large nor tiny.
_MIN_PART_ROWS = 50_000
_MAX_PART_ROWS = _ROWS_PER_PARTITION // 2


def filter_day_candles(candles: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Filter to the raw day candles in a period. Both predicates are pushed down; the period prunes date partitions."""
    return candles.where(
        (col("resolution") == "day") & build_period_filter(candles, period)
    )


def prepare_deliveries(candles: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Select the day candles in a period and add their UTC date. Non-finite closes become null."""
    hot_key_columns = [HOT_KEY_COLUMN] if HOT_KEY_COLUMN in candles.columns else []
    return filter_day_candles(candles, period).select(
        "figi",
        utc_date("time").alias("dt"),
        "time",
        "loaded_at",
        finite_or_null("c").alias("closed"),
        *hot_key_columns,
    )


def winners(
    delivered: DataFrame,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Return the latest delivery, by ``PRECEDENCE``, per instrument, date and ``within`` columns.

    The ``carry`` columns are taken from the selected row and also act as final tie-breakers.
    If ``catalog`` is given, only its instruments are kept. Spark pushes that semi-join down to the scan if the
    catalog is small enough to broadcast. Otherwise a Bloom filter drops most unmatched rows at the scan, and the
    join runs after aggregation has removed the skew.
    """
    keys = ("figi", "dt", *within)
    if catalog is not None:
        delivered = prefilter_for_semi_join(delivered, catalog.select("figi"))
    latest = delivered.groupBy(*keys).agg(
        F.max(struct(*PRECEDENCE, *carry)).alias("best")
    )
    if catalog is not None:
        latest = latest.join(catalog.select("figi"), "figi", "left_semi")
    return latest.select(*keys, "best.*")


def deduplicate_by_instrument(
    delivered: DataFrame,
    catalog: DataFrame,
    within: Sequence[str] = (),
    flood_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the same rows as ``winners``, partitioned by instrument for downstream window functions.

    Only hot keys are pre-aggregated ahead of the repartition, so all other instruments are shuffled just once.
    """
    flagged = with_floods(delivered, flood_rows)
    is_hot_key = col(HOT_KEY_COLUMN)
    hot_deduplicated = winners(flagged.where(is_hot_key), within)
    non_hot = flagged.where(~is_hot_key).select(*hot_deduplicated.columns)
    return winners(
        _by_instrument(
            non_hot.unionByName(hot_deduplicated), get_required_partitions(flagged)
        ),
        within,
        catalog=catalog,
    )


def deduplicate_by_month(delivered: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the same rows as ``winners``, with one month per partition so they can be written without another shuffle.

    ``counts`` holds the delivery ``count`` per ``figi`` and month (``first_day``). Each month gets a proportional share
    of the session's shuffle partitions, or more if its row count requires it. Hot keys that would exceed the partition
    size limit are pre-aggregated.
    """
    is_hot_key = col("count") > _MAX_PART_ROWS
    estimated_rows = F.sum(when(is_hot_key, 1).otherwise(col("count")))
    monthly_totals = (
        counts.groupBy(unix_date("first_day"))
        .agg(estimated_rows, count_if(is_hot_key))
        .collect()
    )
    if not monthly_totals:
        return winners(delivered)
    months, row_counts, hot_key_counts = map(
        list, zip(*sorted(monthly_totals), strict=True)
    )
    if sum(hot_key_counts) > _MAX_LISTED_FLOODS:
        delivered = winners(delivered)
    elif any(hot_key_counts):
        is_non_hot = (
            col("figi")
            .isin([row.figi for row in counts.where(is_hot_key).collect()])
            .eqNullSafe(False)
        )
        delivered = delivered.where(is_non_hot).unionByName(
            winners(delivered.where(~is_non_hot)), allowMissingColumns=True
        )

    def lookup_by_month(values: list[int]) -> Column:
        return map_from_arrays(lit(months), lit(values))[unix_date(month_start("dt"))]

    shuffle_partitions = int(
        delivered.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_partition = min(
        max(sum(row_counts) / shuffle_partitions, _MIN_PART_ROWS), _MAX_PART_ROWS
    )
    partitions_per_month = [
        math.ceil(row_count / rows_per_partition) for row_count in row_counts
    ]
    *offsets, n_partitions = accumulate(partitions_per_month, initial=0)
    partition_id = lookup_by_month(offsets) + pmod(
        xxhash64("figi"), lookup_by_month(partitions_per_month)
    )
    repartitioned = delivered.withColumn(
        "part", partition_id.cast("int")
    ).repartitionById(n_partitions, "part")
    return winners(repartitioned, within=["part"]).drop("part")


def get_required_partitions(flagged: DataFrame) -> int:
    """Return the number of partitions needed for the output of ``with_floods``, or 0 if its rows were not counted."""
    return math.ceil(
        flagged.schema[HOT_KEY_COLUMN].metadata.get(_CALM_ROWS, 0) / _ROWS_PER_PARTITION
    )


def _by_instrument(rows: DataFrame, needed: int) -> DataFrame:
    """Repartition by instrument into ``needed`` partitions, so a larger feed yields more partitions, not larger ones.

    By default Spark would cap the count at ``spark.sql.shuffle.partitions`` and coalesce partitions by compressed
    size. An explicit count is never below that setting, as the next join would otherwise shuffle again.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if needed <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition("figi")
    return rows.repartition(max(needed, shuffle_partitions), "figi")


def with_floods(delivered: DataFrame, flood_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Mark the deliveries of the instruments that flood the feed, or all if those are too many to list.

    An instrument floods it with over ``flood_rows``, or with more than a whole partition is meant to hold.

    A stored feed is marked by its folders already, so that each file is read once. Any other takes a scan to count,
    unless one task could take it whole. The number of unmarked rows then goes into the mark's metadata.
    """
    if HOT_KEY_COLUMN in delivered.columns:
        return delivered
    row_counts = {}
    if estimate_size_bytes(delivered) >= _UNCOUNTED_FEED_BYTES:
        hot_key = when(
            col("count") > min(flood_rows, _ROWS_PER_PARTITION), col("figi")
        ).alias("flood")
        counts = delivered.groupBy("figi").count().groupBy(hot_key).sum("count")
        row_counts = dict(
            counts.orderBy(asc_nulls_first("flood"))
            .limit(_MAX_LISTED_FLOODS + 2)
            .collect()
        )
    n_non_hot_rows = row_counts.pop(None, 0)
    hot_keys = list(row_counts)
    hot_key_flag = (
        col("figi").isin(hot_keys)
        if 0 < len(hot_keys) <= _MAX_LISTED_FLOODS
        else lit(bool(hot_keys))
    )
    return delivered.select(
        "*", hot_key_flag.alias(HOT_KEY_COLUMN, metadata={_CALM_ROWS: n_non_hot_rows})
    )


def profile_feed(candles: DataFrame) -> tuple[Column, datetime]:
    """Compute a whole feed's hot-key flag (as in ``with_floods``) and its latest load time in a single scan.

    The flag is returned as a column expression, so it can also be applied to the same candles read as a stream.
    """
    if HOT_KEY_COLUMN in candles.columns:
        return col(HOT_KEY_COLUMN), get_latest_load_time(candles)
    if estimate_size_bytes(candles) < _UNCOUNTED_FEED_BYTES:
        return lit(False).alias(HOT_KEY_COLUMN), get_latest_load_time(candles)
    day_candle_count = count_if(col("resolution") == "day").alias("count")
    max_loaded_at = F.max("loaded_at").alias("loaded_at")
    instrument_stats = checkpoint(
        candles.groupBy("figi").agg(day_candle_count, max_loaded_at)
    )
    is_hot_key = col("figi").isNotNull() & (col("count") > _ROWS_PER_PARTITION)
    hot_keys = [
        row.figi
        for row in instrument_stats.where(is_hot_key)
        .limit(_MAX_LISTED_FLOODS + 1)
        .collect()
    ]
    n_non_hot_rows = (
        instrument_stats.where(~is_hot_key).agg(F.sum("count")).first()[0] or 0
    )
    hot_key_flag = (
        col("figi").isin(hot_keys)
        if 0 < len(hot_keys) <= _MAX_LISTED_FLOODS
        else lit(bool(hot_keys))
    )
    return hot_key_flag.alias(
        HOT_KEY_COLUMN, metadata={_CALM_ROWS: n_non_hot_rows}
    ), get_latest_load_time(instrument_stats)


def build_daily_closes(
    catalog: DataFrame, candles: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return deduplicated ``figi, dt, closed`` rows for the catalog's instruments in a period."""
    return deduplicate_by_instrument(
        prepare_deliveries(candles, period), catalog
    ).select("figi", "dt", "closed")


def get_latest_load_time(candles: DataFrame) -> datetime:
    """Return the feed's high-water mark: the latest ``loaded_at`` of any resolution, or the epoch if it is empty."""
    return from_micros(candles.agg(unix_micros(F.max("loaded_at"))).first()[0] or 0)
