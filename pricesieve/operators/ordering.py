"""Skew-tolerant ranks, running totals and medians for groups that may be too large for one task.

A window function processes a whole group in one task. That works for an instrument's daily rows, which are
bounded by the calendar, but not for all instruments of a currency. Here the rows are range-partitioned evenly;
each partition (``_slice``) is processed independently, using one summary row per preceding partition.

The ``by`` columns must not be null, and ``order`` must have no ties within a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from pricesieve.functions.literals import typed_literal
from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint
from pricesieve.session import session_setting

SortOrder = Sequence[Column | str]

# Median computation: the number of value buckets per group, and the 1-in-N sampling rate for the bucket bounds.
_MEDIAN_RANGES = 16
_ROWS_PER_PIVOT = 32

# One task scans the input, or ranks the output, of this many source tasks. Up to _FEW_TASKS such tasks fit any session.
_SOURCES_PER_TASK = 4
_FEW_TASKS = 16
_SOURCE_TASKS = "source_tasks"


def _range_partition(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_slice`` and a per-partition sequential ``_serial``.

    Range bounds are sampled, so the checkpoint is required for every consumer to see the same partitions.
    """
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(id_cols))


def add_global_row_number(
    rows: DataFrame, order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in ``order``. Only a row count and first ID per partition are collected."""
    partitioned_df = _range_partition(rows, [], order)
    partition_stats = {
        partition_id: (size, first_id)
        for partition_id, size, first_id in _summarize_partitions(
            partitioned_df, []
        ).collect()
    }
    offsets = []
    for partition_id in range(max(partition_stats, default=0) + 1):
        size, first_id = partition_stats.get(partition_id, (0, 0))
        offsets.append(start - first_id)
        start += size
    offset = typed_literal(offsets, "array<bigint>")[col("_slice")]
    return partitioned_df.withColumn(name, col("_serial") + offset).drop(
        "_slice", "_serial"
    )


def number_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ``order``. ``size`` optionally names a column for the group's row count."""
    partitioned_df = _range_partition(rows, by, order)
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets_df = _summarize_partitions(partitioned_df, by).withColumn(
        "_shift", preceding_count - col("_first") + 1
    )
    if size:
        offsets_df = offsets_df.withColumn(size, F.sum("_rows").over(group_window))
    joined_df = join_lookup(
        partitioned_df, checkpoint(offsets_df.drop("_rows", "_first")), [*by, "_slice"]
    )
    return joined_df.withColumn(name, col("_serial") + col("_shift")).drop(
        "_slice", "_serial", "_shift"
    )


def _summarize_partitions(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return partitioned_df.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest rank limit that Spark pushes down before a window's shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def with_source_tasks(rows: DataFrame, column: str, num_tasks: int) -> DataFrame:
    """Record the number of tasks that compute ``rows`` in column metadata, for sizing adjacent stages."""
    return rows.withMetadata(column, {_SOURCE_TASKS: num_tasks})


def source_tasks(rows: DataFrame) -> int:
    """Return the task count recorded by ``with_source_tasks``, or 0 if there is none."""
    return max(field.metadata.get(_SOURCE_TASKS, 0) for field in rows.schema)


def _get_required_tasks(rows: DataFrame) -> int:
    """Return the task count for a stage before or after the ``source_tasks``, or 0 if the session settings suffice."""
    required_tasks = math.ceil(source_tasks(rows) / _SOURCES_PER_TASK)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        0
        if required_tasks <= min(shuffle_partitions, _FEW_TASKS)
        else max(required_tasks, shuffle_partitions)
    )


def sized_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, scaling scan and shuffle parallelism with ``source_tasks`` to keep task size bounded.

    A scan that feeds a wide shuffle holds its whole split in memory, at over ten times the file size.
    """
    spark = rows.sparkSession
    num_tasks = _get_required_tasks(rows)
    if not num_tasks:
        return checkpoint(rows)
    with (
        session_setting(
            spark,
            "spark.sql.files.minPartitionNum",
            max(num_tasks, spark.sparkContext.defaultParallelism),
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", num_tasks),
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        return checkpoint(rows)


def top_rows(
    rows: DataFrame, by: Sequence[str], order: SortOrder, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to a threshold, Spark pushes the rank limit down before the shuffle, so a group receives at most
    ``limit`` rows from each task. Above it, the groups are numbered using range partitions.

    Input with many ``source_tasks`` is ranked eagerly into a ``sized_checkpoint``. That shuffle can only be sized
    through the session config: a ``repartition`` would run before the rank limit and shuffle all rows.
    """
    if limit <= get_window_group_limit(rows.sparkSession):
        ranked_df = rows.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = number_rows(rows, by, order, name)
    top_df = ranked_df.where(col(name) <= limit).withColumn(
        name, col(name).cast("bigint")
    )
    if not _get_required_tasks(top_df):
        return top_df
    top_df = sized_checkpoint(top_df)
    for field in top_df.schema:
        if _SOURCE_TASKS in field.metadata:
            top_df = top_df.withMetadata(field.name, {})
    return top_df


def accumulate_before(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``values`` with its running aggregate over the group's preceding rows.

    ``agg_func`` must be able to merge its own partial results, as ``F.sum`` and ``F.max`` can. The first
    row of each group gets null.
    """
    partitioned_df = _range_partition(rows, by, order).withColumns(dict(values))
    partition_totals = partitioned_df.groupBy(*by, "_slice").agg(
        *(agg_func(name).alias(name) for name in values)
    )
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = partition_totals.withColumns(
        {name: agg_func(name).over(preceding_partitions) for name in values}
    )
    # Each partition's carry-over is unioned in as an extra row, whose null _serial sorts first.
    preceding_rows = (
        Window.partitionBy(*by, "_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(preceding_rows) for name in values})
        .where(col("_serial").isNotNull())
        .drop("_slice", "_serial")
    )


def compute_exact_median(
    rows: DataFrame, by: Sequence[str], value: str, tie_break: str, name: str
) -> DataFrame:
    """Return the exact median of a non-null ``value`` per group, averaging the middle two for an even count.

    Rows are counted per value bucket, and only the buckets containing the median are shuffled and sorted.
    The bucket bounds affect how many rows are sorted, but never the result. ``rows`` is scanned several times.
    """
    rows = rows.select(*by, value, tie_break)
    sample_df = rows.where(xxhash64(*by, tie_break) % _ROWS_PER_PIVOT == 0)
    quantiles = [step / _MEDIAN_RANGES for step in range(1, _MEDIAN_RANGES)]
    bounds = sample_df.groupBy(*by).agg(
        percentile_approx(value, quantiles, 100).alias("_bounds")
    )
    bucket_index = sum(
        when(col("_bounds")[index] < col(value), 1).otherwise(0)
        for index in range(len(quantiles))
    )
    bucketed_df = (
        join_lookup(rows, bounds, by, "left")
        .withColumn("_range", bucket_index)
        .drop("_bounds")
    )
    keys = [*by, "_range"]

    group_window = Window.partitionBy(*by)
    count = col("_count")
    totals = {
        "_before": F.sum(count).over(group_window.orderBy("_range")) - count,
        "_size": F.sum(count).over(group_window),
    }
    bucket_counts = (
        bucketed_df.groupBy(*keys).agg(F.count("*").alias("_count")).withColumns(totals)
    )
    median_buckets = bucket_counts.where(
        col("_size").between(2 * col("_before"), 2 * (col("_before") + count))
    )
    ranked_df = number_rows(
        join_lookup(bucketed_df, median_buckets.drop("_count"), keys),
        keys,
        [value, tie_break],
        "_place",
    )
    is_median_row = (2 * (col("_before") + col("_place")) - col("_size")).between(0, 2)
    return ranked_df.where(is_median_row).groupBy(*by).agg(avg(value).alias(name))
