"""Compute the Pareto frontier of instruments by low volatility and high growth, and its subsequent layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
)

from pricesieve.functions.prices import round_for_comparison, finite_or_null
from pricesieve.operators.growth import MARKET_KEYS
from pricesieve.operators.joins import ROWS_PER_TASK, join_lookup
from pricesieve.operators.ordering import accumulate_before
from pricesieve.scratch import checkpoint

_POINT_COLUMNS = (*MARKET_KEYS, "risk", "growth")

# Adds ``best``, the running maximum of a value over the preceding points in ``_pareto_sort_order``.
RunningMaxFn = Callable[[DataFrame, Column], DataFrame]


def filter_finite_stats(stats: DataFrame) -> DataFrame:
    """Keep the instruments whose volatility and growth are both finite."""
    return stats.where(
        finite_or_null("std_incr_rate").isNotNull()
        & finite_or_null("total_incr").isNotNull()
    )


def compute_pareto_layers(
    stats: DataFrame, max_layers: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the instruments in the first ``max_layers`` Pareto layers of their market, with a 1-based ``layer``.

    A point's layer in its market is at least its layer in any subset, so each partition is first pruned
    locally. Usually very few candidates remain; if many do, their layers are assigned using range partitions.
    """
    instruments = filter_finite_stats(stats).select(
        "figi", *MARKET_KEYS, "std_incr_rate", "total_incr"
    )
    instruments = checkpoint(
        instruments.withColumns(
            {
                "risk": round_for_comparison("std_incr_rate"),
                "growth": round_for_comparison("total_incr"),
            }
        )
    )
    points = (
        instruments.select(*_POINT_COLUMNS)
        .distinct()
        .withColumn("part", spark_partition_id())
    )
    candidates = checkpoint(
        _assign_layers(
            points, max_layers, _windowed_running_max(*MARKET_KEYS, "part")
        ).select(*_POINT_COLUMNS)
    )
    running_max_fn = (
        _windowed_running_max(*MARKET_KEYS)
        if candidates.count() <= rows_per_task
        else _distributed_running_max
    )
    return join_lookup(
        instruments,
        _assign_layers(candidates, max_layers, running_max_fn),
        _POINT_COLUMNS,
    ).drop("risk", "growth")


def _pareto_sort_order() -> list[Column]:
    return [asc("risk"), desc("growth")]


def _windowed_running_max(*partition_keys: str) -> RunningMaxFn:
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*_pareto_sort_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return lambda points, value: points.withColumn(
        "best", F.max(value).over(preceding_window)
    )


def _distributed_running_max(points: DataFrame, value: Column) -> DataFrame:
    return accumulate_before(
        points, MARKET_KEYS, _pareto_sort_order(), F.max, {"best": value}
    )


def _assign_layers(
    points: DataFrame, max_layers: int, running_max_fn: RunningMaxFn
) -> DataFrame:
    """Assign Pareto layers to distinct points, dropping those beyond ``max_layers``.

    In ``_pareto_sort_order``, a point is non-dominated if its growth exceeds that of every preceding unassigned point.
    """
    points = points.withColumn("layer", lit(None).cast("bigint"))
    is_non_dominated = col("best").isNull() | (col("growth") > col("best"))
    for layer in range(1, max_layers + 1):
        points = running_max_fn(points, when(col("layer").isNull(), col("growth")))
        points = points.withColumn(
            "layer", coalesce("layer", when(is_non_dominated, layer))
        ).drop("best")
    return points.where(col("layer").isNotNull())
