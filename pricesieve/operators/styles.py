"""Cluster instruments into styles with k-means on their volatility and growth percentile ranks.

All instrument kinds are processed together. Spark aggregates each kind into a fixed-size grid of weighted
cells. Centroids are fitted on that grid, then validated and refined against the individual instruments.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from pricesieve.functions.kmeans import weighted_kmeans
from pricesieve.functions.prices import round_for_comparison
from pricesieve.operators.frontier import filter_finite_stats
from pricesieve.operators.joins import join_lookup
from pricesieve.operators.ordering import accumulate_before
from pricesieve.scratch import checkpoint

_FEATURE_COLUMNS = {"risk": "std_incr_rate", "growth": "total_incr"}
_CENTROID_SCHEMA = "kind string, cluster bigint, risk double, growth double"
_GRID_LINES = 96

# Convergence tolerance: the maximum distance between a centroid and its cluster mean on either axis.
_TOLERANCE = 0.005


def compute_percentile_ranks(
    stats: DataFrame, grid_lines: int = _GRID_LINES
) -> DataFrame:
    """Compute ``risk`` and ``growth``, the fractions of same-kind instruments with lower volatility and growth.

    Grid cells are binned by both this rank and the rank among distinct values, so different values stay
    separated even when nearly all instruments tie.
    """
    features = checkpoint(
        filter_finite_stats(stats)
        .select(
            "figi",
            "kind",
            *(
                round_for_comparison(statistic).alias(axis)
                for axis, statistic in _FEATURE_COLUMNS.items()
            ),
        )
        .unpivot(["figi", "kind"], list(_FEATURE_COLUMNS), "axis", "value")
    )
    group_keys = ["kind", "axis"]
    value_counts = features.groupBy(*group_keys, "value").count()
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("instruments"), count("*").alias("values")
    )
    cumsum_inputs = {"instruments_below": col("count"), "values_below": lit(1)}
    ranked = accumulate_before(
        value_counts, group_keys, ["value"], F.sum, cumsum_inputs
    ).fillna(0, list(cumsum_inputs))
    percentile = col("instruments_below") / col("instruments")
    cell = floor(percentile * grid_lines) + floor(
        col("values_below") / col("values") * grid_lines
    )
    rank_lookup = join_lookup(ranked, totals, group_keys).select(
        *group_keys, "value", percentile.alias("share"), cell.alias("cell")
    )
    ranked_features = join_lookup(
        features, checkpoint(rank_lookup), [*group_keys, "value"]
    )
    return ranked_features.groupBy("figi", "kind").agg(
        *(
            F.max(when(col("axis") == axis, col("share"))).alias(axis)
            for axis in _FEATURE_COLUMNS
        ),
        *(
            F.max(when(col("axis") == axis, col("cell"))).alias(f"{axis}_cell")
            for axis in _FEATURE_COLUMNS
        ),
    )


def cluster_styles(
    stats: DataFrame, n_clusters: int, grid_lines: int = _GRID_LINES
) -> DataFrame:
    """Return each instrument's percentile ranks, its zero-based ``cluster`` and that cluster's centroid."""

    def fit_grid_centroids(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["risk_cell", "growth_cell"])
        coordinates = weighted_kmeans(
            cells[["risk", "growth"]].to_numpy(),
            cells["weight"].to_numpy(float),
            n_clusters,
        )
        grid_centroids = pd.DataFrame(
            coordinates, columns=list(_FEATURE_COLUMNS)
        ).reset_index(names="cluster")
        return grid_centroids.assign(kind=cells["kind"].iloc[0])

    points = checkpoint(compute_percentile_ranks(stats, grid_lines))
    # Decimal sums do not depend on row order, which keeps the centroids deterministic.
    means = [
        avg(col(axis).cast("decimal(14, 13)")).cast("double").alias(axis)
        for axis in _FEATURE_COLUMNS
    ]
    grid = points.groupBy("kind", "risk_cell", "growth_cell").agg(
        *means, count("*").alias("weight")
    )
    centroids = checkpoint(
        grid.groupBy("kind").applyInPandas(fit_grid_centroids, _CENTROID_SCHEMA)
    )
    # Lloyd's algorithm always converges. Starting from the grid centroids, one iteration is nearly always enough.
    while True:
        assigned = _assign_clusters(points, centroids)
        centroids = checkpoint(
            assigned.groupBy("kind", "cluster", "center_risk", "center_growth").agg(
                *means
            )
        )
        centroid_shift = greatest(
            *(F.abs(col(axis) - col(f"center_{axis}")) for axis in _FEATURE_COLUMNS)
        )
        if centroids.where(centroid_shift > _TOLERANCE).isEmpty():
            return assigned


def _assign_clusters(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each point to the nearest centroid for its instrument kind."""
    centroid_struct = struct(
        "cluster", *(col(axis).alias(f"center_{axis}") for axis in _FEATURE_COLUMNS)
    )
    centroids_by_kind = centroids.groupBy("kind").agg(
        collect_list(centroid_struct).alias("centres")
    )
    distances = transform(
        "centres",
        lambda centroid: struct(
            sum(
                (col(axis) - centroid[f"center_{axis}"]) ** 2
                for axis in _FEATURE_COLUMNS
            ),
            centroid.alias("centre"),
        ),
    )
    nearest = join_lookup(points, centroids_by_kind, ["kind"]).withColumn(
        "nearest", array_min(distances)["centre"]
    )
    return nearest.select("figi", "kind", *_FEATURE_COLUMNS, "nearest.*")
