import numpy as np
import pytest

from pricesieve.operators.styles import cluster_styles
from pricesieve.plans import peers, peers_sql
from tests.comparing import (
    as_pandas,
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import make_df

STATS_SCHEMA = "figi string, kind string, std_incr_rate double, total_incr double"


def assert_well_clustered(result):
    for _, kind_pdf in as_pandas(result).groupby("kind"):
        points = kind_pdf[["risk", "growth"]].to_numpy()
        assigned_centroids = kind_pdf[["center_risk", "center_growth"]].to_numpy()
        centroids = np.unique(assigned_centroids, axis=0)
        assert set(kind_pdf.cluster) == set(range(len(centroids)))
        assert len(centroids) == min(6, len(np.unique(points, axis=0)))
        assert assigned_centroids == pytest.approx(
            kind_pdf.groupby("cluster")[["risk", "growth"]]
            .transform("mean")
            .to_numpy(),
            abs=0.01,
        )
        squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
        assert (
            squared_distances
            <= ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1) + 1e-15
        ).all()
        assert (
            squared_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4
        )


def make_random_stats_df(spark):
    points = np.random.default_rng(0).random((1500, 2)).tolist()
    return make_df(
        spark,
        [(str(index), "etf", *point) for index, point in enumerate(points)],
        STATS_SCHEMA,
    )


def test_clusters_sample_instruments_by_risk_and_return(spark, sample_dir):
    clusters_df = peers.risk_return_clusters(spark, sample_dir)
    assert_results_equal(
        clusters_df.select("figi", "kind", "risk", "growth"),
        run_sql(sample_dir, peers_sql.PERCENTILE_RANKS),
    )
    assert_well_clustered(clusters_df)


def test_handles_few_distinct_points_and_many_ties(spark):
    points_by_kind = {
        "single": [(1.0, 1.0)] * 3,
        "three": [(1.0, 1.0), (2.0, 1.0), (2.0, 3.0)] * 2,
        "tied": [(0.0, 1.0)] * 3000
        + [(1.0 + index, 2.0 + index) for index in range(7)],
    }
    rows = [
        (f"{kind} {index}", kind, *point)
        for kind, points in points_by_kind.items()
        for index, point in enumerate(points)
    ]
    assert_well_clustered(cluster_styles(make_df(spark, rows, STATS_SCHEMA), 6))


def test_refines_centroids_from_coarse_grid(spark):
    assert_well_clustered(cluster_styles(make_random_stats_df(spark), 6, grid_lines=5))


def test_partitioning_does_not_change_the_clusters(spark, many_partitions):
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            cluster_styles(make_random_stats_df(spark).repartition(num_partitions), 6)
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
