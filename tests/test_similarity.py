import random

import numpy as np
import pytest

from pricesieve.functions.vectors import covering_cells, hashed_cells
from pricesieve.operators import tiling
from pricesieve.operators.components import connected_components
from pricesieve.operators.similarity import correlated_pairs, families
from pricesieve.plans import peers, peers_sql
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql
from tests.made_up import make_df

PROFILE_LENGTH = 61


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_correlated_vectors(rng, vectors, correlation):
    """Return, for each unit vector, a random unit vector with exactly the given correlation to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return correlation * vectors + np.sqrt(1 - correlation**2) * orthogonal


@pytest.fixture(scope="module")
def vectors():
    """Isolated vectors, pairs on both sides of the thresholds, a long chain, and two dense clusters with border points."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.standard_normal((160, PROFILE_LENGTH)))
    neighbours = [
        make_correlated_vectors(rng, base_vectors[start::8], correlation)
        for start, correlation in enumerate([0.9499, 0.9501, 0.9899, 0.9901])
    ]
    chain = [base_vectors[4]]
    for _ in range(40):
        chain.append(make_correlated_vectors(rng, chain[-1], 0.9905))
    duplicates = np.tile(base_vectors[5], (100, 1))
    near_duplicates = make_correlated_vectors(
        rng, np.tile(base_vectors[6], (100, 1)), 0.997
    )
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                *neighbours,
                chain,
                duplicates,
                near_duplicates,
                make_correlated_vectors(rng, near_duplicates[:12], 0.9901),
            ]
        )
    )


def make_profiles_df(spark, vectors):
    rows = [
        (f"{index:04d}", "usd", float(index % 7), vector.tolist())
        for index, vector in enumerate(vectors)
    ]
    rows.append(("twin abroad", "rub", 1.0, vectors[0].tolist()))
    return make_df(
        spark,
        rows,
        "figi string, currency string, total_incr double, profile array<double>",
    )


@pytest.mark.parametrize("halvings", [0, 1, 5, 12])
def test_vectors_at_threshold_always_share_a_covering_cell(halvings):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.standard_normal((2000, PROFILE_LENGTH)))
    cells = [
        covering_cells(batch, halvings, 0.99)
        for batch in (base_vectors, make_correlated_vectors(rng, base_vectors, 0.99))
    ]
    assert all(set(left) & set(right) for left, right in zip(*cells))


def test_hashed_cells_collide_for_similar_vectors_and_rarely_for_unrelated_ones():
    rng = np.random.default_rng(2)
    base_vectors = l2_normalise(rng.standard_normal((5000, PROFILE_LENGTH)))
    base_cells, similar_cells, unrelated_cells = (
        hashed_cells(batch, 14, 0.95, 0.001)
        for batch in (
            base_vectors,
            make_correlated_vectors(rng, base_vectors, 0.95),
            base_vectors[::-1],
        )
    )
    assert (base_cells == similar_cells).any(axis=1).mean() > 0.995
    assert (base_cells == unrelated_cells).any(axis=1).mean() < 0.01


def test_correlated_pairs_have_high_recall_and_no_false_positives_or_duplicates(
    spark, vectors, many_partitions
):
    correlations = vectors @ vectors.T
    exact_pairs = {
        (f"{a:04d}", f"{b:04d}"): correlations[a, b]
        for a, b in zip(*np.nonzero(np.triu(correlations >= 0.95, 1)))
    }
    pairs_df = correlated_pairs(
        make_profiles_df(spark, vectors), 0.95, cell_rows=32, block_rows=40
    )
    pairs = collect_sorted_rows(pairs_df, "figi_a", "figi_b", "correlation")
    assert_rows_equal(
        pairs, [(*pair, exact_pairs[pair]) for pair in {row[:2] for row in pairs}]
    )
    assert len(pairs) >= len(exact_pairs) - 2


@pytest.mark.parametrize(
    "block_rows", [1000, 8], ids=["one block per cell", "crowded cells"]
)
def test_families_match_transitive_closure_of_correlated_pairs(
    spark, vectors, many_partitions, block_rows
):
    reachable = vectors @ vectors.T >= 0.99
    for _ in range(7):
        reachable = reachable.astype(np.float32) @ reachable.astype(np.float32) > 0
    expected = [("twin abroad", "rub", "twin abroad", 1, True)]
    for index, members in enumerate(map(np.flatnonzero, reachable)):
        best_member = min(members, key=lambda member: (-(member % 7), member))
        expected.append(
            (
                f"{index:04d}",
                "usd",
                f"{members[0]:04d}",
                len(members),
                index == best_member,
            )
        )
    assert collect_sorted_rows(
        families(
            make_profiles_df(spark, vectors), 0.99, cell_rows=64, block_rows=block_rows
        )
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("find", "n_rows"), [(correlated_pairs, 60 * 59 // 2), (families, 61)]
)
def test_identical_profiles_are_deduplicated_before_cell_assignment(
    spark, vectors, many_partitions, monkeypatch, find, n_rows
):
    input_counts = []
    original_in_cells = tiling.in_cells

    def in_cells_spy(profiles, *args, **kwargs):
        input_counts.append(profiles.count())
        return original_in_cells(profiles, *args, **kwargs)

    monkeypatch.setattr(tiling, "in_cells", in_cells_spy)
    result_df = find(make_profiles_df(spark, np.tile(vectors[0], (60, 1))), 0.99)
    assert input_counts == [2]
    assert result_df.count() == n_rows


def test_connected_components_maps_long_path_to_its_lowest_node(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(101, 100)]
    components_df = connected_components(make_df(spark, edges, "high int, low int"))
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 60)
    ] + [(101, 100)]


def test_lookalike_funds_have_high_recall_and_no_false_positives_on_sample_data(
    spark, sample_dir
):
    exact_rows = collect_sorted_rows(run_sql(sample_dir, peers_sql.ALL_LOOKALIKE_FUNDS))
    actual_rows = collect_sorted_rows(peers.lookalike_funds(spark, sample_dir))
    assert_rows_equal(
        actual_rows,
        [row for row in exact_rows if row[:3] in {pair[:3] for pair in actual_rows}],
    )
    assert len(actual_rows) >= 0.95 * len(exact_rows) > 0
