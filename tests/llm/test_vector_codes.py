"""Compare cover-tree k-means (Lloyd's algorithm) with brute-force nearest-centroid search. All vectors are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pricesieve.llm import queries
from pricesieve.llm.cover_tree import build_tree
from pricesieve.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import read_table_rows, write_corpus
from tests.made_up import INF, NAN, make_df

SCHEMA = "vec_id long, embedding array<long>"


def compute_squared_distances(points, codebook):
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def build_expected_report(rows):
    valid_rows = sorted(
        row
        for row in rows
        if row[1] and None not in row[1] and np.isfinite(row[1]).all()
    )
    ids, vectors, labels = zip(*valid_rows)
    codebooks, codes, errors = [], [], 0
    for points in np.split(
        np.floor(4096 * np.array(vectors)).astype(np.int64), 8, axis=1
    ):
        codebook = points[:16].copy()
        for _ in range(6):
            assignments = compute_squared_distances(points, codebook).argmin(axis=1)
            for cluster_id in set(assignments):
                codebook[cluster_id] = (
                    points[assignments == cluster_id].sum(axis=0)
                    // (assignments == cluster_id).sum()
                )
        codebooks += codebook.ravel().tolist()
        codes.append(
            compute_squared_distances(points, codebook).argmin(axis=1).tolist()
        )
        errors += compute_squared_distances(points, codebook).min(axis=1)
    error_by_label = Counter()
    digest = sha256(",".join(map(str, codebooks)))
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    encoded_rows = zip(ids, zip(*codes), errors, labels)
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in encoded_rows
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 600),
    st.sampled_from([1, 2, 8, 96]),
    st.sampled_from([1, 4, 1000, 10**8]),
    st.integers(0),
)
def test_tree_search_matches_brute_force_including_ties(n_points, n_dims, bound, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-bound, bound, (n_points, n_dims))
    codebook = rng.integers(-bound, bound, (7, n_dims))
    tree, order = build_tree(points)
    expected = compute_squared_distances(points, codebook).argmin(axis=1)
    assert (tree.nearest(codebook)[0] == expected[order]).all()
    expected_totals = [
        [(expected == cluster_id).sum(), *points[expected == cluster_id].sum(axis=0)]
        for cluster_id in range(7)
    ]
    assert tree.totals(codebook).tolist() == expected_totals


def test_tree_satisfies_nesting_separation_and_subtree_sum_invariants():
    tree, _ = build_tree(np.random.default_rng(0).integers(-999, 999, (3000, 3)))
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        subtree_points = tree.points[start : start + size]
        assert tree.radii[node] == pytest.approx(
            np.linalg.norm(subtree_points - subtree_points[0], axis=1).max()
        )
        assert (tree.sums[node] == subtree_points.sum(axis=0)).all()
        if tree.n_children[node]:
            children = tree.first_child[node] + np.arange(tree.n_children[node])
            assert (tree.starts[children[0]], tree.sizes[children].sum()) == (
                start,
                size,
            )
            assert tree.radii[children].max() < tree.radii[node] / 1.29
            sibling_distances = np.sqrt(
                compute_squared_distances(*[tree.points[tree.starts[children]]] * 2)
            )
            assert (
                sibling_distances[sibling_distances > 0].min() > tree.radii[node] / 1.31
            )


def test_tree_search_prunes_clustered_and_duplicate_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-4000, 4000, (16, 8))
    clustered_points = centroids[rng.integers(16, size=6000)] + rng.integers(
        -50, 50, (6000, 8)
    )
    boundary_duplicates = np.repeat([(centroids[0] + centroids[1]) // 2], 3000, axis=0)
    _, n_distances = build_tree(np.vstack([clustered_points, boundary_duplicates]))[
        0
    ].nearest(centroids)
    assert n_distances < 9000 * 16 / 100


def test_report_matches_brute_force_kmeans(spark, sample_dir):
    report_df = queries.vector_codes(spark, sample_dir)
    assert report_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert collect_sorted_rows(report_df) == build_expected_report(
        read_table_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )


@pytest.mark.parametrize("size", [3, 90], ids=["fewer than entries", "many ties"])
def test_report_drops_invalid_vectors_and_groups_null_labels(spark, tmp_path, size):
    vectors = (np.random.default_rng(2).integers(-3, 3, (size, 16)) / 8192).tolist()
    vectors = [None, [], [None] * 16, [NAN] * 16, [INF] * 16, *vectors, vectors[0]]
    rows = [
        (vec_id, vector, [None, 1, 1, 2][vec_id % 4])
        for vec_id, vector in enumerate(vectors)
    ]
    assert collect_sorted_rows(
        queries.vector_codes(spark, write_corpus(tmp_path, embeddings=rows[::-1]))
    ) == build_expected_report(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)]], ids=["no rows", "no usable rows"]
)
def test_report_is_empty_without_valid_training_vectors(spark, tmp_path, rows):
    assert queries.vector_codes(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).isEmpty()


def test_codebooks_are_independent_of_partitioning_and_duplicate_id_order(spark):
    vectors = np.random.default_rng(3).integers(-500, 500, (400, 4)).tolist()
    rows = [(vec_id % 3 or None, vector) for vec_id, vector in enumerate(vectors)]
    single_partition_df = make_df(spark, rows, SCHEMA).coalesce(1)
    repartitioned_df = make_df(spark, rows[::-1], SCHEMA).repartition(7)
    assert np.array_equal(
        train_codebooks(single_partition_df, parts=2, rounds=2),
        train_codebooks(repartitioned_df, parts=2, rounds=2),
    )


def test_round_trip_matches_reported_error_and_preserves_extra_columns(spark):
    valid_vectors = [[0, 0], [0, 0], [3, -3], [100, 100], [103, 100]]
    invalid_vectors = [None, [], [1], [1, None], [2**30, 0], [1] * 9000]
    extra_columns = ("vector", "place", "part", "tree", "input0", "a.b")
    df = make_df(spark, list(enumerate(valid_vectors[::-1] + invalid_vectors)), SCHEMA)
    df = df.withColumns(
        {name: lit("mine") for name in (*extra_columns, "code", "error", "decoded")}
    )
    codebooks = train_codebooks(df, parts=2, entries=2)
    assert codebooks.tolist() == [[[101], [1]], [[-1], [100]]]
    actual = decode_vectors(encode_vectors(df, codebooks), codebooks).collect()
    assert all(
        row.error == ((np.array(row.embedding) - row.decoded) ** 2).sum()
        for row in actual[:5]
    )
    assert [(row.code, row.error, row.decoded) for row in actual[5:]] == [
        (None, None, None)
    ] * len(invalid_vectors)
    assert all(row[name] == "mine" for row in actual for name in extra_columns)
    invalid_codes_df = make_df(spark, [(b"\x00",), (b"\x00\x02",)], "code binary")
    assert collect_sorted_rows(
        decode_vectors(invalid_codes_df, codebooks), "decoded"
    ) == [(None,), (None,)]


def test_rejects_float_embeddings_instead_of_truncating(spark):
    with pytest.raises(TypeError, match="fixed_point"):
        train_codebooks(
            make_df(spark, [(1, [0.5] * 8)], "vec_id long, embedding array<double>")
        )
