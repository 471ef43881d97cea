import random

import numpy as np
import pytest

from pricesieve.llm import near_dedup
from pricesieve.llm.arrays import mix64
from pricesieve.llm.minhash import band_buckets, bands_needed, compute_signatures
from pricesieve.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def groups(spark, rows, config):
    return collect_by_id(
        group_near_duplicates(documents(spark, rows), config),
        "n_shingles",
        "component_id",
        "kept",
    )


def make_overlapping_set_pairs(n_pairs, n_shared, n_unique):
    shingles = mix64(np.arange(n_pairs * (n_shared + 2 * n_unique))).reshape(
        n_pairs, -1
    )
    return list(shingles[:, n_unique:]), list(shingles[:, :-n_unique])


@pytest.mark.parametrize(("common", "own"), [(2, 1), (30, 5), (900, 300)])
def test_signature_agreement_approximates_jaccard_similarity(common, own):
    left, right = make_overlapping_set_pairs(300, common, own)
    agreement = (compute_signatures(left, 180) == compute_signatures(right, 180)).mean()
    assert agreement == pytest.approx(common / (common + 2 * own), abs=0.02)


def test_signature_contains_only_input_shingles_and_is_independent_of_batch():
    shingle_sets = [mix64(np.arange(size) + 1000 * size) for size in (1, 7, 500)]
    for shingles, signature in zip(shingle_sets, compute_signatures(shingle_sets, 180)):
        assert np.isin(signature, shingles).all()
        assert np.array_equal(signature, compute_signatures([shingles], 180)[0])


@pytest.mark.parametrize(("common", "own"), [(34, 3), (340, 30)])
def test_pairs_at_similarity_threshold_share_an_lsh_bucket(common, own):
    left, right = (
        band_buckets(sets, bands_needed(0.85, 1e-6))
        for sets in make_overlapping_set_pairs(3000, common, own)
    )
    assert (np.array(left) == np.array(right)).any(axis=1).all()


@pytest.mark.parametrize(
    ("words", "percent", "tile"), [(3, 85, 1 << 18), (5, 80, 3000)]
)
def test_groups_equal_brute_force(spark, words, percent, tile):
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    edit_chain = [generate_text(3, 100)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    texts = [
        *(replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(120)),
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO  Words",
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, 5 + seed % 30)}" for seed in range(10, 90)
    ]
    texts += [
        generate_text(4, 50_000),
        replace_random_words(generate_text(4, 50_000), 0, 300),
    ]
    rows = list(zip(random.Random(0).sample(range(10**12), len(texts)), texts))
    assert groups(
        spark, rows, SimilarityConfig(words, percent / 100, tile_shingles=tile)
    ) == find_near_duplicate_groups(rows, words, percent)


def test_similarity_threshold_is_inclusive(spark):
    words, other_words = ([f"{prefix}{n}" for n in range(20)] for prefix in "wv")
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:17])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:16])),
    ]
    expected = {1: (20, 1, True), 2: (17, 1, False), 3: (20, 3, True), 4: (16, 4, True)}
    assert groups(spark, rows, SimilarityConfig(1, 0.85)) == expected


def test_groups_similar_documents_when_bucket_hub_is_dissimilar(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup, "band_buckets", lambda sets, bands: [[0]] * len(sets)
    )
    rows = [
        (0, generate_text(0, 90)),
        *(
            (n, replace_random_words(generate_text(1 + n % 3, 90), n, 1))
            for n in range(1, 10)
        ),
    ]
    actual = groups(spark, rows, SimilarityConfig(3, 0.85, tile_shingles=400))
    assert [actual[n][1] for n in range(10)] == [0, 1, 2, 3, 1, 2, 3, 1, 2, 3]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(7, 40)) for doc_id in (None, 1, 1, 2, 2)]
    )
    expected = [
        (None, None, True),
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
    ]
    assert (
        collect_sorted_rows(
            group_near_duplicates(docs_df), "doc_id", "component_id", "kept"
        )
        == expected
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == [
        (None,),
        (1,),
    ]


def test_large_group_near_threshold_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    original_confirmed = near_dedup._confirmed
    comparison_counts = []

    def confirmed_spy(candidates_df, *args):
        comparison_counts.append(candidates_df.count())
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    monkeypatch.delattr(near_dedup, "_links_in_tiles")
    base_text = generate_text(1, 200)
    rows = list(
        enumerate(
            [
                *(
                    replace_random_words(base_text, seed, 9 - seed % 7)
                    for seed in range(700)
                ),
                base_text,
            ]
        )
    )
    actual = groups(spark, rows, SimilarityConfig(3, 0.85))
    assert actual == find_near_duplicate_groups(rows, 3, 85)
    assert 200 < sum(kept for *_, kept in actual.values()) < 500
    assert sum(comparison_counts) < 20 * len(rows)
