import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.llm import passages
from pricesieve.llm.anchors import BYTES, find_anchor_runs
from pricesieve.llm.substring_dedup import ReferenceBlocks, remove_repeated_words
from pricesieve.llm.suffix_dedup import remove_repeated_bytes
from pricesieve.llm.suffix_sort import rank_suffixes
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    spans_to_tuples,
)

two_letter_texts = st.text("ab", max_size=120)


def collect_byte_dedup_result(df):
    rows_by_id = collect_by_id(df, "n_bytes", "removed", "kept_bytes")
    return {
        doc_id: (n_bytes, spans_to_tuples(spans), kept_bytes)
        for doc_id, (n_bytes, spans, kept_bytes) in rows_by_id.items()
    }


def collect_word_dedup_result(df):
    rows_by_id = collect_by_id(df, "n_words", "removed", "kept_text")
    return {
        doc_id: (n_words, spans_to_tuples(spans), " ".join(split_words(kept_text)))
        for doc_id, (n_words, spans, kept_text) in rows_by_id.items()
    }


def make_corpus_with_duplicates():
    """Build a corpus with random IDs: exact and near duplicates, shared passages, and periodic, long and edge-case texts."""
    base_text = generate_text(1, 300)
    shared_passage = generate_text(2, 70)
    rng = random.Random(3)
    texts = [
        base_text,
        base_text,
        *(replace_random_words(base_text, seed, 3) for seed in range(8)),
        *EDGE_CASE_TEXTS,
        "ab " * 400,
        "x" * 900,
        "ab " * 70,
    ]
    texts += [
        f"{generate_text(seed, 30)} {shared_passage} {generate_text(-seed, 30)} {shared_passage}"
        for seed in range(10, 40)
    ]
    texts += [" ".join(rng.choices(["é", "e"], k=300)) for _ in range(6)]
    texts += [f"{generate_text(4, 40_000)} {base_text} {generate_text(4, 200)}"]
    return list(zip(rng.sample(range(-20, 10**12), len(texts)), texts))


@settings(deadline=None)
@given(two_letter_texts, st.integers(1, 30), st.integers(0, 20))
def test_suffix_rank_equals_number_of_smaller_suffixes(text, depth, shallow_depth):
    data = (text * 2 + "é\0" * depth).encode()
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    assert rank_suffixes(data, starts, starts % 2, depth, shallow_depth).tolist() == [
        sorted(keys).index(key) for key in keys
    ]


@settings(deadline=None)
@given(st.lists(two_letter_texts, max_size=4), two_letter_texts, st.integers(1, 9))
def test_matched_windows_equal_brute_force(blocks, text, window):
    reference = ReferenceBlocks()
    for block in blocks:
        reference.add(block)
    matched_starts = [
        start
        for span in reference.matched_windows(text, window)
        for start in range(*span)
    ]
    assert matched_starts == [
        s
        for s in range(len(text) - window + 1)
        if any(text[s : s + window] in block for block in blocks)
    ]


def test_finds_match_spanning_two_short_factors():
    reference = ReferenceBlocks()
    reference.add("abc")
    reference.add("bcde")
    assert list(reference.factors("abcde")) == [(0, 3), (3, 5)]
    assert reference.matched_windows("abcde", 4) == [(1, 2)]


def test_anchor_runs_are_contiguous_and_independent_of_batch():
    text = generate_text(5, 20_000).encode()
    single_runs = find_anchor_runs([text], BYTES, 100, 32)
    batched_runs = find_anchor_runs([b"", b"x" * 777, text, b"short"], BYTES, 100, 32)
    assert np.array_equal(
        single_runs[1:], batched_runs.where(batched_runs.text == 2)[1:]
    )
    assert np.array_equal(
        np.append(single_runs.start, len(text) - 99),
        np.append(0, np.cumsum(single_runs.windows)),
    )


@pytest.mark.parametrize(("length", "bucket_passages"), [(100, 256), (100, 2), (25, 3)])
def test_removed_bytes_equal_brute_force(spark, length, bucket_passages):
    rows = make_corpus_with_duplicates()
    result_df = remove_repeated_bytes(
        documents(spark, rows), length=length, bucket_passages=bucket_passages
    )
    assert collect_byte_dedup_result(result_df) == brute_force.dedup_bytes(rows, length)


@pytest.mark.parametrize(("window", "bucket_passages"), [(50, 256), (50, 2), (9, 3)])
def test_removed_words_equal_brute_force(spark, window, bucket_passages):
    rows = make_corpus_with_duplicates()
    result_df = remove_repeated_words(
        documents(spark, rows), window=window, bucket_passages=bucket_passages
    )
    assert collect_word_dedup_result(result_df) == brute_force.dedup_words(rows, window)


def test_boilerplate_in_every_document_does_not_skew_buckets(spark, monkeypatch):
    max_bucket_sizes = []
    original_derive = passages.derive_from_groups

    def derive_spy(buckets_df, *args):
        max_bucket_sizes.append(
            buckets_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return original_derive(buckets_df, *args)

    monkeypatch.setattr(passages, "derive_from_groups", derive_spy)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text(0, 18)} {generate_text(n + 999, 20)}",
        )
        for n in range(1, 400)
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), bucket_passages=10)
    assert collect_byte_dedup_result(result_df) == brute_force.dedup_bytes(rows, 100)
    assert max_bucket_sizes[0] <= 10


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_duplicate_rows_count_as_one_document_and_null_ids_pass_through(spark, remove):
    text = generate_text(6, 60)
    result_df = remove(
        documents(spark, [(None, text), (1, text), (1, text), (2, text), (2, "other")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == [
        (None, text),
        (1, text),
        (1, text),
        (2, ""),
        (2, "other"),
    ]


def test_word_dedup_preserves_whitespace(spark):
    docs_df = documents(spark, [(1, " a b\nc\n"), (2, "x\n\na  b c y\tz")])
    assert collect_by_id(remove_repeated_words(docs_df, window=3), "kept_text") == {
        1: " a b\nc\n",
        2: "x\n\ny\tz",
    }


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    result_df = remove_repeated_bytes(
        documents(spark, [(1, "abé"), (2, "abè!")]), length=3
    )
    assert collect_by_id(result_df, "kept_bytes", "kept_text")[2] == (
        b"\xa8!",
        "\N{REPLACEMENT CHARACTER}!",
    )
