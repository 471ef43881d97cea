"""Tests for secret detection. All keys and passwords are synthetic."""

import argparse
import asyncio
import math
import random
import string
import unittest
from collections import Counter

import pandas as pd
import pyspark.sql
import pytest

from pricesieve.llm.markov import KEY_ALPHABET, train_randomness_model
from pricesieve.llm.secret_scan import (
    generate_code_samples,
    find_secrets,
    generate_labelled_samples,
)
from tests.llm.brute_force import find_known_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    spans_to_tuples,
)

SAMPLE_SCHEMA = "text string, is_random boolean"


def generate_random_keys(seed, count, alphabet=KEY_ALPHABET):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(20, 40))) for _ in range(count)]


def compute_flagged_fraction(model, texts):
    return sum(model.score(text) > 1 for text in texts) / len(texts)


@pytest.fixture(scope="module")
def model(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 80) for seed in range(500))]
    return train_randomness_model(
        generate_labelled_samples(documents(spark, enumerate(texts))),
        generate_code_samples(spark),
    )


def test_known_secret_formats_match_reference_regexes(spark, model):
    fragments = [
        "Api_Key",
        "PASSWD",
        "toKen",
        "ſecret",
        " = ",
        *":\"' é",
        "AKIA",
        "MADEUP00",
        "0123abcd",
        "x.y=",
        "-",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    texts.append(f"{generate_text(1, 80_000)} {'f' * 200_000}")
    spans_by_id = collect_by_id(
        find_secrets(documents(spark, enumerate(texts)), model), "spans"
    )
    known_format_spans = {
        doc_id: [span for span in spans_to_tuples(spans) if span[0] != "random"]
        for doc_id, spans in spans_by_id.items()
    }
    assert known_format_spans == {
        doc_id: find_known_secrets(text) for doc_id, text in enumerate(texts)
    }
    assert {kind for spans in known_format_spans.values() for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_detects_key_with_unknown_format(spark, model):
    text = "Send Zq8XvT2mW9rLk4JhY7cB with the_balanoke_of_sitomu, and password: 'madeup-madeup'."
    actual = collect_by_id(
        find_secrets(documents(spark, [(1, text)]), model), "spans", "redacted_text"
    )
    assert [span["kind"] for span in actual[1][0]] == ["random", "assign"]
    assert actual[1][1] == "Send [SECRET] with the_balanoke_of_sitomu, and [SECRET]'."


def test_model_trained_on_corpus_classifies_held_out_strings(model):
    for alphabet in (
        KEY_ALPHABET,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ):
        assert (
            compute_flagged_fraction(model, generate_random_keys(2, 500, alphabet))
            > 0.98
        )
    phrases = [
        generate_text(seed, 5).replace(".", "").title() for seed in range(900, 1100)
    ]
    identifiers = [
        phrase.replace(" ", separator) for phrase in phrases for separator in ("", "_")
    ]
    assert compute_flagged_fraction(model, identifiers) < 0.02


def test_false_positive_rate_is_low_on_unseen_library_identifiers(model):
    namespaces = [
        asyncio,
        unittest,
        unittest.TestCase,
        pytest,
        pd,
        pd.DataFrame,
        pd.errors,
    ]
    namespaces += [
        pyspark.sql,
        pyspark.sql.DataFrame,
        pyspark.sql.functions,
        pyspark.sql.types,
        pyspark.SparkContext,
    ]
    names = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    }
    assert len(names) > 300 and compute_flagged_fraction(model, names) < 0.01


def test_score_matches_reference_implementation(spark):
    def compute_mean_log_likelihood(text, samples):
        def extract_trigrams(value):
            return [f"^^{value}"[i : i + 3] for i in range(len(value))]

        ngram_counts = Counter(
            trigram[offset:]
            for sample in samples
            for trigram in extract_trigrams(sample)
            for offset in range(3)
        )
        log_likelihood = 0
        for trigram in extract_trigrams(text):
            probability = 1 / (len(KEY_ALPHABET) + 2)
            for ngram in (trigram[2:], trigram[1:], trigram):
                context_count = sum(
                    count
                    for other, count in ngram_counts.items()
                    if other[:-1] == ngram[:-1]
                )
                probability = (ngram_counts[ngram] + 32 * probability) / (
                    context_count + 32
                )
            log_likelihood += math.log2(probability)
        return log_likelihood / len(text)

    keys = generate_random_keys(5, 40)
    non_random_corpora = [dir(asyncio), generate_text(1, 200).replace(".", "").split()]
    training_sets = [
        [(text, texts is keys) for text in texts]
        for texts in (*non_random_corpora, keys)
    ]
    trained_model = train_randomness_model(
        *(spark.createDataFrame(rows, SAMPLE_SCHEMA) for rows in training_sets)
    )
    for text in (
        "get_running_loop_policy",
        "balanokesitomu",
        *generate_random_keys(6, 3),
    ):
        expected = compute_mean_log_likelihood(text, keys) - max(
            compute_mean_log_likelihood(text, corpus) for corpus in non_random_corpora
        )
        assert trained_model.score(text) == pytest.approx(expected, abs=1e-5)


def test_model_trained_on_hand_labelled_samples_classifies_held_out_strings(spark):
    namespaces = [asyncio, pytest]
    namespaces += [
        argparse.HelpFormatter,
        argparse.ArgumentParser,
        asyncio.BaseEventLoop,
        unittest.TestCase,
    ]
    names = sorted({name for namespace in namespaces for name in dir(namespace)})
    rows = [(name, False) for name in names[::2]] + [
        (key, True) for key in generate_random_keys(3, 500)
    ]
    rows += [(None, True), ("x", None)]
    trained_model = train_randomness_model(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    assert (
        compute_flagged_fraction(
            trained_model, [name for name in names[1::2] if len(name) >= 16]
        )
        < 0.05
    )
    assert compute_flagged_fraction(trained_model, generate_random_keys(4, 500)) > 0.95


@pytest.mark.parametrize("rows", [[], [("only_one_label", False)]])
def test_model_trained_without_both_classes_scores_zero(spark, rows):
    assert (
        train_randomness_model(spark.createDataFrame(rows, SAMPLE_SCHEMA)).score(
            "Zq8XvT2mW9rLk4JhY7cB"
        )
        == 0
    )
