"""Compare reports with brute-force references on the sample tables, and with their SQL on edge cases."""

import pytest

from pricesieve.llm import queries, queries_sql
from pricesieve.llm.vocabularies import read_word_pieces, resolve_vocabulary_path
from tests.comparing import assert_results_equal, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    generate_text,
    read_table_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read_table_rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture
def report(spark, sample_dir):
    def run_report(query, columns):
        result = query(spark, sample_dir)
        assert result.columns[1 : len(columns.split()) + 1] == columns.split()
        return collect_by_id(result, *columns.split())

    return run_report


def summarise_spans(spans, kinds):
    serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return *(sum(span[0] == kind for span in spans) for kind in kinds), sha256(
        serialised
    )


@pytest.mark.parametrize(
    "name", ["suffix_dedup", "substring_dedup", "decontamination", "near_dedup"]
)
def test_report_matches_sql(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ha " * 90,
        *(replace_random_words(generate_text(1, 200), seed, seed) for seed in range(9)),
    ]
    benchmark_items = [
        (10, generate_text(1, 30)),
        (9, generate_text(1, 12)),
        (3, "Two words"),
        (4, None),
    ]
    data_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=benchmark_items
    )
    assert_results_equal(
        getattr(queries, name)(spark, data_dir),
        run_sql(data_dir, getattr(queries_sql, name.upper())),
    )


def test_url_filter(report, sample_dir):
    actual = report(queries.url_filter, "host path rule verdict")
    assert len(actual) == len(
        pages := read_table_rows(sample_dir, "pages", "page_id", "url")
    )
    for page_id, url in pages:
        host, path, rule, verdict = actual[page_id]
        assert f"://{host}{path}".lower() in url.lower()
        matching_rules = [
            candidate
            for candidate in queries.URL_RULES
            if f".{candidate}" in f".{host}{path}"
        ]
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict == queries.URL_RULES.get(rule, verdict)


def test_url_filter_on_empty_tables(spark, tmp_path):
    assert queries.url_filter(spark, write_corpus(tmp_path)).isEmpty()


def test_reports_apply_models_learned_from_corpus(spark, tmp_path):
    # The URLs, email address and key are synthetic test data.
    paths = ["free-pills", "free-maps", "tea-pills", "art-maps"]
    pages = [
        (page_id, f"https://shop.example/{paths[page_id % 4]}/{page_id}")
        for page_id in range(204)
    ]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    texts = [
        f"{generate_text(seed, 30)} Quillon ada@mail.example" for seed in range(30)
    ] + [generate_text(seed, 80) for seed in range(30, 398)]
    texts += ["Ask Quillon about it.", "Use Zq8XvT2mW9rLk4JhY7cB."]
    data_dir = write_corpus(
        tmp_path, pages=pages, labels=labels, documents=list(enumerate(texts))
    )
    verdicts = collect_by_id(queries.url_filter(spark, data_dir), "verdict")
    assert [verdicts[page_id] for page_id in range(200, 204)] == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert (
        collect_by_id(queries.personal_data(spark, data_dir), "spans")[398]
        == "removed:4:11"
    )
    assert (
        collect_by_id(queries.secret_scan(spark, data_dir), "spans")[399]
        == "random:4:24"
    )


def test_personal_data(report, rows):
    expected = {
        doc_id: summarise_spans(
            brute_force.find_pii_spans(text), ("email", "ip", "card", "phone")
        )
        for doc_id, text in rows
    }
    assert (
        report(queries.personal_data, "n_email n_ip n_card n_phone base_sha256")
        == expected
    )


def test_suffix_dedup(report, rows):
    deduplicated = brute_force.dedup_bytes(rows, 100)
    expected = {
        doc_id: (n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, (n_bytes, spans, kept_bytes) in deduplicated.items()
    }
    assert (
        report(queries.suffix_dedup, "n_bytes n_removed n_spans kept_sha256")
        == expected
    )


def test_decontamination(report, rows, sample_dir):
    hits = brute_force.find_benchmark_hits(
        rows, read_table_rows(sample_dir, "benchmark", "item_id", "text"), 10
    )
    expected = {
        doc_id: (n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in hits.items()
    }
    assert (
        report(
            queries.decontamination, "n_words n_hit n_items items_sha256 contaminated"
        )
        == expected
    )


def test_quality_rules_match_brute_force_counts_and_held_out_labels(
    report, rows, sample_dir
):
    actual = report(
        queries.quality_rules,
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: brute_force.compute_quality_counts(text) for doc_id, text in rows
    }
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    predictions = [
        (quality, actual[doc_id][-1])
        for doc_id, quality in labels
        if not actual[doc_id][-2]
    ]
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            kept == label for quality, kept in predictions if quality == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_substring_dedup(report, rows):
    deduplicated = brute_force.dedup_words(rows, 50)
    expected = {
        doc_id: (n_words, n_words - len(split_words(kept_text)), sha256(kept_text))
        for doc_id, (n_words, _, kept_text) in deduplicated.items()
    }
    assert report(queries.substring_dedup, "n_words n_removed kept_sha256") == expected


def test_near_dedup(report, rows):
    assert report(
        queries.near_dedup, "n_shingles component_id kept"
    ) == brute_force.find_near_duplicate_groups(rows, 3, 85)


def test_byte_bpe(report, rows, expected_ids):
    encoded = ((doc_id, expected_ids(text), text or "") for doc_id, text in rows)
    expected = {
        doc_id: (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    }
    assert report(queries.byte_bpe, "n_tokens ids_sha256 decoded_sha256") == expected


def test_secret_scan(report, rows):
    actual = report(queries.secret_scan, "n_assign n_access n_hex base_sha256 spans")
    expected = {
        doc_id: summarise_spans(
            brute_force.find_known_secrets(text), ("assign", "access", "hex")
        )
        for doc_id, text in rows
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    assert sum("random" in row[-1] for row in actual.values()) <= len(rows) // 200


def test_token_counts(report, rows):
    initial_pieces, continuation_pieces = map(
        set, read_word_pieces(resolve_vocabulary_path(queries.PIECE_VOCABULARY))
    )
    expected = {
        doc_id: brute_force.compute_wordpiece_counts(
            text, initial_pieces, continuation_pieces
        )
        for doc_id, text in rows
    }
    assert report(queries.token_counts, "n_words n_tokens n_unknown") == expected
