"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.llm import sanitisation
from pricesieve.llm.identifiers import find_identifiers
from pricesieve.llm.sanitisation import (
    SanitisationPolicy,
    compute_disclosures,
    sanitise,
)
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    spans_to_tuples,
)

FRAGMENTS = [
    *"a_@.-+ (0é",
    "@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111 ",
    "1111-1111",
    "+1 (555) ",
    "0100",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert list(find_identifiers(text)) == brute_force.find_pii_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000} {'9' * 9000}.1.1.1 a@b.example"
    assert list(find_identifiers(text)) == [("email", len(text) - 11, len(text))]


def make_pii_context_corpus():
    """Build a corpus where "Quillon" always co-occurs with one email, "Harbourne" usually does, and "the" is common."""
    texts = [
        f"{generate_text(seed, 6)} the Quillon of Harbourne, ada@mail.example {generate_text(-seed, 6)}"
        for seed in range(1, 7)
    ]
    texts += ["We sailed to Harbourne."] * 2 + [
        f"{generate_text(9, 30)} write to bo@mail.example"
    ] * 5
    return list(
        enumerate(
            texts
            + [f"the tale of {generate_text(seed, 40)}" for seed in range(100, 287)]
        )
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    disclosures = {
        (entity, term): score
        for entity, term, score in collect_sorted_rows(
            compute_disclosures(documents(spark, make_pii_context_corpus()))
        )
    }
    ada_entity = "email:ada@mail.example"
    assert disclosures[ada_entity, "quillon"] == pytest.approx(1.0)
    assert disclosures[ada_entity, "harbourne"] == pytest.approx(
        math.log(6 * 200 / (6 * 8)) / math.log(200 / 6)
    )
    assert disclosures[ada_entity, "the"] < 0.05
    assert {entity for entity, _ in disclosures} == {ada_entity}


def test_redacts_disclosing_terms_corpus_wide_and_preserves_unrelated_documents(spark):
    rows = make_pii_context_corpus()
    actual = collect_by_id(
        sanitise(
            documents(spark, rows), SanitisationPolicy(broader={"harbourne": "a town"})
        ),
        "sanitised_text",
        "spans",
    )
    assert actual[0][0] == rows[0][1].replace(
        "Quillon of Harbourne, ada@mail.example", "[REMOVED] of a town, [EMAIL]"
    )
    redactions = [
        (kind, rows[0][1][start:end])
        for kind, start, end in spans_to_tuples(actual[0][1])
    ]
    assert redactions == [
        ("email", "ada@mail.example"),
        ("generalised", "Harbourne"),
        ("removed", "Quillon"),
    ]
    assert actual[8][0] == rows[8][1].replace("bo@mail.example", "[EMAIL]")
    assert actual[6][0] == "We sailed to a town."
    assert all(actual[doc_id] == (text, []) for doc_id, text in rows[13:])


@pytest.mark.parametrize(
    ("address", "headed"), [("ada@mail.example", 8), ("quillon@mail.example", 3)]
)
def test_redacts_disclosing_term_regardless_of_distance_from_entity(
    spark, address, headed
):
    body = generate_text(1, 200)
    texts = [
        f"{'Quillon' if doc_id < headed else 'The'} note{doc_id} {body} {address}"
        for doc_id in range(8)
    ]
    actual = collect_by_id(
        sanitise(documents(spark, enumerate(texts + [f"The {body}"] * 92))),
        "sanitised_text",
    )
    expected = [
        text.replace("Quillon", "[REMOVED]").replace(address, "[EMAIL]")
        for text in texts
    ]
    assert [actual[doc_id] for doc_id in range(8)] == expected


def test_disclosures_and_redacted_terms_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sanitisation, "_PAIRS_PER_PIECE", 7)
    rng = random.Random(1)
    addresses = [f"user{user_id}@mail.example" for user_id in range(12)]
    docs = []
    for _ in range(300):
        mentioned_users = [user_id for user_id in range(12) if rng.random() < 0.02]
        terms = {
            f"own{user_id}x{k}"
            for user_id in range(12)
            for k in range(4)
            if rng.random() < (user_id in mentioned_users) * 0.8 + k / 300
        }
        docs.append(
            (
                sorted(terms) + [f"w{i}" for i in rng.sample(range(60), 30)],
                [addresses[user_id] for user_id in mentioned_users],
            )
        )
    docs += docs[:40]
    expected = {}
    for address in addresses:
        entity_docs = [
            frozenset(terms) for terms, mentions in docs if address in mentions
        ]
        for term in frozenset().union(*entity_docs):
            if (
                len(
                    set(
                        cooccurrences := [
                            terms for terms in entity_docs if term in terms
                        ]
                    )
                )
                >= 3
            ):
                lift = (
                    len(cooccurrences)
                    * len(docs)
                    / (len(entity_docs) * sum(term in terms for terms, _ in docs))
                )
                expected[f"email:{address}", term] = math.log(lift) / math.log(
                    len(docs) / len(entity_docs)
                )

    texts = [" ".join(terms + mentions) for terms, mentions in docs]
    docs_df = documents(spark, enumerate(texts))
    assert {
        (entity, term): score
        for entity, term, score in collect_sorted_rows(compute_disclosures(docs_df))
    } == pytest.approx(expected)
    disclosing_terms = {term for (_, term), score in expected.items() if score >= 0.85}
    assert any(0.85 <= score < 0.95 for score in expected.values())
    spans_by_id = collect_by_id(sanitise(docs_df), "spans")
    for doc_id, (terms, _) in enumerate(docs):
        redacted_terms = {
            texts[doc_id][start:end]
            for kind, start, end in spans_to_tuples(spans_by_id[doc_id])
            if kind != "email"
        }
        assert redacted_terms == disclosing_terms.intersection(terms)


def test_entity_dense_documents_are_pruned_and_chunked_before_pairing(
    spark, monkeypatch
):
    split_into_chunks = sanitisation._in_pieces
    chunk_dfs = []
    monkeypatch.setattr(sanitisation, "_PAIRS_PER_PIECE", 2000)
    monkeypatch.setattr(
        sanitisation,
        "_in_pieces",
        lambda *args: chunk_dfs.append(split_into_chunks(*args)) or chunk_dfs[0],
    )
    common_text = generate_text(1, 500)
    contact_list = " ".join(f"name{i} user{i}@mail.example" for i in range(100))
    texts = [
        f"{generate_text(-2 - i, 200)} {common_text} {contact_list}" for i in range(3)
    ] + [f"{common_text} mail example"] * 60
    actual = collect_by_id(
        sanitise(documents(spark, enumerate(texts))), "sanitised_text"
    )
    assert actual[0].endswith(" [REMOVED] [EMAIL]" * 100)
    pair_counts = [
        len(terms) * len(entities)
        for terms, entities in collect_sorted_rows(chunk_dfs[0], "terms", "entities")
    ]
    assert sum(pair_counts) == 3 * 100 * 100 and max(pair_counts) < 2 * 2000


def test_near_duplicates_do_not_trigger_term_redaction(spark):
    original = generate_text(1, 200)
    texts = [
        f"{replace_random_words(original, seed, 5)} ada@mail.example"
        for seed in range(40)
    ] + [original[:200]]
    texts += [generate_text(seed, 30) for seed in range(100, 400)]
    actual = collect_by_id(
        sanitise(documents(spark, enumerate(texts))), "sanitised_text"
    )
    assert actual == {
        doc_id: text.replace("ada@mail.example", "[EMAIL]")
        for doc_id, text in enumerate(texts)
    }


def test_protected_phrases_are_redacted_like_identifiers(spark):
    rows = [
        (doc_id, text.replace("ada@mail.example", "Marsh Fever"))
        for doc_id, text in make_pii_context_corpus()
    ]
    actual = collect_by_id(
        sanitise(documents(spark, rows), SanitisationPolicy(protected=["marsh fever"])),
        "sanitised_text",
    )
    assert "the [REMOVED] of [NAME], [PROTECTED] " in actual[0]


def test_preserves_edge_case_texts_and_merges_overlapping_spans(spark):
    long_text = generate_text(1, 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 10.0.0.1@host.example, 4111-1111-1111-1111",
        f"{long_text} +1 (555) 010-0199",
    ]
    actual = collect_by_id(
        sanitise(documents(spark, enumerate(texts))), "sanitised_text"
    )
    assert actual == dict(
        enumerate([*EDGE_CASE_TEXTS, "😀 [EMAIL], [CARD]", f"{long_text} [PHONE]"])
    )


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    actual = collect_by_id(
        sanitise(
            documents(
                spark,
                [(doc_id, f"note{doc_id} from a@b.example") for doc_id in range(5)],
            )
        ),
        "sanitised_text",
    )
    assert actual == {doc_id: f"note{doc_id} from [EMAIL]" for doc_id in range(5)}
