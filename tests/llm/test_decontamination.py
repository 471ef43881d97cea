import pickle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.llm.arrays import mix64
from pricesieve.llm.decontamination import MAX_AUTOMATON_WORDS, find_contamination
from pricesieve.llm.window_automaton import WindowAutomaton, build_patterns
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    collect_by_id,
    documents,
    generate_text,
    spans_to_tuples,
    table,
)


def benchmark(spark, items):
    return spark.createDataFrame(table(TABLE_SCHEMAS["benchmark"], items))


def build_automaton(items, window):
    blocks, windows = zip(*(build_patterns(words, window) for words in items))
    patterns = pa.table(
        {"item_id": range(len(items)), "blocks": blocks, "windows": windows}
    )
    return pickle.loads(
        pickle.dumps(
            WindowAutomaton(pa.concat_tables([patterns[:1], patterns[1:]]), window)
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=12), min_size=1, max_size=5
    ),
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 6),
)
def test_automaton_finds_exactly_the_matching_windows_despite_symbol_collisions(
    items, text, window
):
    def hash_words(words):
        word_ids = np.array(words, np.uint64)
        return mix64(word_ids) << 8 | word_ids % 2

    expected = {
        (start, start + length, item_id)
        for item_id, item in enumerate(items)
        for length in [min(window, len(item))]
        for offset in range(len(item) - length + 1)
        for start in range(len(text))
        if text[start : start + length] == item[offset : offset + length]
    }
    spans, item_ids = build_automaton(list(map(hash_words, items)), window).find(
        hash_words(text)
    )
    assert set(spans) == {hit[:2] for hit in expected} and item_ids == {
        hit[2] for hit in expected
    }


def test_automaton_has_fewer_states_than_benchmark_words():
    items = mix64(np.arange(200_000)).reshape(-1, 100)
    automaton = build_automaton(items, 10)
    assert automaton.n_states < items.size
    assert all(
        automaton.find(items[7, start : start + 10]) == ([(0, 10)], {7})
        for start in range(91)
    )
    assert all(
        automaton.find(items[7, start : start + 9]) == ([], set())
        for start in range(92)
    )


@pytest.mark.parametrize("automaton_words", [MAX_AUTOMATON_WORDS, 25])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_words
):
    items = [
        (2, generate_text(1, 30)),
        (10, generate_text(1, 14)),
        (3, "Two, WORDS"),
        (3, "two words"),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, "文字 😀"), (7, "ha " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        "network words",
        "two wordsmiths",
        generate_text(1, 9),
        generate_text(1, 10).upper(),
        "ha " * 500,
    ]
    texts += [
        f"{generate_text(2, 60_000)} {generate_text(1, 30)}",
        generate_text(1, 30).replace(" ", " -\n"),
    ]
    rows = list(enumerate(texts))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), automaton_words=automaton_words
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == find_benchmark_hits(rows, items, 10)


def test_multiple_automata_checkpoint_hits_without_copying_corpus(spark):
    items = [(n, generate_text(1000 + n, 20)) for n in range(6)]
    rows = [(n, generate_text(n, 3000)) for n in range(100)]
    rows += [(100 + n, " ".join(text for _, text in items)) for n in range(3)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), automaton_words=40
    )
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert 0 < checkpoint_bytes < sum(len(text) for _, text in rows) / 20
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == find_benchmark_hits(rows, items, 10)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    # Synthetic benchmark item.
    item = ("q1", "What is the tallest tree?", "coast redwood")
    items_df = spark.createDataFrame([item], "item_id string, q string, a string")
    text = "😀 Quiz — WHAT  is the\ttallest... tree? Öh: Coast-Redwood!"
    spans_by_id = collect_by_id(
        find_contamination(
            documents(spark, [(1, text)]), items_df, fields=("q", "a"), window=3
        ),
        "spans",
    )
    assert [text[start:end] for start, end in spans_to_tuples(spans_by_id[1])] == [
        "WHAT  is the\ttallest... tree",
        "Coast-Redwood",
    ]


@pytest.mark.parametrize(
    ("items", "expected"),
    [([], (0, [], False)), ([(None, "two words")], (2, [], True))],
)
def test_handles_empty_benchmark_and_null_item_id(spark, items, expected):
    result_df = find_contamination(
        documents(spark, [(1, "just two words")]), benchmark(spark, items)
    )
    assert collect_by_id(result_df, "n_hit", "item_ids", "contaminated") == {
        1: expected
    }
