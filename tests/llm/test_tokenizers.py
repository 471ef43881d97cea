import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.llm.byte_bpe import SPLIT_PATTERN, Codec, decode_tokens, encode_texts
from pricesieve.llm.piece_model import serialise_model
from pricesieve.llm.token_counts import PieceAutomaton, count_tokens
from pricesieve.llm.vocabularies import (
    WordPieces,
    read_ranks,
    read_word_pieces,
    resolve_vocabulary_path,
)
from tests.llm.brute_force import count_greedy_wordpieces, compute_wordpiece_counts
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

pieces = st.lists(st.text("abc", max_size=5), max_size=14)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, expected_ids):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x1c\x85 　'sS0٣½é▁Ā文😀\0",
        "'ll",
        "  ",
        " the",
        "<|endoftext|>",
        "<unk>",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        generate_text(1, 60_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(1000)),
    ]
    actual = collect_by_id(
        decode_tokens(encode_texts(documents(spark, enumerate(texts)), ranks), ranks),
        "token_ids",
        "decoded",
    )
    assert actual == {
        doc_id: (expected_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_for_every_vocabulary_token(name):
    ranks = read_ranks(resolve_vocabulary_path(name))
    texts = [token.decode(errors="ignore") for token in ranks]
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = Codec(serialise_model(ranks)).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != encoding.encode_ordinary(text)
    ] == []


def test_pretokenization_matches_tiktoken_for_every_letter_and_digit(
    ranks, expected_ids
):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The apostrophe is grouped with the "s" after a letter or digit, and with the preceding character otherwise.
    texts = [f"{character}'s" for character in characters]
    actual = Codec(serialise_model(ranks)).encode(pa.array(texts)).to_pylist()
    assert sum(ids != expected_ids(text) for text, ids in zip(texts, actual)) == 0


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    rows = enumerate(
        [None, [None], [-1], [len(ranks)], [10**9], [], [ranks[b"\xff"], ranks[b"a"]]]
    )
    actual = collect_by_id(
        decode_tokens(
            spark.createDataFrame(rows, "id int, token_ids array<int>"), ranks
        ),
        "decoded",
    )
    assert actual == dict(enumerate([None] * 5 + [b"", b"\xffa"]))


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        serialise_model({b"a": 0})


@settings(max_examples=1500, deadline=None)
@given(pieces, pieces, st.text("abc", min_size=1, max_size=14))
def test_automaton_count_matches_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    automaton = PieceAutomaton(WordPieces(initial_pieces, continuation_pieces))
    assert automaton.count(word) == count_greedy_wordpieces(
        word, initial_pieces, continuation_pieces
    )


def test_automaton_handles_repeated_partial_matches_in_linear_time():
    automaton = PieceAutomaton(WordPieces(["a"], ["a", "a" * 5000 + "b"]))
    assert automaton.count("a" * 1_000_000) == 1_000_000


def test_counts_tokens_with_plain_text_vocabulary(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "un\n##aff\n##able\n##able\n,\none\ntwo\nword\n##s\n文\n##字\n",
        encoding="utf-8",
    )
    vocabulary = read_word_pieces(tmp_path / "vocab.txt")
    texts = ["unaffable, unaffably!", *EDGE_CASE_TEXTS, "two words, " * 50_000]
    actual = collect_by_id(
        count_tokens(documents(spark, enumerate(texts)), vocabulary),
        "n_words",
        "n_tokens",
        "n_unknown",
    )
    assert actual[0] == (4, 6, 2)
    assert actual == {
        doc_id: compute_wordpiece_counts(text, *vocabulary)
        for doc_id, text in enumerate(texts)
    }
