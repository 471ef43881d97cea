"""Test how each document operator handles empty tables, nulls, duplicate rows and extra columns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sha2, size, when

from pricesieve.llm.byte_bpe import decode_tokens, encode_and_decode, encode_texts
from pricesieve.llm.decontamination import find_contamination
from pricesieve.llm.markov import train_randomness_model
from pricesieve.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from pricesieve.llm.quality import judge_quality
from pricesieve.llm.sanitisation import sanitise
from pricesieve.llm.secret_scan import find_secrets, generate_labelled_samples
from pricesieve.llm.substring_dedup import remove_repeated_words
from pricesieve.llm.suffix_dedup import remove_repeated_bytes
from pricesieve.llm.token_counts import count_tokens
from pricesieve.llm.vocabularies import WordPieces
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
# Each operator is keyed by one of its output columns.
OPERATORS = {
    "sanitised_text": sanitise,
    "kept_bytes": remove_repeated_bytes,
    "contaminated": lambda df: find_contamination(
        df, df.select(col("doc_id").alias("item_id"), "text")
    ),
    "base_failed": judge_quality,
    "kept_text": remove_repeated_words,
    "component_id": group_near_duplicates,
    "decoded": lambda df: decode_tokens(
        encode_texts(df, SINGLE_BYTE_VOCAB), SINGLE_BYTE_VOCAB
    ),
    "token_ids": lambda df: encode_and_decode(df, SINGLE_BYTE_VOCAB),
    "redacted_text": lambda df: find_secrets(
        df, train_randomness_model(generate_labelled_samples(df))
    ),
    "n_tokens": lambda df: count_tokens(df, WordPieces([], [])),
}
EXTRA_COLUMNS = [
    *"variant anchor lone fresh count key word term terms group hub input0".split(),
    "a.b c",
]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(spark, result):
    actual = OPERATORS[result](documents(spark, [])).toArrow()
    assert actual.num_rows == 0 and result in actual.column_names


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_rows_and_extra_columns(spark, result):
    text = generate_text(1, 1200)
    edge_case_rows = [
        (None, None),
        (None, text),
        (20, text, "en"),
        (20, text, "en"),
        (21, "x"),
    ]
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows])
    # Synthetic text that is not valid UTF-8.
    invalid_utf8 = lit(b"a\xff b").cast("string")
    docs_df = docs_df.withColumn(
        "text", when(col("doc_id") == 21, invalid_utf8).otherwise(col("text"))
    )
    result_df = OPERATORS[result](
        docs_df.withColumns({name: lit("mine") for name in (*EXTRA_COLUMNS, result)})
    )
    assert result_df.columns.count(result) == 1
    rows = (
        result_df.drop("text")
        .withColumn(result, col(result).cast("string").cast("binary"))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 5
    assert all(row[name] == "mine" for row in rows for name in EXTRA_COLUMNS)
    assert all(row[result] != b"mine" for row in rows)
    first, second = (row for row in rows if row["doc_id"] == 20)
    assert first == second


@pytest.fixture(scope="module")
def colliding_texts(spark):
    """Return two distinct texts with the same 32-bit hash.

    Such a collision is almost certain once a few hundred thousand rows share an ID.
    """
    texts_df = spark.range(300_000).select(
        sha2(col("id").cast("string"), 512).alias("text")
    )
    grouped_df = texts_df.groupBy(F.hash(col("text").cast("binary"))).agg(
        collect_list("text").alias("texts")
    )
    return grouped_df.where(size("texts") == 2).first()["texts"]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_hash_collision_with_same_id_is_not_treated_as_duplicate_row(
    spark, colliding_texts, doc_id
):
    deduped_df = drop_near_duplicates(
        documents(spark, [(doc_id, text) for text in colliding_texts])
    )
    assert sorted(row["text"] for row in deduped_df.collect()) == sorted(
        colliding_texts
    )


def test_colliding_texts_with_same_id_are_deduplicated_independently(
    spark, colliding_texts
):
    duplicate_text, unique_text = colliding_texts
    docs_df = documents(
        spark, [(1, duplicate_text), (7, duplicate_text), (7, unique_text)]
    )
    rows = remove_repeated_bytes(docs_df).where("doc_id = 7").collect()
    assert {row["text"]: row["kept_text"] for row in rows} == {
        duplicate_text: "",
        unique_text: unique_text,
    }
