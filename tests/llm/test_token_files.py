"""Check token files against the tokenizers library and verify their Parquet layout with PyArrow."""

import struct
import zlib
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pricesieve.llm import queries
from pricesieve.llm.token_encoding import TextEncoder
from pricesieve.llm.token_files import StorageLayout, TokenFiles, write_token_files
from pricesieve.llm.vocabularies import resolve_vocabulary_path
from pricesieve.session import session_setting
from tests.comparing import list_parquet_files, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    write_corpus,
)

END = 2
TEXTS = [generate_text(seed, 20 + seed % 90) for seed in range(4000)]
TEXT_FRAGMENTS = [
    *"aZ.,!?'1 \t\n\x0b\x1c\x85\xa0\u0301\u212aΣİÉßµªЙё文😀",
    "word",
    "The",
    "'s",
    "'LL",
    "<|endoftext|>",
    "x" * 70,
]
SMALL_PARQUET_OPTIONS = {
    "row_group_bytes": 40_000,
    "page_bytes": 4_000,
    "page_rows": 10,
}


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_vocabulary_path(queries.WORD_VOCABULARY), by_word=True)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture(scope="module")
def word_by_word(encoder):
    return encoder.start()


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / request.param
    docs_df = documents(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(TEXTS)]
    )
    write_token_files(
        docs_df,
        encoder,
        str(path),
        end_id=END,
        layout=StorageLayout(request.param, **SMALL_PARQUET_OPTIONS),
    )
    return path


def get_documents_scan(spark, df):
    """Execute the query with AQE disabled and return the documents scan node from its physical plan."""
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head()


def encode_to_token_ids(encode, text):
    return list(memoryview(encode(pa.array([text]))[0].as_py()).cast("i"))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
def test_per_word_encoding_matches_reference_tokenizer(word_by_word, ids_of, text):
    assert encode_to_token_ids(word_by_word, text) == ids_of(text)[:-1]


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(path, by_word=True)
    assert (
        encode_to_token_ids(TextEncoder(path).start(), TEXTS[0])
        == Tokenizer.from_file(str(path)).encode(TEXTS[0]).ids
    )


def test_parquet_files_have_ordered_ids_and_configured_layout(written, ids_of):
    files = [pq.ParquetFile(path) for path in list_parquet_files(written / "documents")]
    assert [
        ids for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == list(map(ids_of, TEXTS))
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files)
    for row_group in row_groups:
        columns = {
            column.path_in_schema: column
            for column in map(row_group.column, range(row_group.num_columns))
        }
        ids_column = columns["token_ids.list.element"]
        assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
            written.name
        ] in ids_column.encodings
        assert (
            ids_column.total_compressed_size
            < 1.5 * SMALL_PARQUET_OPTIONS["row_group_bytes"]
        )
        assert ids_column.has_offset_index and all(
            columns[name].has_column_index for name in ("doc_id", "begins", "ends")
        )


def test_point_lookup_reads_single_page(spark, written, ids_of):
    lookup_df = TokenFiles(spark, str(written)).documents().where("doc_id = 1234")
    assert (
        get_documents_scan(spark, lookup_df).metrics().apply("numOutputRows").value()
        <= SMALL_PARQUET_OPTIONS["page_rows"]
    )
    start = sum(len(ids_of(text)) for text in TEXTS[:1234])
    assert collect_sorted_rows(lookup_df, "start", "token_ids", "lang") == [
        (start, ids_of(TEXTS[1234]), "en")
    ]


def test_metadata_query_prunes_token_ids_column(spark, written):
    metadata_df = TokenFiles(spark, str(written)).documents().select("lang", "n_tokens")
    assert (
        "token_ids"
        not in get_documents_scan(spark, metadata_df).requiredSchema().simpleString()
    )


def test_range_read_returns_slice_of_token_stream(spark, written, ids_of):
    token_files = TokenFiles(spark, str(written))
    token_stream = list(chain.from_iterable(map(ids_of, TEXTS)))
    for start, end in [
        (0, 1),
        (70_001, 290_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (500, 500),
    ]:
        segments = collect_sorted_rows(
            token_files.stretch(start, end), "start", "n_tokens", "token_ids"
        )
        assert [token for *_, ids in segments for token in ids] == token_stream[
            start:end
        ]
        assert all(
            token_stream[offset : offset + n_tokens] == ids
            for offset, n_tokens, ids in segments
        )
    scan = get_documents_scan(spark, token_files.stretch(100_000, 100_512))
    assert (
        scan.metrics().apply("numOutputRows").value()
        <= 3 * SMALL_PARQUET_OPTIONS["page_rows"]
    )


def test_edge_case_rows_and_extra_columns_round_trip(spark, tmp_path, encoder, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (21, generate_text(1, 300_000)),
        (None, "last"),
    ]
    extra_columns = (
        "shard",
        "begins",
        "ends",
        "metadata",
        "origin",
        "shard_start",
        "a.b c",
    )
    docs_df = documents(spark, rows).withColumns(
        {name: lit("mine") for name in (*extra_columns, "start", "token_ids")}
    )
    actual = (
        write_token_files(docs_df, encoder, str(tmp_path), end_id=END)
        .documents()
        .orderBy("start")
        .collect()
    )
    assert [(row.doc_id, row.token_ids) for row in actual] == [
        (doc_id, ids_of(text)) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert all(row[name] == "mine" for row in actual for name in extra_columns)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, encoder, str(tmp_path), end_id=END)


def test_duplicate_doc_ids_are_distributed_across_shards(spark, tmp_path, encoder):
    duplicates_df = spark.range(6400, numPartitions=32).select(
        lit(7).alias("doc_id"), lit("a").alias("text")
    )
    token_files = write_token_files(
        duplicates_df,
        encoder,
        str(tmp_path),
        end_id=END,
        layout=StorageLayout(shard_text_bytes=1600),
    )
    assert collect_sorted_rows(token_files.documents(), "start") == [
        (2 * i,) for i in range(6400)
    ]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in list_parquet_files(tmp_path / "documents")
        )
        < 6400 / 4
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert queries.token_output(spark, write_corpus(tmp_path)).isEmpty()


def test_report_matches_reference_tokenizer(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = ids_of(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    report_df = queries.token_output(spark, sample_dir)
    assert (report_df.columns, collect_sorted_rows(report_df)) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        expected,
    )
