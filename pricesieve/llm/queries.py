"""Report queries that run each operator on a full stored table and return one row per document, page or vector.

Reports contain counts, classifications and SHA-256 digests instead of raw text, so runs are cheap to compare and
no PII or secrets are copied. Input tables are read from ``<name>.parquet`` in ``data_dir``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from pricesieve import files
from pricesieve.functions.literals import typed_literal
from pricesieve.llm.byte_bpe import encode_and_decode
from pricesieve.llm.decontamination import find_contamination
from pricesieve.llm.markov import train_randomness_model
from pricesieve.llm.near_dedup import SimilarityConfig, group_near_duplicates
from pricesieve.llm.quality import judge_quality
from pricesieve.llm.rows import left_join_as_struct, split_words
from pricesieve.llm.sanitisation import sanitise
from pricesieve.llm.secret_scan import (
    generate_code_samples,
    find_secrets,
    generate_labelled_samples,
)
from pricesieve.llm.substring_dedup import remove_repeated_words
from pricesieve.llm.suffix_dedup import remove_repeated_bytes
from pricesieve.llm.token_counts import count_tokens
from pricesieve.llm.token_encoding import TextEncoder
from pricesieve.llm.token_files import write_token_files
from pricesieve.llm.url_filter import MiningConfig, classify_urls, mine_rules
from pricesieve.llm.vector_codes import encode_vectors, train_codebooks
from pricesieve.llm.vectors import fixed_point
from pricesieve.llm.vocabularies import (
    read_ranks,
    read_word_pieces,
    resolve_vocabulary_path,
)
from pricesieve.llm.whitening import fit_whitening, identity_error, whiten
from pricesieve.scratch import checkpoint, resolve_output_dir

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, embeddings, pages, labels or benchmark."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give each core an input split."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.total_bytes(spark, f"{data_dir}/documents.parquet")
        < num_cores * _SMALLEST_SPLIT_BYTES
    )
    return docs.repartition(num_cores) if is_small else docs


def read_language_references(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the precomputed ``language_references`` table, or return None if it does not exist.

    With this table, the quality rules scan the texts only once and use the same baseline for every new load.
    """
    table_exists = files.exists(spark, f"{data_dir}/language_references.parquet")
    return read_table(spark, data_dir, "language_references") if table_exists else None


def url_filter(
    spark: SparkSession, data_dir: str, *, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Classify each page as allowed or blocked, mining extra rules from pages labelled toxic or low quality."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = (col("toxic") == 1) | (col("quality") == 0)
    labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"), is_unwanted.alias("unwanted")
    )
    mined_rules = mine_rules(
        pages.join(labels, "page_id"), MiningConfig(significance=0.01)
    )
    return classify_urls(pages, rules, mined_rules).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of personal identifiers, and of terms that disclose them, in each document."""
    return _build_span_report(
        sanitise(_read_texts(spark, data_dir)), ("email", "ip", "card", "phone")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document when only the first occurrence of each 100-byte substring is kept."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _size(col("removed")).alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 10-gram, and which items matched."""
    return find_contamination(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size(col("item_ids")).alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, its distances from its language reference and whether it is kept."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return judge_quality(docs, read_language_references(spark, data_dir)).drop(
        "text", "lang"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document when each 50-gram is kept only in the first document containing it."""
    return remove_repeated_words(_read_texts(spark, data_dir), window=50).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2(concat_ws(" ", split_words(col("kept_text"))), 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using 3-word shingles and a similarity threshold of 0.85."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, similarity=0.85)
    ).drop("text")


def byte_bpe(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    ranks = read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_and_decode(_read_texts(spark, data_dir), ranks).select(
        "doc_id",
        _size(col("token_ids")).alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(
    spark: SparkSession, data_dir: str, *, labelled: str | None = None
) -> DataFrame:
    """Report credential spans, using known patterns and a model trained on the corpus and real code identifiers.

    ``labelled`` optionally names an extra training table in ``data_dir`` with ``text`` and ``is_random`` columns.
    """
    docs = _read_texts(spark, data_dir)
    extra_samples = [read_table(spark, data_dir, labelled)] if labelled else []
    model = train_randomness_model(
        generate_labelled_samples(docs), generate_code_samples(spark), *extra_samples
    )
    return _build_span_report(find_secrets(docs, model), ("assign", "access", "hex"))


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the number of words, word pieces and unknown words in each document."""
    word_pieces = read_word_pieces(
        resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), word_pieces).drop("text")


def embedding_whitening(
    spark: SparkSession, data_dir: str, *, components: int = 8
) -> DataFrame:
    """Report each valid embedding's whitened value per leading component, using fixed point with 10 fractional bits.

    ``deviation`` is the vector's exact squared distance from the mean, times ``n`` squared; it is null on 64-bit
    overflow. ``identity_error`` measures how far the covariance of all whitened vectors is from the identity matrix.
    """
    scaled_embedding = fixed_point("embedding", 1024, offset=100_000).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", scaled_embedding
    )
    whitening = fit_whitening(vectors, components=components)
    n = lit(whitening.moments.n).cast("long")
    sums = typed_literal(whitening.moments.sums.tolist(), "array<long>")
    diffs = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    squared_diffs = transform(diffs, lambda diff: try_multiply(diff, diff))
    deviation = aggregate(
        squared_diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, x)
    )
    whitened = checkpoint(
        whiten(vectors, whitening).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        typed_literal(whitening.explained.tolist(), "array<double>")[col("pos")].alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def token_output(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write token ids to ``<output>/tokens`` and report each document's location and CRC-32 from those files."""
    encoder = TextEncoder(
        resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir), by_word=True
    )
    docs = read_table(spark, data_dir, "documents")
    path = f"{resolve_output_dir(spark, output)}/tokens"
    return write_token_files(docs, encoder, path, end_id=2).checksums()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's 8-part code and quantisation error, using fixed point with 12 fractional bits.

    ``label_error`` is the total error of all vectors with the row's label. Null labels form a single group.
    """
    scaled_embedding = fixed_point("embedding", 4096).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", scaled_embedding
    )
    codebooks = train_codebooks(vectors, parts=8, entries=16, rounds=6)
    encoded = checkpoint(
        encode_vectors(vectors, codebooks)
        .where(col("code").isNotNull())
        .drop("embedding")
    )
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("error"))
    encoded, label_error_col = left_join_as_struct(
        encoded, label_errors, {"label": col("label")}, few=True
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return encoded.select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        col(label_error_col)["error"].alias("label_error"),
        lit(digest).alias("codebooks_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _size(values: Column) -> Column:
    return size(values).cast("long")


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _build_span_report(df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return a span count for each pattern-based kind, a digest of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    return df.select(
        "doc_id",
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
