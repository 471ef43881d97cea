"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenise raw documents.

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns. The first stage drops null and blank texts; later stages pass them through. See each
operator's docstring for how it handles null ids and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from pricesieve import files
from pricesieve.llm.byte_bpe import encode_and_decode
from pricesieve.llm.decontamination import find_contamination
from pricesieve.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from pricesieve.llm.quality import judge_quality
from pricesieve.llm.queries import (
    BYTE_VOCABULARY,
    read_documents,
    read_table,
    read_language_references,
)
from pricesieve.llm.rows import text_to_bytes, temp_column_name
from pricesieve.llm.sanitisation import sanitise
from pricesieve.llm.secret_scan import without_known_secrets
from pricesieve.llm.vocabularies import read_ranks, resolve_vocabulary_path
from pricesieve.scratch import resolve_output_dir
from pricesieve.session import build_session, tune_shuffle_partitions

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or do not match any corpus language.

    Languages come from the ``language_references`` table in ``sf_dir``, if present. Null and empty texts are dropped,
    and long texts are scored without truncation. Documents exactly at a threshold are kept, as are their duplicates.
    """
    references = read_language_references(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: judge_quality(df, references).where("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Long texts are compared without truncation, and the similarity threshold is inclusive. Null and empty texts and rows
    with a null id never match another document. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, similarity=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text, regardless of length.

    Null and empty texts are kept. Rows are evaluated independently, so duplicate rows are all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).where(~col("contaminated"))
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact identifiers, terms that reveal them and credentials in known formats, then recompute ``n_chars``.

    No rows are dropped. Null texts stay null, long texts are scanned without truncation, and duplicate rows produce
    identical output. Overlapping spans are replaced by a single tag.
    """

    def redact(df: DataFrame) -> DataFrame:
        redacted_df = sanitise(df, finish=without_known_secrets)
        text = col("sanitised_text")
        return redacted_df.withColumns(
            {"text": text, "n_chars": length(text).cast("long")}
        )

    return _apply_preserving_columns(docs, redact)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` per ``doc_id``; ``round_trip`` is true if the ids decode back to the text.

    Null and empty texts produce no tokens, long texts are encoded without truncation, and duplicate rows are each
    encoded. Ties between BPE merges go to the leftmost pair.
    """
    ranks = read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    return encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_to_bytes()).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written to a Parquet table named after it, under ``output`` or, by default, a new directory in
    ``spark.checkpoint.dir``. The table must not already exist. The next stage reads it back, which truncates the
    lineage, so losing an executor only reruns that executor's tasks.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return the columns of ``docs``. Extra columns get temporary names to avoid collisions."""
    safe_names = [
        name if name in _DOCUMENT_COLUMNS else temp_column_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' tables")
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(
        spark, files.total_bytes(spark, f"{args.data_dir}/documents.parquet")
    )
    run(spark, args.data_dir, output=args.output)


if __name__ == "__main__":
    main()
