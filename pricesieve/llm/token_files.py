"""Store a tokenized corpus as Parquet, with selective reads of documents, metadata or token ranges.

``<path>/documents`` holds one array of token ids per document, with one file per shard, globally sorted by ``doc_id``.
Row groups and pages are kept small and have a Parquet page index, so filters on id or token offset read only the
relevant pages. ``<path>/shards`` holds each shard's start offset in the global token stream. Both are plain tables.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from pricesieve.llm.rows import text_to_bytes, flat_map_batches, text_of, variant
from pricesieve.llm.token_encoding import TextEncoder
from pricesieve.operators.joins import join_lookup
from pricesieve.operators.ordering import accumulate_before
from pricesieve.scratch import checkpoint
from pricesieve.session import session_setting

_ENCODED_SCHEMA = "begins long, ends long, token_ids array<int>"
# Worker memory is about 20x the batch size. Smaller batches have a higher share of distinct words to look up.
_BATCH_BYTES = 6 * 1024 * 1024
_RESULT_COLUMNS = ("doc_id", "start", "n_tokens", "token_ids")


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings for the token files.

    ``dictionary`` encoding uses only as many bits per token id as a row group's distinct ids require. ``delta``
    bit-packs the differences between consecutive ids, so selective reads need no dictionary page. Each shard covers
    about ``shard_text_bytes`` of text.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 160 * 1024 * 1024
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return Spark's Parquet writer options. Writer v2 delta-encodes integer columns that have no dictionary."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            **{
                f"parquet.enable.dictionary#{sorted_col}": False
                for sorted_col in ("doc_id", "begins", "ends")
            },
            "parquet.dictionary.page.size": 4 * 1024 * 1024,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to estimate when a page or row group is full.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    *,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> TokenFiles:
    """Tokenize each text, append ``end_id`` and write the ids to the new directory ``path``, sorted by ``doc_id``.

    Texts are range-partitioned by id in a single shuffle and encoded once, during the write. Columns other than
    ``doc_id`` and ``text`` are stored as metadata, unless they clash with an output column of ``TokenFiles.documents``.

    Null or empty text is encoded as just ``end_id``. Long texts are never truncated. Rows with a null id sort last.
    Rows with the same id are ordered by a hash of their text and may span shards; duplicate rows are all written.
    Empty input produces files with no rows.
    """
    metadata_cols = [
        _quoted_column(name)
        for name in docs.columns
        if name.lower() not in (*_RESULT_COLUMNS, "text")
    ]
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        *([struct(*metadata_cols).alias("metadata")] if metadata_cols else []),
        "text",
    )
    sort_keys = (asc_nulls_last("doc_id"), variant())
    # Salt duplicate rows with the input partition id, which, unlike a random number, is stable across retries.
    salted = texts.withColumn("origin", spark_partition_id())
    partitioned = salted.repartitionByRange(
        _shards(texts, layout), *sort_keys, "origin"
    ).drop("origin")
    ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    encoded = _encode_with_offsets(
        ordered.withColumn("text", text_of()), encoder, end_id
    )
    with _limit_arrow_batch_size(spark := docs.sparkSession):
        encoded.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    shard_sizes = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("shard")
        .agg(F.max("ends").alias("n_tokens"))
    )
    shards = accumulate_before(
        shard_sizes, [], ["shard"], F.sum, {"shard_start": col("n_tokens")}
    )
    shards.fillna(0, ["shard_start"]).hint("rebalance").write.parquet(f"{path}/shards")
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for the output of ``write_token_files``. Column pruning lets metadata queries skip the token ids."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._documents = spark.read.parquet(f"{path}/documents")
        self._shards = spark.read.parquet(f"{path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``token_ids`` and the metadata."""
        return self._placed(self._documents)

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return ``documents`` clipped to the token range ``[start, end)``, e.g. one training sequence."""
        overlaps = (
            (col("shard_start") < end)
            & (col("shard_start") + col("n_tokens") > start)
            & (start < end)
        )
        shard_info = struct("shard", "shard_start")
        first, last = (
            self._shards.where(overlaps)
            .agg(F.min(shard_info), F.max(shard_info))
            .first()
        )
        if first is None:
            return self.documents().limit(0)
        shard_id = col("shard")
        after_start = (shard_id > first.shard) | (
            col("ends") > start - first.shard_start
        )
        before_end = (shard_id < last.shard) | (col("begins") < end - last.shard_start)
        docs = self._placed(
            self._documents.where(
                shard_id.between(first.shard, last.shard) & after_start & before_end
            )
        )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        token_ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return docs.withColumns(
            {"start": slice_start, "n_tokens": slice_length, "token_ids": token_ids}
        )

    def checksums(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit ints."""

        def add_crc32(batch: pa.RecordBatch) -> tuple:
            id_arrays = batch["token_ids"].to_numpy(zero_copy_only=False)
            return *batch.columns[:-1], [
                zlib.crc32(ids.astype("<u4")) for ids in id_arrays
            ]

        docs = self.documents().select(*_RESULT_COLUMNS)
        with _limit_arrow_batch_size(docs.sparkSession):
            return checkpoint(
                flat_map_batches(
                    docs,
                    "doc_id long, start long, n_tokens long, ids_crc32 long",
                    add_crc32,
                )
            )

    def _placed(self, docs: DataFrame) -> DataFrame:
        return join_lookup(
            docs, self._shards.select("shard", "shard_start"), ["shard"]
        ).select(
            "doc_id",
            (col("shard_start") + col("begins")).alias("start"),
            (col("ends") - col("begins")).alias("n_tokens"),
            "token_ids",
            *(["metadata.*"] if "metadata" in docs.columns else []),
        )


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    )


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _shards(texts: DataFrame, layout: StorageLayout) -> int:
    """Return the shard count, rounded up to a multiple of the core count so no core idles in the last task wave."""
    text_bytes = texts.agg(F.sum(octet_length(text_to_bytes()) + 1)).first()[0] or 1
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return n_cores * math.ceil(text_bytes / layout.shard_text_bytes / n_cores)


def _encode_with_offsets(
    texts: DataFrame, encoder: TextEncoder, end_id: int
) -> DataFrame:
    """Replace ``text`` with its token ids and their start and end offsets within the partition."""
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    end_id_bytes = np.int32(end_id).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, offset = None, 0
        for batch in batches:
            encode_texts = encode_texts or encoder.start()
            packed = [
                ids + end_id_bytes for ids in encode_texts(batch["text"]).to_pylist()
            ]
            bounds = np.cumsum([0, *map(len, packed)]) // len(end_id_bytes)
            token_ids = pa.ListArray.from_arrays(
                bounds, np.frombuffer(b"".join(packed), np.int32)
            )
            columns = [
                *batch.drop_columns("text").columns,
                offset + bounds[:-1],
                offset + bounds[1:],
                token_ids,
            ]
            yield pa.record_batch(columns, names=schema.names)
            offset += bounds[-1]
            # Otherwise the memory pool retains each batch's large buffers, even while the worker idles after its task.
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(encode_partition, schema)
