"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a rank vocabulary."""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from pricesieve.llm.piece_model import as_bytes, bytes_to_letters, serialise_model
from pricesieve.llm.rows import add_columns, text_of

# The standard pre-tokenisation pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN_CACHE_SIZE = 400_000


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], *, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column. Each match of ``pattern`` is encoded separately, with no special tokens.

    Null or empty text yields no ids. Texts and pre-tokens are never truncated. Ties between merges are broken
    leftmost first. Rows are encoded independently, regardless of id. Empty input produces empty output.
    """
    codec = Codec(serialise_model(ranks), pattern)
    return add_columns(
        docs,
        "token_ids array<int>",
        lambda texts: _to_struct_array(token_ids=codec.encode(texts)),
        text_of(),
    )


def decode_tokens(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null if the array is null or any id is null or unknown."""
    codec = Codec(serialise_model(ranks))
    return add_columns(
        docs,
        "decoded binary",
        lambda ids: _to_struct_array(decoded=codec.decode(ids)),
        col("token_ids"),
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], *, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_tokens``, using one Python worker per task instead of two.

    Null or empty text yields no ids and decodes to empty bytes. Texts are never truncated, and ties between merges
    are broken leftmost first. Duplicate rows are preserved. Empty input produces empty output.
    """
    codec = Codec(serialise_model(ranks), pattern)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        token_ids = codec.encode(texts)
        return _to_struct_array(token_ids=token_ids, decoded=codec.decode(token_ids))

    return add_columns(
        docs, "token_ids array<int>, decoded binary", round_trip, text_of()
    )


def _to_struct_array(**columns: pa.Array) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()


class Codec:
    """Encodes and decodes batches of rows within a task, loading the model lazily on first use."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self._model = model
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not capture groups")
        self._packed_ids: dict[str, bytes] = {}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes. Unused ids and the last id (the unknown token) map to null."""
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        return pa.array(map(as_bytes, pieces), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, reusing cached results for recently seen pre-tokens."""
        cache = self._packed_ids
        if len(cache) > _PRE_TOKEN_CACHE_SIZE:
            cache.clear()
        split_texts, distinct = self._pre_tokens(texts.to_pylist())
        uncached = list(distinct.difference(cache))
        for pre_token, ids in zip(
            uncached,
            self._processor.encode(
                [bytes_to_letters(p.encode()) for p in uncached], num_threads=1
            ),
        ):
            cache[pre_token] = struct.pack(f"{len(ids)}i", *ids)
        packed = (
            b"".join(map(cache.__getitem__, pre_tokens)) for pre_tokens in split_texts
        )
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in packed], pa.list_(pa.int32())
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(0, np.cumsum(token_ids.value_lengths().fill_null(0)))
        tokens_by_row = pa.ListArray.from_arrays(
            offsets, tokens, mask=token_ids.is_null()
        )
        return pc.binary_join(tokens_by_row, pa.scalar(b""))

    def _pre_tokens(self, texts: list[str]) -> tuple[list[list[str]], set[str]]:
        """Return the pre-tokens of each text and the set of distinct pre-tokens.

        ``regex`` is fast, but treats as letters some characters that are newer than tokenizer libraries' Unicode tables.
        The rare text with a code point that Python considers unassigned is therefore re-split using ``tokenizers``.
        """
        split_texts = [self._pattern.findall(text) for text in texts]
        distinct = set().union(*split_texts)
        if unassigned := {
            char
            for char in set("".join(distinct))
            if unicodedata.category(char) == "Cn"
        }:
            splitter = pre_tokenizers.Split(
                Regex(self._pattern.pattern), "removed", invert=True
            )
            for i, text in enumerate(texts):
                if not unassigned.isdisjoint(text):
                    split_texts[i] = [
                        pre_token for pre_token, _ in splitter.pre_tokenize_str(text)
                    ]
            distinct = set().union(*split_texts)
        return split_texts, distinct
