"""Serialise a byte-level rank vocabulary directly as a SentencePiece BPE model.

SentencePiece merges the adjacent pair that forms the highest-scoring piece, leftmost first. Mapping each byte to one
character, scoring each piece by its negated rank and disabling normalisation reproduces the vocabulary's merges exactly.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping

# Byte b maps to the letter U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_TO_LETTER = {byte: 0x100 + byte for byte in range(256)}
_LETTER_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_LETTER.items()}

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def bytes_to_letters(token: bytes) -> str:
    """Encode bytes in the model's alphabet, one letter per byte."""
    return token.decode("latin-1").translate(_BYTE_TO_LETTER)


def as_bytes(piece: str) -> bytes | None:
    """Invert ``bytes_to_letters``. Return None if the piece does not represent a token."""
    return (
        None if piece.isascii() else piece.translate(_LETTER_TO_BYTE).encode("latin-1")
    )


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a model whose token ids equal their ranks. Unused ranks get placeholders, and ``<unk>`` comes last."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    tokens_by_rank = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            _encode_piece(bytes_to_letters(tokens_by_rank[rank]), -rank, _NORMAL)
            if rank in tokens_by_rank
            else _encode_piece(f"<free{rank}>", 0, _CONTROL)
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    disabled_options = (
        _ADD_DUMMY_PREFIX,
        _REMOVE_EXTRA_WHITESPACES,
        _ESCAPE_WHITESPACES,
    )
    normalizer_spec = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(option, 0) for option in disabled_options
    )
    specs = _encode_field(
        _TRAINER_SPEC, _encode_field(_MODEL_TYPE, _BPE)
    ) + _encode_field(_NORMALIZER_SPEC, normalizer_spec)
    return b"".join([*pieces, _encode_piece("<unk>", 0, _UNKNOWN), specs])


def _encode_piece(text: str, score: int, piece_type: int) -> bytes:
    payload = (
        _encode_field(_PIECE_TEXT, text.encode())
        + _encode_field(_PIECE_SCORE, float(score))
        + _encode_field(_PIECE_TYPE, piece_type)
    )
    return _encode_field(_PIECES, payload)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
