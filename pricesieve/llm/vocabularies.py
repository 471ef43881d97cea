"""Read tokenizer vocabulary files. The files are small and only need to be available on the driver."""

from __future__ import annotations

import base64
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


class WordPieces(NamedTuple):
    """Subword vocabulary, split into word-initial pieces and continuation pieces."""

    starting: list[str]
    continuing: list[str]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary with a Base64-encoded token and its rank on each line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str | Path) -> WordPieces:
    """Read the text pieces of a SentencePiece ``.model``, or of a one-per-line list with ``##`` on continuations."""
    if Path(path).suffix != ".model":
        pieces = Path(path).read_text(encoding="utf-8").split()
        return WordPieces(
            [p for p in pieces if not p.startswith("##")],
            [p[2:] for p in pieces if p.startswith("##")],
        )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    return WordPieces(
        [p[1:] for p in pieces if p[0] == _WORD_START],
        [p for p in pieces if p[0] != _WORD_START],
    )
