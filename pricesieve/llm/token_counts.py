"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

Based on Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary trie has no edge for the next
character, naive longest-match emits some pieces and rescans the remainder. Here each node precomputes that outcome:
the number of pieces popped, and a failure link to the node for the remainder. No character is read twice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pricesieve.llm.rows import add_columns, text_of
from pricesieve.llm.vocabularies import WordPieces

_WORD = regex.compile(r"[\p{P}\p{S}]|[^\p{P}\p{S}]+")
_START, _CONTINUE, _NO_LINK = 0, 1, -1
_CHUNK_CACHE_SIZE = 1 << 18


def count_tokens(docs: DataFrame, vocab: WordPieces) -> DataFrame:
    """Add the ``n_words``, ``n_tokens`` and ``n_unknown`` columns.

    Words are split on whitespace, and each punctuation mark or symbol is a separate word. A word that cannot be fully
    tokenized counts as one unknown token, which is included in ``n_tokens``. Case and accents are preserved.

    Null or blank text has zero counts. Long texts and words are never truncated. Duplicate vocabulary entries are
    ignored, and with an empty vocabulary every word is unknown. Rows are counted independently, regardless of id.
    Empty input gives empty output.
    """
    return add_columns(
        docs,
        "n_words long, n_tokens long, n_unknown long",
        _TextCounter(vocab).count,
        text_of(),
    )


class PieceAutomaton:
    """A vocabulary trie with failure links, with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocab: WordPieces) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(root, piece)
            for root, pieces in enumerate(vocab)
            for piece in pieces
            if piece
        }
        self._links = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                failure = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if it cannot be tokenized."""
        edges, node, n_pieces = self._edges, _START, 0
        for character in word:
            if (child := edges[node].get(character)) is None:
                child, n_popped = self._fail(node, character)
                if child == _NO_LINK:
                    return None
                n_pieces += n_popped
            node = child
        while node > _CONTINUE:
            node, n_pieces = self._links[node], n_pieces + self._pops[node]
        return n_pieces if node == _CONTINUE else None

    def _fail(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches. Return the next node and the number of pieces popped."""
        n_popped = 0
        while True:
            node, n_popped = self._links[node], n_popped + self._pops[node]
            if node == _NO_LINK:
                return _NO_LINK, 0
            if character in self._edges[node]:
                return self._edges[node][character], n_popped

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


class _TextCounter:
    """Counts tokens in batches of rows. The automaton is built lazily within each task."""

    def __init__(self, vocab: WordPieces) -> None:
        self._pieces = vocab

    @cached_property
    def _count_chunk(self) -> Callable[[str], tuple[int, int, int]]:
        automaton = PieceAutomaton(self._pieces)

        @lru_cache(_CHUNK_CACHE_SIZE)
        def count_chunk(chunk: str) -> tuple[int, int, int]:
            counts = [
                automaton.count(word)
                for word in ([chunk] if chunk.isalnum() else _WORD.findall(chunk))
            ]
            return len(counts), sum(count or 1 for count in counts), counts.count(None)

        return count_chunk

    def count(self, texts: pa.Array) -> list[tuple[int, ...]]:
        return [
            tuple(map(sum, zip((0, 0, 0), *map(self._count_chunk, text.split()))))
            for text in texts.to_pylist()
        ]
