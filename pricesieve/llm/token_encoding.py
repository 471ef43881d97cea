"""Turn texts into the ids of a ``tokenizers`` file, within a task."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Latin-1 and basic Cyrillic letters. They are complete characters, so a word of them is normalised letter by letter.
_PLAIN_LETTERS = frozenset(
    filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)]))
)
_TRAILING_PUNCTUATION = ".,;:!?"
# About a million and a half words with their ids.
_MAX_CACHE_BYTES = 64 * 1024 * 1024
_PROBE_TEXT = (
    "Plain words, CAPITALS; marks?!\n\tit's 12.5% café  (unseen) qzxjv. "
    + "".join(sorted(_PLAIN_LETTERS))
)


class TextEncoder:
    """A tokenizer that can travel to executors. It adds no special tokens, and neither pads nor truncates.

    ``by_word`` suits a tokenizer that drops white space and cuts letters from punctuation. Each distinct word is then
    encoded once per task, which is several times faster. A tokenizer that is seen to differ is refused.
    """

    def __init__(self, tokenizer_file: str | Path, *, by_word: bool = False) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word
        if by_word:
            words = self._load()
            added = (
                token.content
                for token in words.tokenizer.get_added_tokens_decoder().values()
            )
            trial = pa.array([_PROBE_TEXT, *added])
            if words.one_by_one(trial) != words.at_once(trial):
                raise ValueError(
                    f"{tokenizer_file} does not encode a text word by word"
                )

    def start(self) -> Callable[[pa.Array], pa.BinaryArray]:
        """A function from texts, none of them null, to the ids of each, packed as 32-bit integers."""
        words = self._load()
        return words.one_by_one if self._by_word else words.at_once

    def _load(self) -> _WordCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return _WordCache(tokenizer)


class _WordCache:
    """Remembers the packed ids of the first distinct words met, which the frequent ones are bound to be among."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._encode = partial(_packed_ids, tokenizer)
        self._encode_marks = lru_cache(self._encode)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def at_once(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(map(self._encode, texts.to_pylist()), pa.binary())

    def one_by_one(self, texts: pa.Array) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        met = words.values.dictionary_encode()
        ids = self._look_up(met.dictionary).take(met.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"")
        )

    def _look_up(self, distinct: pa.Array) -> pa.BinaryArray:
        found = pc.index_in(self._known, distinct)
        places = np.full(len(distinct), -1)
        places[found.drop_null().to_numpy()] = pc.indices_nonzero(
            found.is_valid()
        ).to_numpy()
        new = distinct.filter(places < 0)
        places[places < 0] = len(self._known) + np.arange(len(new))
        new_ids = pa.array(
            list(map(self._encode_word, new.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        known = pa.concat_arrays([self._known, new])
        known_ids = pa.concat_arrays([self._known_ids, new_ids])
        if known.nbytes + known_ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = known, known_ids
        return known_ids.take(places)

    def _encode_word(self, word: str) -> bytes:
        letters = word.rstrip(_TRAILING_PUNCTUATION)
        if not letters or not _PLAIN_LETTERS.issuperset(letters):
            return self._encode(word)
        # Most of the library's time goes into normalising and splitting, which such a word can do without.
        ids = array(
            "i", [token.id for token in self._merge(letters.translate(self._spellings))]
        )
        return ids.tobytes() + self._encode_marks(word[len(letters) :])

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """What the tokenizer makes of each plain letter before its model sees it."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer

        def spelled(letter: str) -> str:
            normal = normalizer.normalize_str(letter) if normalizer else letter
            return (
                "".join(piece for piece, _ in splitter.pre_tokenize_str(normal))
                if splitter
                else normal
            )

        return {ord(letter): spelled(letter) for letter in _PLAIN_LETTERS}


def _packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
