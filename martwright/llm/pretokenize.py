"""Pre-tokenize texts into words for a byte-level tokenizer, so that each distinct word is encoded only once."""

import re
import string
from collections.abc import Callable, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from martwright.llm.arrays import (
    TOKEN_ID_DTYPE,
    build_binary_column,
    get_bytes_and_offsets,
    concat_binary_parts,
    lengths_to_offsets,
)
from martwright.settings import MEBIBYTE

# Byte-level pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_FAST_SPLITTER = regex.compile(WORD_PATTERN)
_LIBRARY_SPLITTER = Split(Regex(WORD_PATTERN), "isolated")
# Letter classification is stable across Unicode versions up to this code point, the end of Cyrillic.
_LAST_STABLE_CHAR = "\u052f"
_MEMO_BYTES = 24 * MEBIBYTE

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(string.whitespace.encode()))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_ASCII_NON_LETTER = (_BYTES < 128) & ~_IS_LETTER
# Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
_STARTS_NON_SPACE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Encodes text columns as packed token ids, using a function that encodes individual words.

    Texts are first split at byte offsets that are guaranteed word boundaries. Most of the resulting
    pieces are cache hits; only new ones are split by the pattern and encoded, and their ids are stored
    in a size-bounded cache. A special token's string is encoded as that token wherever it occurs.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        special_ids: Mapping[str, int],
    ):
        self._encode_words = encode_words
        self._special_ids = special_ids
        longest_first = sorted(
            (token.encode() for token in special_ids), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_ids
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = self._cuts(data, offsets)
        if self._pieces.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, build_binary_column(data, boundaries)]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(self._pieces[num_cached:])]
        )
        return concat_binary_parts(
            self._ids.take(dict_encoded.indices[num_cached:]),
            np.searchsorted(boundaries, offsets),
        )

    def _forget(self) -> None:
        ids = np.array(list(self._special_ids.values()), TOKEN_ID_DTYPE)
        self._pieces = pa.array(
            [token.encode() for token in self._special_ids], pa.large_binary()
        )
        self._ids = build_binary_column(ids, np.arange(len(ids) + 1))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of guaranteed word boundaries.

        These fall before the last character of a whitespace run, after letters, and around texts and special tokens.
        """
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = _IS_SPACE[data[:-1]] & _STARTS_NON_SPACE[data[1:]]
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_ASCII_NON_LETTER[data[1:]]
        hard_boundaries = offsets.tolist()
        for start, end in self._special_spans(data, offsets):
            is_boundary[start:end] = False
            hard_boundaries += [start, end]
        hard_boundaries = np.array(hard_boundaries)
        # Do not split a trailing whitespace run.
        is_boundary[hard_boundaries - 1] = False
        is_boundary[hard_boundaries] = True
        return np.flatnonzero(is_boundary)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if self._special is None:
            return []
        text_spans = zip(offsets.tolist(), offsets[1:].tolist())
        return [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data.data, start, end)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        words = [
            split_words(piece)
            for piece in pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ]
        return concat_binary_parts(
            self._encode_words(list(chain.from_iterable(words))),
            lengths_to_offsets(list(map(len, words))),
        )


def split_words(text: str) -> tuple[str, ...]:
    """Split ``text`` into ``WORD_PATTERN`` matches.

    Scripts that still change between Unicode versions are split using the tokenizers library's character tables.
    """
    if text.isascii() or max(text) <= _LAST_STABLE_CHAR:
        return tuple(_FAST_SPLITTER.findall(text))
    return tuple(word for word, _ in _LIBRARY_SPLITTER.pre_tokenize_str(text))
