"""Load a byte-level BPE vocabulary from a file in the JSON format of the tokenizers library."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import TOKEN_ID_DTYPE

# The file encodes printable bytes as themselves and all other bytes as code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)

NO_MERGE = np.iinfo(np.int32).max

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_tokenizer_definition(tokenizer_file: str) -> dict:
    """Parse a tokenizer file. Raises ``ValueError`` unless it defines plain byte-level BPE."""
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            f"{tokenizer_file} does not define a plain byte-level BPE tokenizer."
        )
    return definition


def get_special_token_ids(definition: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in definition["added_tokens"]}


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules stored as arrays.

    ``pairs`` is a sorted array of keys, each packing the two token ids of a merge; ``pair_ranks`` holds the
    matching ranks. ``merged_ids`` is indexed by rank. ``token_bytes`` is indexed by id and ends with an empty entry.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.Array

    @classmethod
    def of(cls, definition: dict) -> "Vocabulary":
        token_ids = definition["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        ]
        ranks = {
            token_ids[left] << 32 | token_ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        # A sentinel key keeps every binary search result in bounds.
        ranks[np.iinfo(np.int64).max] = NO_MERGE
        pairs = sorted(ranks)
        bytes_by_id = {
            token_id: bytes(map(BYTE_SYMBOLS.index, token))
            for token, token_id in token_ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode()
            for token, token_id in get_special_token_ids(definition).items()
        }
        return cls(
            byte_ids=np.array(
                [token_ids[symbol] for symbol in BYTE_SYMBOLS], TOKEN_ID_DTYPE
            ),
            pairs=np.array(pairs, np.int64),
            pair_ranks=np.array([ranks[pair] for pair in pairs], np.int32),
            merged_ids=np.array(
                [token_ids[left + right] for left, right in merges], TOKEN_ID_DTYPE
            ),
            token_bytes=pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 2)
                ],
                pa.large_binary(),
            ),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each ``left`` and ``right`` token pair, or ``NO_MERGE`` if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.pair_ranks[indices], NO_MERGE)
