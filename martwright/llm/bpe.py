"""Byte-pair encoding (BPE) and decoding with contiguous rank arrays.

Each short word is stored as a row of tokens, with a parallel row holding the merge rank of each adjacent pair.
Each step finds the lowest-rank pair, merges it and recomputes the two neighbouring ranks. Steps are
vectorized across all words with the same token count.

Token ids are returned in ``ids``, a binary column of little-endian unsigned 32-bit integers. No shuffle
is needed: the tokenizer file is read on the driver and serialized with the tasks.
"""

import heapq
import json
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    TOKEN_ID_DTYPE,
    build_binary_column,
    get_bytes_and_offsets,
    concat_binary_parts,
    lengths_to_offsets,
    positions_in_rows,
    unpack_token_ids,
)
from martwright.llm.batches import Columns, replace_column
from martwright.llm.pretokenize import TextEncoder
from martwright.llm.rows import sanitize_text
from martwright.llm.vocabulary import (
    BYTE_SYMBOLS,
    NO_MERGE,
    Vocabulary,
    read_tokenizer_definition,
    get_special_token_ids,
)

# Scanning for the lowest rank is quadratic in word length, so words longer than this use a heap instead.
SHORT_WORD_BYTES = 128

_ENCODED_SCHEMA = "n_tokens LONG, ids BINARY"


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``ids``, matching the tokenizers library's output for the full text.

    If ``decode`` is set, the ids are also decoded into a ``decoded`` column in the same pass. Null or empty
    text produces no tokens, and rank ties merge the leftmost pair first. Returns one row per input row.
    Other columns are preserved unless a new column has the same name.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    vocabulary = Vocabulary.of(definition)
    encoder = TextEncoder(
        partial(merge_words, vocabulary), get_special_token_ids(definition)
    )

    def encode(texts: pa.Array) -> Columns:
        columns = _encode_batch(encoder, texts)
        return (
            {**columns, "decoded": decode_ids(vocabulary, columns["ids"])}
            if decode
            else columns
        )

    schema = f"{_ENCODED_SCHEMA}, decoded STRING" if decode else _ENCODED_SCHEMA
    return replace_column(
        docs.withColumn("text", sanitize_text()), "text", encode, schema
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary.of(read_tokenizer_definition(tokenizer_file))
    encoded = encoded.withColumn("ids", coalesce("ids", lit(b"")))
    return replace_column(
        encoded, "ids", lambda ids: {"text": decode_ids(vocabulary, ids)}, "text STRING"
    )


def encode_with_library(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode like ``encode_documents``, but use the tokenizers library to apply the merges to each distinct word."""
    definition = read_tokenizer_definition(tokenizer_file)
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encoder = TextEncoder(
        partial(_merge_with_library, tokenizer), get_special_token_ids(definition)
    )
    return replace_column(
        docs.withColumn("text", sanitize_text()),
        "text",
        partial(_encode_batch, encoder),
        _ENCODED_SCHEMA,
    )


def decode_ids(vocabulary: Vocabulary, packed_ids: pa.Array) -> list[str]:
    ids, offsets = unpack_token_ids(packed_ids)
    token_bytes = vocabulary.token_bytes.take(
        np.minimum(ids, len(vocabulary.token_bytes) - 1)
    )
    return [
        text.decode(errors="replace")
        for text in concat_binary_parts(token_bytes, offsets).to_pylist()
    ]


def merge_words(vocabulary: Vocabulary, words: list[str]) -> pa.Array:
    """Apply BPE merges to each word and return its packed token ids."""
    data, offsets = get_bytes_and_offsets(pa.array(words, pa.large_string()))
    lengths = np.diff(offsets)
    # Each word starts with one token per byte. Its merged tokens overwrite the start of its slice in place.
    token_buffer = vocabulary.byte_ids[data]
    counts = lengths.copy()

    def write_tokens(word_indices: np.ndarray, tokens: np.ndarray) -> None:
        token_buffer[offsets[word_indices, None] + np.arange(tokens.shape[-1])] = tokens
        counts[word_indices] = tokens.shape[-1]

    for word_index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        write_tokens(
            word_index,
            _merge_long_word(
                vocabulary, token_buffer[offsets[word_index] : offsets[word_index + 1]]
            ),
        )

    max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
    pending, tokens, ranks = (
        np.empty(0, int),
        np.empty((0, max_width), TOKEN_ID_DTYPE),
        np.empty((0, max_width - 1), np.int32),
    )
    for width in range(max_width, 1, -1):
        new_indices = np.flatnonzero(lengths == width)
        new_tokens = token_buffer[offsets[new_indices, None] + np.arange(width)]
        pending, tokens = np.concatenate([pending, new_indices]), np.concatenate(
            [tokens, new_tokens]
        )
        ranks = np.concatenate(
            [ranks, vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
        )
        can_merge = ranks.min(axis=1) != NO_MERGE
        write_tokens(pending[~can_merge], tokens[~can_merge])
        pending = pending[can_merge]
        tokens, ranks = _merge_lowest_rank_pairs(
            vocabulary, tokens[can_merge], ranks[can_merge]
        )
    write_tokens(pending, tokens)
    return build_binary_column(
        token_buffer[np.repeat(offsets[:-1], counts) + positions_in_rows(counts)],
        lengths_to_offsets(counts),
    )


def _merge_lowest_rank_pairs(
    vocabulary: Vocabulary, tokens: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the lowest-rank pair in each row and return both arrays with one fewer column."""
    rows = np.arange(len(tokens))
    best_pair = ranks.argmin(axis=1)
    tokens[rows, best_pair] = vocabulary.merged_ids[ranks[rows, best_pair]]
    tokens = _delete_in_rows(tokens, best_pair + 1)
    ranks = _delete_in_rows(ranks, best_pair)
    for neighbour in (best_pair - 1, best_pair):
        in_bounds = (neighbour >= 0) & (neighbour < ranks.shape[1])
        row, col = rows[in_bounds], neighbour[in_bounds]
        ranks[row, col] = vocabulary.ranks(tokens[row, col], tokens[row, col + 1])
    return tokens, ranks


def _delete_in_rows(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    height, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(height, width - 1)


def _merge_long_word(vocabulary: Vocabulary, byte_tokens: np.ndarray) -> np.ndarray:
    """Apply BPE merges using a linked list and a min-heap, in the same order as for short words.

    A heap entry is stale once its pair's rank has changed.
    """
    tokens, end = byte_tokens.copy(), len(byte_tokens)
    ranks = [*vocabulary.ranks(tokens[:-1], tokens[1:]).tolist(), NO_MERGE]
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    active = np.ones(end, dtype=bool)
    heap = [(rank, left) for left, rank in enumerate(ranks) if rank != NO_MERGE]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        if not active[left] or ranks[left] != rank:
            continue
        right = next_pos[left]
        tokens[left], ranks[left], active[right] = (
            vocabulary.merged_ids[rank],
            NO_MERGE,
            False,
        )
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (prev_pos[left], left):
            if pos >= 0 and next_pos[pos] < end:
                ranks[pos] = int(vocabulary.ranks(tokens[pos], tokens[next_pos[pos]]))
                if ranks[pos] != NO_MERGE:
                    heapq.heappush(heap, (ranks[pos], pos))
    return tokens[active]


def _merge_with_library(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    tokenize = tokenizer.model.tokenize
    ids = array("I")
    offsets = array("q", [0])
    for word in words:
        ids.extend(
            [
                token.id
                for token in tokenize(
                    word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                )
            ]
        )
        offsets.append(len(ids))
    return build_binary_column(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


def _encode_batch(encoder: TextEncoder, texts: pa.Array) -> Columns:
    ids = encoder.encode(texts)
    return {"n_tokens": np.diff(unpack_token_ids(ids)[1]), "ids": ids}
