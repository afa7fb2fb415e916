"""Canonical, length-limited Huffman codes for token ids, in blocks that decode independently."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import (
    TOKEN_ID_DTYPE,
    build_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    positions_in_rows,
    run_start_mask,
    unpack_token_ids,
)

# The decoder reads 32 bits from a byte boundary, of which up to seven belong to the previous code.
LONGEST_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's code length in the optimal prefix code limited to ``max_bits`` bits per code.

    Uses the package-merge algorithm of Larmore and Hirschberg (JACM 1990). When counts are tied, an
    earlier symbol never gets a shorter code than a later one. A single-symbol alphabet uses one bit.
    """
    if not 0 < max_bits <= LONGEST_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"max_bits must suffice for {len(counts)} symbols and be at most {LONGEST_CODE_BITS}."
        )
    count_order = np.argsort(counts, kind="stable")
    weights, is_symbol_by_level = counts[:0], []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([counts[count_order], packages])
        weight_order = np.argsort(items, kind="stable")
        weights = items[weight_order]
        is_symbol_by_level.append(weight_order < len(counts))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(counts) - 2, 0)
    for is_symbol in reversed(is_symbol_by_level):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[count_order[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return np.maximum(lengths, 1)


class Codebook:
    """Canonical Huffman codebook for the given code lengths, with codes assigned in order of length, then id.

    Each encoded row is byte-aligned. Its checkpoints are the bit offsets at which each block
    of ``block_tokens`` ids begins.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_tokens: int):
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype(TOKEN_ID_DTYPE)
        self.lengths = lengths[order].astype(np.uint8)
        self.block_tokens = block_tokens
        self._width = int(lengths.max(initial=1))
        # Decoding table entries per code: the number of maximum-length bit patterns with that code as a prefix.
        self._patterns = 1 << (self._width - self.lengths.astype(np.int64))

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding table mapping each token id to its code (left-aligned in 64 bits) and code length."""
        size = int(self.ids.max(initial=0)) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.uint8)
        codes[self.ids] = lengths_to_offsets(self._patterns)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        lengths[self.ids] = self.lengths
        return codes, lengths

    @cached_property
    def _by_pattern(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table mapping each bit pattern to the token id and length of its leading code."""
        return np.repeat(self.ids, self._patterns), np.repeat(
            self.lengths, self._patterns
        )

    def encode(self, packed_ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Encode rows of packed token ids, returning each row's bitstream and checkpoints."""
        ids, offsets = unpack_token_ids(packed_ids)
        codes, lengths = self._by_id
        token_counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(lengths[ids])
        byte_offsets = lengths_to_offsets(-(-np.diff(unpadded_offsets[offsets]) // 8))
        bit_positions = unpadded_offsets[:-1] + np.repeat(
            (byte_offsets * 8 - unpadded_offsets[offsets])[:-1], token_counts
        )

        # OR together the codes that start in the same 32-bit word. They may overflow into the next word.
        word_indices = bit_positions >> 5
        word_starts = np.flatnonzero(run_start_mask(word_indices))
        combined = np.bitwise_or.reduceat(
            codes[ids] >> (bit_positions & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[word_starts]] = combined >> 32
        words[word_indices[word_starts] + 1] |= combined.astype(np.uint32)

        block_counts = -(-token_counts // self.block_tokens)
        row_start = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            unpadded_offsets[
                row_start + positions_in_rows(block_counts) * self.block_tokens
            ]
            - unpadded_offsets[row_start]
        )
        bits = build_binary_column(words.astype(">u4").view(np.uint8), byte_offsets)
        return bits, pa.ListArray.from_arrays(
            lengths_to_offsets(block_counts), checkpoints
        )

    def decode(
        self, bits: pa.Array, checkpoints: pa.Array, token_counts: np.ndarray
    ) -> pa.Array:
        """Decode ``token_counts`` tokens per row into packed ids, starting at each row's first checkpoint.

        Decoding is vectorized across blocks, one token per block per step.
        """
        data, byte_offsets = get_bytes_and_offsets(bits)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        block_counts = -(-token_counts // self.block_tokens)
        bit_positions = (
            np.repeat(byte_offsets[:-1] * 8, block_counts)
            + checkpoints.flatten().to_numpy()
        )
        remaining = (
            np.repeat(token_counts, block_counts)
            - positions_in_rows(block_counts) * self.block_tokens
        )

        ids, lengths = self._by_pattern
        num_steps = min(self.block_tokens, int(token_counts.max(initial=0)))
        decoded = np.empty(token_counts.sum(), TOKEN_ID_DTYPE)
        block_order = np.argsort(-remaining, kind="stable")
        output_offsets = lengths_to_offsets(np.minimum(remaining, self.block_tokens))[
            block_order
        ]
        bit_positions = bit_positions[block_order]
        active_counts = np.searchsorted(-remaining[block_order], -np.arange(num_steps))
        for step, num_active in enumerate(active_counts):
            cursors = bit_positions[:num_active]
            patterns = (windows[cursors >> 3] >> (32 - self._width - (cursors & 7))) & (
                2**self._width - 1
            )
            decoded[output_offsets[:num_active] + step] = ids[patterns]
            cursors += lengths[patterns]
        return build_binary_column(decoded, lengths_to_offsets(token_counts))
