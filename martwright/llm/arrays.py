"""NumPy helpers for ragged arrays, which store a batch as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Token ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_strings(strings: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each dictionary-encoded string, hashing each distinct value only once."""
    distinct = strings.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        strings.indices.to_numpy()
    ]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive hashes. Input shorter than ``n`` is treated as a single n-gram."""
    n = min(n, len(hashes))
    combined = np.zeros(len(hashes) - n + 1, np.uint64)
    for offset in range(n):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + len(combined)]
    return mix64(combined)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its row. For example, lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's index within its run of equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(index * run_start_mask(values))


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row offsets of a string or binary column, which must have no nulls."""
    if not len(column):
        return np.empty(0, np.uint8), lengths_to_offsets([])
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the slices of ``values`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between consecutive ``offsets``."""
    data, part_offsets = get_bytes_and_offsets(parts)
    return build_binary_column(data, part_offsets[offsets])


def unpack_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of token ids and the row offsets into that array."""
    data, offsets = get_bytes_and_offsets(column)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
