"""Word shingling, Order MinHash signatures and pairwise alignment of shingle sequences."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    hash_ngrams,
    hash_strings,
    positions_in_runs,
    mix64,
)

SHINGLE_DTYPE = np.dtype("<u8")

_INITIAL_BAND_WIDTH = 16
_MAX_HASHES_PER_BATCH = 2**20
_EPSILON = 1e-9


def compute_shingle_sequences(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Hash each text's lowercased word n-grams. A text shorter than ``shingle_size`` words is one shingle."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    hashes = hash_strings(words.flatten().dictionary_encode())
    return [
        hash_ngrams(text_hashes, shingle_size)
        for text_hashes in np.split(hashes, words.offsets.to_numpy()[1:-1])
    ]


def unpack_shingles(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, SHINGLE_DTYPE) for packed in column.to_pylist()]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles are distinct."""
    order = np.argsort(shingles, kind="stable")
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[order] = positions_in_runs(shingles[order])
    return mix64(shingles + occurrence_indices * GOLDEN_GAMMA)


def compute_num_tables(
    similarity: float, samples: int, false_negative_rate: float
) -> int:
    """Return the number of LSH tables needed to meet ``false_negative_rate`` for texts of this similarity."""
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-(similarity**samples)))
        if similarity < 1
        else 1
    )


def order_min_hash(shingles: np.ndarray, tables: int, samples: int) -> np.ndarray:
    """Compute one signature per table from its ``samples`` lowest-hashing labelled shingles, in text order.

    Implements the Order MinHash sketch of Marçais et al. (Bioinformatics 2019). Two texts share a
    signature only if they contain those shingles in the same order.
    """
    labelled, samples = label_occurrences(shingles), min(samples, len(shingles))
    signatures = mix64(np.arange(1, tables + 1, dtype=np.uint64)) | 1
    batch_size = max(_MAX_HASHES_PER_BATCH // len(labelled), 1)
    min_hash_indices = [
        np.sort(
            np.argpartition(
                labelled * signatures[start : start + batch_size, None], samples - 1
            )[:, :samples]
        )
        for start in range(0, tables, batch_size)
    ]
    for sample in labelled[np.concatenate(min_hash_indices).T]:
        signatures = signatures * GOLDEN_GAMMA + sample
    return signatures.view(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether two sequences have an indel-only alignment with a match fraction of at least ``threshold``."""
    gap_budget = int(
        (len(left) + len(right)) * (1 - threshold) / (1 + threshold) + _EPSILON
    )
    # A shingle missing from the other sequence always costs a gap. Common prefixes and suffixes cost none.
    in_right = _isin_sorted(left, right)
    in_left = _isin_sorted(right, left)
    gap_budget -= np.count_nonzero(~in_right) + np.count_nonzero(~in_left)
    left, right = _trim_common_affixes(left[in_right], right[in_left])
    if abs(len(left) - len(right)) > gap_budget:
        return False
    band_width = min(abs(len(left) - len(right)) + _INITIAL_BAND_WIDTH, gap_budget)
    while banded_indel_distance(left, right, band_width) > gap_budget:
        if band_width == gap_budget:
            return False
        band_width = min(band_width * 8, gap_budget)
    return True


def banded_indel_distance(left: np.ndarray, right: np.ndarray, band_width: int) -> int:
    """Compute the indel distance within a diagonal band. The result is exact for distances up to ``band_width``."""
    left, right = sorted((left, right), key=len)
    lower_width = (band_width - len(right) + len(left)) // 2
    upper_width = (band_width + len(right) - len(left)) // 2
    # Longest common subsequence length between the processed prefix of ``left`` and each prefix of ``right``.
    lcs = np.zeros(len(right) + 1, np.int32)
    for row, shingle in enumerate(left):
        start = max(row - lower_width, 0)
        end = min(row + upper_width + 1, len(right))
        candidates = np.maximum(
            lcs[start:end] + (right[start:end] == shingle), lcs[start + 1 : end + 1]
        )
        np.maximum.accumulate(candidates, out=lcs[start + 1 : end + 1])
    return len(left) + len(right) - 2 * int(lcs[-1])


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(lookup.searchsorted(values), mode="clip") == values


def _trim_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in ("start", "end"):
        min_length = min(len(left), len(right))
        prefix_length = np.flatnonzero(left[:min_length] != right[:min_length]).min(
            initial=min_length
        )
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right
