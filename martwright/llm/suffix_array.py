"""Find token n-grams repeated across pages using a suffix array."""

import numpy as np

from martwright.llm.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative ``tokens`` and a mask of where each distinct prefix starts in it.

    Uses prefix doubling to sort suffixes by their first ``depth`` tokens, then by position. This is enough
    to find longer repeats too, since each is a chain of overlapping repeats of that length.
    """
    keys, prefix_length = tokens.astype(np.int64), 1
    while prefix_length < depth:
        ranks = (
            keys + 1
            if prefix_length == 1
            else np.unique(keys, return_inverse=True)[1] + 1
        )
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max() + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step
    suffixes = np.argsort(keys, kind="stable")
    return suffixes, run_start_mask(keys[suffixes])


def find_repeated_ngrams(
    tokens: np.ndarray, page_indices: np.ndarray, ngram_size: int, min_pages: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first offset and page count of each n-gram found in at least ``min_pages`` distinct pages.

    ``page_indices`` holds the page of each token, in ascending order. Each page must end with a unique
    sentinel token so that repeats cannot cross page boundaries.
    """
    suffixes, is_new_ngram = build_suffix_array(tokens, ngram_size)
    page_counts = np.bincount(
        np.cumsum(is_new_ngram)[is_new_ngram | run_start_mask(page_indices[suffixes])]
    )[1:]
    return (
        suffixes[is_new_ngram][page_counts >= min_pages],
        page_counts[page_counts >= min_pages],
    )
