"""Suffix arrays over integer tokens, built by prefix doubling (Manber and Myers, 1993)."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions sorted by their first ``depth`` tokens, and their interval ids.

    Suffixes share an interval id if their first ``depth`` tokens are equal. Sorting deeper would
    only reorder them within these intervals. Token values must be between 0 and ``len(tokens)``.
    """
    num_tokens = len(tokens)
    ranks, sorted_depth = tokens.astype(np.int64), 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (num_tokens + 2)
        keys[: max(num_tokens - step, 0)] += ranks[step:] + 1
        order = np.argsort(keys)
        intervals = np.cumsum(np.diff(keys[order], prepend=-1) > 0) - 1
        sorted_depth += step
        if sorted_depth >= depth:
            return order, intervals
        ranks[order] = intervals


def count_owners_per_ngram(
    tokens: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct owners of the n-gram of ``length`` tokens starting at each position.

    ``tokens`` is the concatenation of the owners' token streams, each ending in a unique sentinel.
    """
    order, intervals = suffix_array(tokens, length)
    is_repeated = np.bincount(intervals)[intervals] > 1
    starts = order[is_repeated]
    intervals = intervals[is_repeated]
    ngram_owner_pairs = np.unique(intervals * len(tokens) + owner_ids[starts])
    owner_counts = np.ones(len(tokens), np.int64)
    owner_counts[starts] = np.bincount(ngram_owner_pairs // len(tokens))[intervals]
    return owner_counts
