"""Compact windows, interval joins and exact Jaccard similarity of aligned subsequences.

In the Cartesian tree of a text's token hashes, a node's subtree spans all subsequences whose
min-hash is that node. This compact window represents quadratically many subsequences, and a text of
n tokens has only about 2n / w windows at least w tokens wide (Peng, Wang and Deng, "Near-duplicate
sequence search at scale for large language model memorization evaluation", 2023).
"""

import numpy as np

from lectern.llm.arrays import interleave, reduce_ranges, run_starts

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# Golden ratio hashing breaks ties evenly, which keeps trees shallow even for repetitive texts.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def tie_breakers(positions: np.ndarray) -> np.ndarray:
    """Compute tie-breakers for equal hashes from each token's position in its text."""
    return positions.view(np.uint64) * np.uint64(_HASH_MULTIPLIER) & _LOW_32_BITS_MASK


def find_compact_windows(
    hashes: np.ndarray,
    tie_keys: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    min_width: int,
) -> np.ndarray:
    """Find the Cartesian tree nodes that span at least ``min_width`` tokens.

    All texts are processed together, level by level. Text ``i`` has ``sizes[i]`` tokens starting at
    ``starts[i]``. Returns four rows: the text index and, relative to that text, the window's start,
    the position of its minimum hash, and its exclusive end.
    """
    keys = np.append(hashes & ~_LOW_32_BITS_MASK | tie_keys, _LOW_32_BITS_MASK)
    text_idx = np.arange(len(starts))
    low = np.zeros_like(starts)
    high = sizes
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide := high - low >= min_width).any():
        text_idx = text_idx[is_wide]
        low = low[is_wide]
        high = high[is_wide]
        min_keys = reduce_ranges(
            np.minimum, keys, starts[text_idx] + low, starts[text_idx] + high
        )
        min_pos = (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_BITS_MASK
        ).view(np.int64)
        levels.append(np.stack([text_idx, low, min_pos, high]))
        text_idx = text_idx.repeat(2)
        low = interleave(low, min_pos + 1)
        high = interleave(min_pos, high)
    return np.concatenate(levels, axis=1)


def join_overlapping_intervals(
    hash_ids: np.ndarray, first: np.ndarray, last: np.ndarray, n_hashes: int
):
    """Join closed intervals across hash functions. Intervals of the same function never overlap.

    Returns a matrix with one row per hash function and one column per distinct start position.
    Each entry is the index of the interval covering that position, or -1 if there is none.
    """
    order = np.argsort(first)
    starts = first[order][run_starts(first[order])]
    covering = np.full((n_hashes, len(starts)), -1)
    for hash_id, row in enumerate(covering):
        indices = order[hash_ids[order] == hash_id]
        if len(indices):
            latest = indices[
                np.maximum(np.searchsorted(first[indices], starts, "right") - 1, 0)
            ]
            row[:] = np.where(
                (first[latest] <= starts) & (starts <= last[latest]), latest, -1
            )
    return covering


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int):
    """Compute the sliding-window Jaccard similarity of two equal-length token sequences.

    Returns the similarity of the ``width``-token windows starting at each position, and a mask of
    the tokens in ``left`` that occur anywhere in ``right``.
    """
    tokens = interleave(left, right)
    order = np.argsort(tokens, kind="stable")
    token_ids = np.cumsum(run_starts(tokens[order]))
    positions = order >> 1
    is_right = (order & 1).astype(bool)

    def count_distinct(selection: np.ndarray | slice) -> np.ndarray:
        """Count distinct tokens per window, skipping those whose previous occurrence is in it."""
        position = positions[selection]
        previous = np.where(run_starts(token_ids[selection]), -1, np.roll(position, 1))
        increments = np.bincount(
            np.maximum(previous, position - width) + 1, minlength=len(left) + 1
        )
        return np.cumsum(
            increments - np.bincount(position + 1, minlength=len(left) + 1)
        )[:-1]

    union_size = count_distinct(slice(None))
    occurs_in_right = np.zeros(len(tokens) + 1, bool)
    occurs_in_right[token_ids[is_right]] = True
    is_shared = np.empty(len(left), bool)
    is_shared[positions[~is_right]] = occurs_in_right[token_ids[~is_right]]
    return (
        count_distinct(is_right) + count_distinct(~is_right) - union_size
    ) / union_size, is_shared
