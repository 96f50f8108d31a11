"""Lower levels of the Gray-order index: a tree over a single shard of fingerprints."""

from collections.abc import Iterator

import numpy as np

from lectern.llm.arrays import interleave, reduce_ranges

_PAIR_BATCH_SIZE = 1 << 15


class GrayTree:
    """A binary tree over distinct fingerprints, built from their sorted Gray ranks.

    Each node covers the index range ``[low, high)``. ``ones`` masks the bits set in all of its
    fingerprints and ``zeros`` those set in none. Its children are ``child`` and ``child + 1``.
    """

    def __init__(self, ranks: np.ndarray):
        self.fingerprints = ranks ^ (ranks >> 1)
        lows = [np.array([0])]
        highs = [np.array([len(ranks)])]
        while (is_internal := highs[-1] - lows[-1] > 1).any():
            low = lows[-1][is_internal]
            high = highs[-1][is_internal]
            diff_bits = ranks[low] ^ ranks[high - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                diff_bits |= diff_bits >> shift
            split = np.searchsorted(ranks, ranks[high - 1] & ~(diff_bits >> 1))
            lows.append(interleave(low, split))
            highs.append(interleave(split, high))
        self.low = np.concatenate(lows)
        self.high = np.concatenate(highs)
        self.size = self.high - self.low
        self.child = 2 * np.cumsum(self.size > 1) - 1
        padded = np.append(self.fingerprints, np.uint64(0))
        self.ones = reduce_ranges(np.bitwise_and, padded, self.low, self.high)
        self.zeros = reduce_ranges(np.bitwise_and, ~padded, self.low, self.high)


def find_near_pairs(
    left: GrayTree, right: GrayTree, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (left, right) indices of fingerprints within ``max_distance``.

    Masks only gain bits with depth, so the distance between two nodes is a lower bound for their
    descendants. Node pairs that exceed ``max_distance`` are pruned.
    """
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        a, b = stack.pop()
        diff_bits = left.ones[a] & right.zeros[b] | left.zeros[a] & right.ones[b]
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        if left is right:
            is_candidate &= left.low[a] + 1 < right.high[b]
        a, b = a[is_candidate], b[is_candidate]
        left_size = left.size[a]
        right_size = right.size[b]
        is_leaf_pair = left_size + right_size == 2
        expand_right = left_size < right_size
        if is_leaf_pair.any():
            yield np.stack([left.low[a[is_leaf_pair]], right.low[b[is_leaf_pair]]])
        expand_left = ~(is_leaf_pair | expand_right)
        child_a = left.child[a[expand_left]]
        unexpanded_b = b[expand_left]
        unexpanded_a = a[expand_right]
        child_b = right.child[b[expand_right]]
        a = np.concatenate([child_a, child_a + 1, unexpanded_a, unexpanded_a])
        b = np.concatenate([unexpanded_b, unexpanded_b, child_b, child_b + 1])
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            stack.append(
                (
                    a[start : start + _PAIR_BATCH_SIZE],
                    b[start : start + _PAIR_BATCH_SIZE],
                )
            )


def find_spanning_links(
    left: GrayTree, right: GrayTree, max_distance: int
) -> np.ndarray:
    """Run union-find on near pairs and return a 2 x N array of (fingerprint, root) links."""
    right_offset = 0 if left is right else len(left.fingerprints)
    fingerprints = np.append(left.fingerprints[:right_offset], right.fingerprints)
    root = np.arange(len(fingerprints))
    for pairs in find_near_pairs(left, right, max_distance):
        pairs[1] += right_offset
        while np.ptp(pair_roots := root[pairs], axis=0).any():
            np.minimum.at(root, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return fingerprints[np.stack([non_roots, root[non_roots]])]
