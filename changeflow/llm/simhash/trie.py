"""Hamming-distance self-join over a single task's fingerprints, using binary tries.

The tries are path-compressed, so each node represents the common prefix of its fingerprints. The
join traverses pairs of nodes and prunes a pair as soon as its prefixes exceed the distance limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum node pairs expanded per batch. The traversal is depth-first, so this bounds memory usage.
_PAIRS_PER_BATCH = 32_768


@dataclass(frozen=True)
class Tries:
    """Node arrays for multiple tries. An internal node's children are ``child`` and ``child + 1``.

    A node's prefix is ``value`` with ``open_bits`` masked out. ``row`` is the index of its smallest
    fingerprint.
    """

    row: np.ndarray
    value: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, starts: np.ndarray) -> "Tries":
        """Build one trie per run of distinct, ascending values, level by level."""
        low = starts
        high = np.append(starts[1:], len(values))
        levels, node_count = [], 0
        while len(low):
            suffix_mask = _smear_bits_right(values[low] ^ values[high - 1])
            is_internal = suffix_mask != 0
            node_count += len(low)
            levels.append(
                (
                    low,
                    values[low],
                    suffix_mask,
                    node_count + 2 * (np.cumsum(is_internal) - 1),
                )
            )
            low, high = low[is_internal], high[is_internal]
            middle = _first_above(
                values, values[low] | (suffix_mask[is_internal] >> 1), low, high
            )
            low = np.column_stack([low, middle])
            high = np.column_stack([middle, high])
            low, high = low.ravel(), high.ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of all pairs in the same trie within ``max_distance`` bits."""
        # Any two fingerprints diverge at exactly one node.
        left_children = self.child[self.open_bits != 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            mask_a = self.open_bits[a]
            mask_b = self.open_bits[b]
            suffix_mask = mask_a | mask_b
            is_candidate = (
                np.bitwise_count((self.value[a] ^ self.value[b]) & ~suffix_mask)
                <= max_distance
            )
            if (is_match := is_candidate & (suffix_mask == 0)).any():
                yield self.row[a[is_match]], self.row[b[is_match]]
            if (should_expand := is_candidate & ~is_match).any():
                split_a = mask_a >= mask_b
                child = self.child[np.where(split_a, a, b)[should_expand]]
                other = np.where(split_a, b, a)
                stack.append(
                    (
                        np.concatenate([child, child + 1]),
                        np.tile(other[should_expand], 2),
                    )
                )


def link_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return, for each row, the lowest row index in its connected component within its bucket.

    Matching pairs are merged with union-find as they are found, so memory usage stays linear in
    the number of rows even for dense clusters.
    """
    order = np.lexsort((fingerprints, buckets))
    starts = np.unique(buckets[order], return_index=True)[1]
    roots = np.arange(len(order))
    for a, b in Tries.of(fingerprints[order], starts).close_pairs(max_distance):
        a, b = order[a], order[b]
        while (roots_differ := roots[a] != roots[b]).any():
            a = roots[a[roots_differ]]
            b = roots[b[roots_differ]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | (bits >> shift)
    return bits


def _first_above(
    values: np.ndarray, limits: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Binary search each range ``low:high`` for the index of the first value above its limit.

    The last value in each range must exceed the limit.
    """
    high = high - 1
    while (low < high).any():
        middle = (low + high) // 2
        is_above = values[middle] > limits
        low = np.where(is_above, low, middle + 1)
        high = np.where(is_above, middle, high)
    return low
