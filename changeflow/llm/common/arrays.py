"""Utilities for ragged arrays: variable-length sequences concatenated in a flat NumPy array.

Sequence ``i`` occupies ``offsets[i]:offsets[i + 1]``; ``i`` is those positions' *sequence ID*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# An odd multiplier that spreads consecutive integers over all 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence ID of each position in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_rows_by_group(
    matrix: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``matrix`` by group ID, returning ``num_groups`` rows."""
    sums = np.empty((num_groups, matrix.shape[1]), matrix.dtype)
    for column, values in enumerate(matrix.T):
        sums[:, column] = np.bincount(group_ids, values, num_groups)
    return sums


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. Oversized items are yielded alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class Windows(NamedTuple):
    """Sliding windows, stored as sequence IDs (``owners``), start offsets and lengths."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, offsets: np.ndarray, width: int, stride: int) -> "Windows":
        """Build windows covering every position. A sequence's last window is aligned to its end."""
        lengths = np.diff(offsets)
        max_starts = np.maximum(lengths - width, 0)
        counts = np.where(lengths > 0, 1 + -(-max_starts // stride), 0)
        seq_ids = lengths_to_sequence_ids(counts)
        starts = offsets[seq_ids] + np.minimum(
            ranges(0, counts) * stride, max_starts[seq_ids]
        )
        return cls(seq_ids, starts, np.minimum(lengths, width)[seq_ids])

    def take(self, selection: np.ndarray | slice) -> "Windows":
        """Select windows by index array, boolean mask or slice."""
        return Windows(*(values[selection] for values in self))
