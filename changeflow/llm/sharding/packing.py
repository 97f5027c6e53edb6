"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of the same size are interchangeable, and their best-fit bin remains the best fit until it is
full. They can therefore be placed in batches, so the running time depends on the number of distinct
sizes and bins rather than the number of items.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class Bin(NamedTuple):
    """A bin, ordered by its remaining capacity (``room``)."""

    room: int
    number: int


class Placement(NamedTuple):
    """An assignment of the next ``count`` items, in descending size order, to a bin."""

    bin: int
    count: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> Iterator[Placement]:
    """Assign items from ``(size, count)`` pairs to their best-fit bins, largest first.

    An item that fits in no bin opens a new one, even if the item exceeds the capacity. Once
    ``max_bins`` bins are open, it overfills the least-loaded bin instead.
    """
    bins, bin_count = BinTree(), 0
    for size, count in sorted(histogram, reverse=True):
        while count:
            best_bin = bins.pop_tightest(size)
            if best_bin is None and bin_count == max_bins:
                best_bin = bins.pop_tightest(bins.most_room())
            elif best_bin is None:
                best_bin = Bin(capacity, bin_count)
                bin_count = bin_count + 1
            placed_count = max(1, min(count, best_bin.room // size)) if size else count
            bins.add(Bin(best_bin.room - placed_count * size, best_bin.number))
            count -= placed_count
            yield Placement(best_bin.number, placed_count)


def compute_balanced_capacity(histogram: Histogram, bin_count: int) -> int:
    """Return the average load per bin, excluding oversized items that need their own bin."""
    remaining_size = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * bin_count <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        bin_count = bin_count - count
    return remaining_size // bin_count


@dataclass(slots=True)
class _Node:
    bin: Bin
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class BinTree:
    """A treap of bins: a binary search tree balanced by random priorities."""

    def __init__(self):
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, new_bin: Bin) -> None:
        """Insert a bin."""
        left, right = _split(self._root, new_bin)
        self._root = _join(
            _join(left, _Node(new_bin, self._priorities.random())), right
        )

    def pop_tightest(self, size: int) -> Bin | None:
        """Remove and return the fullest bin that fits ``size``, breaking ties by lowest number."""
        node, best = self._root, None
        while node:
            best, node = (
                (node.bin, node.left) if node.bin.room >= size else (best, node.right)
            )
        if best is not None:
            left, right = _split(self._root, best)
            self._root = _join(left, _split(right, Bin(best.room, best.number + 1))[1])
        return best

    def most_room(self) -> int:
        """Return the largest remaining capacity of any bin."""
        node = self._root
        while node.right:
            node = node.right
        return node.bin.room


def _split(node: _Node | None, pivot: Bin) -> tuple[_Node | None, _Node | None]:
    """Split a treap into bins less than ``pivot`` and bins greater than or equal to it."""
    if node is None:
        return None, None
    if node.bin < pivot:
        node.right, right = _split(node.right, pivot)
        return node, right
    left, node.left = _split(node.left, pivot)
    return left, node


def _join(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _join(left.right, right)
        return left
    right.left = _join(left, right.left)
    return right
