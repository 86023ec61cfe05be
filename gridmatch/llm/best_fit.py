"""Best-fit-decreasing bin packing (Johnson, 1974) over a histogram of item sizes.

Each item goes to the bin with the least free space that still fits it. That bin remains the best
fit for the next item of the same size, so equal-sized items are placed in runs. The result matches
placing them one by one, but the cost depends on the number of sizes and bins rather than items.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from typing import NamedTuple

OpenBin = tuple[int, int]


class PackedRun(NamedTuple):
    """``count`` equal-sized items assigned to one bin, starting at index ``first`` of that size."""

    size: int
    first: int
    count: int
    bin: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackedRun]:
    """Pack items of positive size. Ties go to the older bin; an oversized item gets its own bin."""
    open_bins, num_bins = OpenBinTree(), 0
    for size in sorted(counts, reverse=True):
        num_placed = 0
        while num_placed < counts[size]:
            free_space, bin_id = open_bins.take_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            run = PackedRun(
                size,
                num_placed,
                min(counts[size] - num_placed, free_space // size),
                bin_id,
            )
            open_bins.put(free_space - run.count * size, bin_id)
            num_bins = max(num_bins, bin_id + 1)
            num_placed = num_placed + run.count
            yield run


def find_tight_capacity(counts: Mapping[int, int], max_bins: int) -> int:
    """Return a capacity that packs into at most ``max_bins`` bins while ``capacity - 1`` does not.

    The search starts at the average load per bin, excluding oversized items and their bins.
    """
    total_size = sum(size * count for size, count in counts.items())
    remaining_bins = max_bins
    for size in sorted(counts, reverse=True):
        if size * remaining_bins <= total_size:
            break
        total_size = total_size - size * counts[size]
        remaining_bins = remaining_bins - counts[size]

    def is_feasible(capacity: int) -> bool:
        return all(run.bin < max_bins for run in best_fit_decreasing(counts, capacity))

    low = max(-(-total_size // remaining_bins), 1)
    span = 0
    while not is_feasible(low + span):
        low, span = low + span + 1, 4 * span + 3
    return low + bisect_left(range(low, low + span), True, key=is_feasible)


class OpenBinTree:
    """AVL tree of open bins, keyed by ``(free_space, bin_id)``."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        """The tree height, which bounds the number of nodes an operation visits."""
        return _height(self._root)

    def put(self, free_space: int, bin_id: int) -> None:
        """Add a bin."""
        self._root = _insert(self._root, (free_space, bin_id))

    def take_tightest(self, size: int) -> OpenBin | None:
        """Remove and return the best-fit bin with at least ``size`` free space, or ``None``."""
        self._root, best_fit = _pop_ceiling(self._root, size)
        return best_fit


class _Node(NamedTuple):
    left: _Node | None
    key: OpenBin
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: OpenBin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rotate_left(node: _Node) -> _Node:
    return _make_node(
        _make_node(node.left, node.key, node.right.left),
        node.right.key,
        node.right.right,
    )


def _rotate_right(node: _Node) -> _Node:
    return _make_node(
        node.left.left, node.left.key, _make_node(node.left.right, node.key, node.right)
    )


def _rebalance(left: _Node | None, key: OpenBin, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        needs_double_rotation = _height(left.right) > _height(left.left)
        return _rotate_right(
            _make_node(
                _rotate_left(left) if needs_double_rotation else left, key, right
            )
        )
    if _height(right) > _height(left) + 1:
        needs_double_rotation = _height(right.left) > _height(right.right)
        return _rotate_left(
            _make_node(
                left, key, _rotate_right(right) if needs_double_rotation else right
            )
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: OpenBin) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, size: int) -> tuple[_Node | None, OpenBin | None]:
    if node is None:
        return None, None
    if node.key[0] < size:
        right, found = _pop_ceiling(node.right, size)
        return _rebalance(node.left, node.key, right), found
    left, found = _pop_ceiling(node.left, size)
    if found:
        return _rebalance(left, node.key, node.right), found
    right, successor = _pop_ceiling(node.right, size)
    return _rebalance(left, successor, right) if successor else left, node.key
