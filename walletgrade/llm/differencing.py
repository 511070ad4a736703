"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A window's total load and the indices of its items.
Window = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into at most ``num_windows`` windows of approximately equal load.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the lightest window of one with the heaviest of the other, until one remains. Empty
    windows are not stored, so the cost of a merge scales with the smaller partition.
    """
    heap = [(-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, first_max_load, first = heappop(heap)
        _, _, second_max_load, second = heappop(heap)
        merged, smaller = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        # The heaviest windows fill the other side's empty slots. Pair the rest in reverse order.
        overlap = range(len(merged) + len(smaller) - num_windows)
        left, right = [heappop(merged) for _ in overlap], [
            heappop(smaller) for _ in overlap
        ]
        combined = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left, reversed(right), strict=True)
        ]
        max_load = max(first_max_load, second_max_load)
        for window in smaller + combined:
            heappush(merged, window)
            max_load = max(max_load, window[0])
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heappush(heap, (min_load - max_load, tiebreaker, max_load, merged))
    return heap[0][3] if heap else []


def fit_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into balanced windows, raising the count from its lower bound until all fit."""
    if any(size > capacity for size in sizes):
        raise ValueError(f"an item is larger than the capacity of {capacity}")
    num_windows = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    while True:
        windows = partition_balanced(sizes, num_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return windows
        num_windows += -(-overflow // capacity)
