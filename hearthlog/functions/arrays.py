"""NumPy building blocks for work inside a task."""

from collections.abc import Iterator

import numpy as np


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes total at most ``limit``. A larger item is a run of its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for all pairs."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def smallest_connected(n_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each node from 0 up, the smallest that the edges between ``one`` and ``other`` connect it to.

    Each pass hooks every root to its smallest neighbouring root and flattens the trees.
    """
    root = np.arange(n_nodes)
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(higher := root[root], root):
            root = higher
        one, other = root[one], root[other]
        one, other = one[one != other], other[one != other]
    return root
