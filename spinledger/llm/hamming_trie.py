"""Hamming-distance self-join of 64-bit values, using a dual traversal of a binary trie.

A sorted array is an implicit trie: each node is a range of values with a common bit prefix, and
its children are the subranges whose next bit is 0 and 1.
"""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 2**16


def find_close_pairs(
    values: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of values within Hamming distance `max_distance`, as two-row arrays.

    Each range between consecutive `bounds` is a separate trie and must be sorted and deduplicated.
    """
    cumulative_ones = np.zeros((64, len(values) + 1), np.int32)
    for bit in range(64):
        cumulative_ones[bit, 1:] = np.cumsum(values >> np.uint64(bit) & np.uint64(1))
    low, high = bounds[:-1], bounds[1:]
    stack = [(63, np.array([low, high, low, high, np.zeros_like(low)], np.int32))]
    while stack:
        bit, pairs = stack.pop()
        if bit < 0:
            yield pairs[[0, 2]]
            continue
        children = _expand_child_pairs(pairs, cumulative_ones[bit], max_distance)
        for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((bit - 1, children[:, start : start + _PAIR_BATCH_SIZE]))


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand each node pair into its child pairs. Mismatched branches add 1 to the distance."""
    a_low, a_high, b_low, b_high, distance = pairs
    a_split = a_high - (cumulative_ones[a_high] - cumulative_ones[a_low])
    b_split = b_high - (cumulative_ones[b_high] - cumulative_ones[b_low])
    children = np.hstack(
        [
            [a_low, a_split, b_low, b_split, distance],
            [a_split, a_high, b_split, b_high, distance],
            [a_low, a_split, b_split, b_high, distance + 1],
            [a_split, a_high, b_low, b_split, distance + 1],
        ]
    )
    a_low, a_high, b_low, b_high, distance = children
    both_nonempty = (a_low < a_high) & (b_low < b_high)
    # Drop symmetric duplicates and single values paired with themselves.
    is_ordered = a_low + 1 < b_high
    return children[:, both_nonempty & is_ordered & (distance <= max_distance)]


def find_component_roots(
    n_values: int, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Map each index to the smallest index in its connected component, using union-find."""
    parents = np.arange(n_values)
    for edges in edge_batches:
        while not np.array_equal(*(roots := parents[edges])):
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
    return parents
