"""Signature trees over one task's token sets, and a dual-tree traversal that finds similar pairs."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lotloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 18


class Nodes(NamedTuple):
    """One level of a signature tree.

    ``tokens`` is a bitmap of the union of the sets under a node. ``settled`` has a bit for each other group in which
    all of those sets are already compared. ``smallest`` and ``largest`` are their minimum and maximum sizes.
    """

    tokens: np.ndarray
    settled: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Nodes":
        child_offsets = np.arange(0, len(self.tokens), _FAN_OUT)
        reducers = (np.bitwise_or, np.bitwise_and, np.minimum, np.maximum)
        return Nodes(
            *(
                reducer.reduceat(field, child_offsets)
                for reducer, field in zip(reducers, self)
            )
        )


def build_overlap_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, with one bit per value that occurs in at least two sets.

    The popcount of the AND of two bitmaps is therefore the exact intersection size. The values that split the sets
    most evenly come first, so sorting by the first word clusters similar sets.
    """
    _, value_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(counts > 1)
    bit_by_value = np.full(len(counts), -1)
    bit_by_value[
        shared[np.argsort(np.abs(2 * counts[shared] - len(sets)), kind="stable")]
    ] = np.arange(len(shared))
    rows = offsets_to_row_indices(lengths_to_offsets([len(values) for values in sets]))
    bits = bit_by_value[value_ids]
    rows, bits = rows[bits >= 0], bits[bits >= 0]
    bitmaps = np.zeros((len(sets), len(shared) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + bits // 64,
        np.uint64(1 << 63) >> (bits % 64).view(np.uint64),
    )
    return bitmaps


def find_similar_pairs(
    leaves: Nodes, left: np.ndarray, right: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``left`` and ``right`` leaves whose Jaccard similarity is at least ``percent / 100``.

    The two lists of leaves must be disjoint or identical; a self-join returns each pair once. Both trees are
    traversed together, and a node pair is pruned when the upper bound on its overlap is too small.
    """
    is_self_join = np.array_equal(left, right)
    left, right = (
        side[np.lexsort((leaves.smallest[side], leaves.tokens[side, 0]))]
        for side in (left, right)
    )
    levels = [[Nodes(*(field[side] for field in leaves)) for side in (left, right)]]
    while max(len(nodes.tokens) for nodes in levels[-1]) > _FAN_OUT:
        levels.append([nodes.parents() for nodes in levels[-1]])

    left_idx = right_idx = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for left_nodes, right_nodes in reversed(levels):
        left_idx, right_idx = (
            left_idx[:, None] * _FAN_OUT + left_child,
            right_idx[:, None] * _FAN_OUT + right_child,
        )
        is_valid = (left_idx < len(left_nodes.tokens)) & (
            right_idx < len(right_nodes.tokens)
        )
        if is_self_join:
            is_valid &= left_idx <= right_idx
        left_idx, right_idx = left_idx[is_valid], right_idx[is_valid]
        is_candidate, batch_size = np.zeros(len(left_idx), bool), max(
            1, _WORDS_PER_BATCH // leaves.tokens.shape[1]
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left_idx), batch_size)
        ):
            is_candidate[batch] = _may_link(
                left_nodes, left_idx[batch], right_nodes, right_idx[batch], percent
            )
        left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
    left_idx, right_idx = left[left_idx], right[right_idx]
    return left_idx[left_idx != right_idx], right_idx[left_idx != right_idx]


def _may_link(
    these: Nodes, ones: np.ndarray, those: Nodes, others: np.ndarray, percent: int
) -> np.ndarray:
    """Check which node pairs may contain similar sets that are not compared elsewhere. Exact for pairs of leaves."""
    overlap = np.bitwise_count(these.tokens[ones] & those.tokens[others]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(
        overlap, np.minimum(these.largest[ones], those.largest[others])
    )
    union = (
        np.maximum(these.smallest[ones], overlap)
        + np.maximum(those.smallest[others], overlap)
        - overlap
    )
    return (100 * overlap >= percent * union) & ~(
        these.settled[ones] & those.settled[others]
    ).any(axis=1)
