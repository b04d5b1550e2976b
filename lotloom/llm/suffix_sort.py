"""Sorts and compares the suffixes of one bucket. Each string is a start offset and a length in a shared byte array."""

import numpy as np

from lotloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sliding_machine_words,
)

# A sort key packs seven bytes and the count of valid ones, to distinguish the end of a string from a zero byte.
_KEY_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_KEY_BYTES + 1)], np.uint64
)


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the strings, using Bentley and Sedgewick's multikey quicksort.

    Each partition is split three ways on one key of a random pivot, and only the strings equal to it advance to the
    next key. All partitions at the same recursion level are split in one vectorized step.
    """
    words = sliding_machine_words(data, ">u8")
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    first = np.array([0])
    size = np.array([len(starts)])
    depth = np.array([0])
    while (unsorted := size > 1).any():
        first = first[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        offsets = lengths_to_offsets(size)
        positions = concat_ranges(first, size)
        partition = offsets_to_row_indices(offsets)
        string_ids = order[positions]
        key_lengths = np.minimum(lengths[string_ids] - depth[partition], _KEY_BYTES)
        keys = words[starts[string_ids] + depth[partition]] & _HIGH_BYTE_MASKS[
            key_lengths
        ] | key_lengths.astype(np.uint64)
        pivots = offsets[:-1] + rng.integers(size)
        pivot_keys = keys[pivots][partition]
        subpartition = 3 * partition + (keys >= pivot_keys) + (keys > pivot_keys)
        order[positions] = string_ids[np.argsort(subpartition, kind="stable")]

        size = np.bincount(subpartition, minlength=3 * len(first)).reshape(-1, 3)
        first = (first[:, None] + size.cumsum(axis=1) - size).ravel()
        size[key_lengths[pivots] < _KEY_BYTES, 1] = 0
        size = size.ravel()
        depth = (depth[:, None] + [0, _KEY_BYTES, 0]).ravel()
    return order


def compute_lcp_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the byte length of each string's longest common prefix (LCP) with the previous one; 0 for the first."""
    words = sliding_machine_words(data)
    lcp = np.zeros(len(starts), np.int64)
    max_lcp = np.minimum(lengths, np.roll(lengths, 1))
    active = np.arange(1, len(starts))
    while len(active):
        difference = (
            words[starts[active] + lcp[active]]
            ^ words[starts[active - 1] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~difference & (difference - 1)) // 8
        active = active[(difference == 0) & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)


def compute_match_extents(
    data: np.ndarray,
    anchors: np.ndarray,
    bytes_before: np.ndarray,
    bytes_after: np.ndarray,
    prefix_bytes: int,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far each anchor's matches of at least ``min_bytes`` with other anchors extend backward and forward.

    Each anchor has ``bytes_before`` bytes of preceding context and a suffix of ``bytes_after`` bytes. A match must
    include the first ``prefix_bytes`` bytes of the suffix. Both extents are 0 for an anchor with no match.

    Suffixes that share a prefix are contiguous in suffix order. Within such a run, the longest backward match is
    with a neighbor in the sort order of the reversed contexts. Each run therefore compares only those
    neighbors, and is then split where its suffixes first differ.
    """
    backward, forward = np.zeros((2, len(anchors)), np.int64)
    active = multikey_quicksort(data, anchors, bytes_after)
    forward_lcp = compute_lcp_array(data, anchors[active], bytes_after[active])
    forward_lcp[forward_lcp < prefix_bytes] = 0
    active = active[_shared_prefix_mask(forward_lcp)]
    forward_lcp = forward_lcp[_shared_prefix_mask(forward_lcp)]

    reversed_data = data[::-1]
    starts = len(data) - anchors[active]
    lengths = bytes_before[active]
    backward_order = multikey_quicksort(reversed_data, starts, lengths)
    backward_lcp_table = _build_sparse_table(
        compute_lcp_array(
            reversed_data, starts[backward_order], lengths[backward_order]
        )
    )
    rank = np.argsort(backward_order)

    while len(active):
        run_ids = np.cumsum(forward_lcp == 0) - 1
        non_first = np.flatnonzero(forward_lcp)
        run_lcp = np.minimum.reduceat(
            np.where(forward_lcp, forward_lcp, len(data)),
            np.flatnonzero(forward_lcp == 0),
        )[run_ids]
        by_rank = np.lexsort((rank, run_ids))
        left = by_rank[non_first - 1]
        right = by_rank[non_first]
        backward_lcp = _query_range_minima(
            backward_lcp_table, rank[left] + 1, rank[right] + 1
        )
        is_match = backward_lcp + run_lcp[non_first] >= min_bytes
        for side in (left[is_match], right[is_match]):
            np.maximum.at(backward, active[side], backward_lcp[is_match])
            np.maximum.at(forward, active[side], run_lcp[side])
        forward_lcp[forward_lcp == run_lcp] = 0
        remaining = _shared_prefix_mask(forward_lcp)
        active = active[remaining]
        forward_lcp = forward_lcp[remaining]
        rank = rank[remaining]
    return backward, forward


def _shared_prefix_mask(lcp: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted strings that share a prefix with the previous or next string."""
    return (lcp > 0) | (np.roll(lcp, -1) > 0)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum query table. Row ``k`` holds the minimum of the ``2 ** k`` values starting at each index."""
    table = [values.astype(np.int32)]
    while (width := 1 << len(table) - 1) < len(values):
        table.append(np.minimum(table[-1], np.roll(table[-1], -width)))
    return np.array(table)


def _query_range_minima(
    table: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    level = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[level, starts], table[level, ends - (1 << level)])
