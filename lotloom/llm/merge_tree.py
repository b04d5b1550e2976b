"""Divide-and-conquer byte-pair encoding (BPE): encode each half of a string, then join the two encodings.

Two adjacent tokens are *stable* if encoding their bytes in isolation gives the same two tokens. A token list is the
encoding of its bytes if and only if every adjacent pair is stable. To see why, consider the first merge that crosses a
token boundary: up to that point, the merges inside the two adjacent tokens ran in the same order as they would for
that pair in isolation, so encoding the pair alone would also cross the boundary.

A join therefore only re-encodes a window around the boundary between the halves. Once the pairs at both edges of the
window are stable, the tokens outside it are guaranteed not to change.
"""

from array import array
from collections.abc import Mapping
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotloom.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges

Tokens = tuple[bytes, ...]

# Limit the number and length of cached strings, which bounds each cache at about 40 MB.
_MAX_CACHE_ENTRIES = 1 << 17
_MAX_CACHED_STRING_BYTES = 32


class MergeTree:
    """BPE encoder for the given merge ``ranks``. Short halves and windows recur across words, so they are cached."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {token: token for token in ranks}
        self._short_half = lru_cache(_MAX_CACHE_ENTRIES)(self.encode)
        self._short_window = lru_cache(_MAX_CACHE_ENTRIES)(self.merge)
        self._is_stable = lru_cache(_MAX_CACHE_ENTRIES)(
            lambda *pair: self._window(b"".join(pair)) == pair
        )

    def encode(self, data: bytes) -> Tokens:
        """Recursively encode each half, down to single bytes, and join the results."""
        if len(data) < 2:
            return self.merge(data)
        encode_half = (
            self._short_half
            if len(data) <= 2 * _MAX_CACHED_STRING_BYTES
            else self.encode
        )
        middle = len(data) // 2
        left_bytes = data[:middle]
        right_bytes = data[middle:]
        left_tokens = encode_half(left_bytes)
        return self.join(
            left_tokens,
            left_tokens if right_bytes == left_bytes else encode_half(right_bytes),
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Encode the concatenation of two encoded strings, doubling the window on each side until it is stable."""
        if not left or not right or self._is_stable(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            window = self._window(b"".join(left[-n_left:] + right[:n_right]))
            left_stable = n_left >= len(left) or self._is_stable(
                left[-n_left - 1], window[0]
            )
            right_stable = n_right >= len(right) or self._is_stable(
                window[-1], right[n_right]
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def merge(self, data: bytes) -> Tokens:
        """Encode a window by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties."""
        size, heap = len(data), []
        # Linked list indexed by token start: the token's end (0 once merged away) and the previous token's start.
        ends = array("i", range(1, size + 1))
        prev_starts = array("i", range(-1, size))

        def get_merge_key(start: int) -> int | None:
            """Pack the rank and position of merging the token at ``start`` with the next into one sortable integer."""
            rank = (
                self._ranks.get(data[start : ends[ends[start]]])
                if start >= 0 and 0 < ends[start] < size
                else None
            )
            return None if rank is None else rank * size + start

        changed_starts = range(size - 1)
        while changed_starts or heap:
            for merge_key in map(get_merge_key, changed_starts):
                if merge_key is not None:
                    heappush(heap, merge_key)
            changed_starts = ()
            # A heap entry is stale if either of its tokens has been merged since it was pushed.
            if heap and (min_key := heappop(heap)) == get_merge_key(
                start := min_key % size
            ):
                middle = ends[start]
                ends[start], ends[middle] = ends[middle], 0
                prev_starts[ends[start]], changed_starts = start, (
                    prev_starts[start],
                    start,
                )
        return tuple(
            [self._tokens[data[start:end]] for start, end in enumerate(ends) if end]
        )

    def _window(self, data: bytes) -> Tokens:
        return (
            self._short_window(data)
            if len(data) <= _MAX_CACHED_STRING_BYTES
            else self.merge(data)
        )


def tree_concat(nodes: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each row of a ragged array of byte strings by pairwise tree reduction. A null makes its row null."""
    sizes = np.diff(offsets)
    while (sizes != 1).any():
        sizes = np.maximum((sizes + 1) // 2, 1)
        pair_starts = np.repeat(offsets[:-1], sizes) + 2 * concat_ranges(0, sizes)
        nodes = pc.binary_join(
            to_list_array(nodes, np.append(pair_starts, offsets[-1])), b""
        )
        offsets = lengths_to_offsets(sizes)
    return nodes
