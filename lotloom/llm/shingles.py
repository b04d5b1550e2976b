"""Vectorized 64-bit hashing of words and word shingles, one chunk of texts at a time.

A word is a run of bytes other than ASCII whitespace. The letters A to Z are lowercased before hashing.
"""

import numpy as np
import pyarrow as pa

from lotloom.llm.arrays import (
    to_ragged_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    sliding_machine_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text and return its word hashes in order, as a ragged array."""
    data, offsets = to_ragged_bytes(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    blocks = sliding_machine_words(
        data + (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    )

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (blocks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    pos = np.repeat(starts[long_words], n_extra_blocks) + 8 * concat_ranges(
        1, n_extra_blocks
    )
    hashes[long_words] += np.add.reduceat(
        hash_blocks(pos, np.repeat(ends[long_words], n_extra_blocks) - pos),
        lengths_to_offsets(n_extra_blocks)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``shingle_size`` words per text. A shorter text has one shingle, or none if it has no words."""
    counts = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    rolling_hashes = padded.copy()
    for step in range(1, shingle_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes[:-step] += padded[step:]
    n_shingles = np.minimum(counts, np.maximum(counts - shingle_size + 1, 1))
    starts = offsets[:-1] + np.arange(len(counts)) * (shingle_size - 1)
    return splitmix64(
        rolling_hashes[concat_ranges(starts, n_shingles)]
    ), lengths_to_offsets(n_shingles)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each row of a ragged array, in ascending order."""
    values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
