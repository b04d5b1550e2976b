"""Compact document fingerprints for estimating the Jaccard similarity of word shingles.

Uses one-permutation MinHash (Li, Owen and Zhang): each shingle is hashed once, the hash selects a bin, and each bin
keeps its minimum hash. An empty bin probes the others in its own random order and copies the first non-empty one
(Shrivastava's optimal densification). Only the lowest bits of each bin are stored (b-bit MinHash, Li and König).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from lotloom.llm.arrays import (
    to_list_array,
    splitmix64,
    offsets_to_row_indices,
    iter_text_chunks,
)
from lotloom.llm.shingles import hash_shingles, hash_words

_CHUNK_BYTES = 512 << 10
_EMPTY_BIN = np.iinfo(np.uint64).max


class MinHashConfig(NamedTuple):
    """MinHash parameters. Fingerprints are comparable only if they were built with the same configuration.

    The default uses 128 bytes per fingerprint, and its estimates have a standard error of at most 0.034.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5


def add_fingerprints(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add each text's fingerprint as ``output_column``, overwriting any existing column of that name.

    Other columns and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(output_column, fingerprint(text_column, config))


def fingerprint(text: Column | str, config: MinHashConfig = MinHashConfig()) -> Column:
    """Compute a full text's fingerprint as an array of 64-bit words. It depends only on the text and needs no shuffle.

    A text shorter than one shingle is treated as a single shingle. So are null texts and texts with no words, which
    all get the same fingerprint.
    """
    if min(config) < 1 or 32 % config.bits or config.bins * config.bits % 64:
        raise ValueError(
            "bits must divide 32, and the bins must fill whole 64-bit words"
        )

    @arrow_udf("array<bigint>")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        probes = np.argsort(
            splitmix64(np.arange(1, config.bins**2 + 1, dtype=np.uint64)).reshape(
                config.bins, -1
            ),
            axis=0,
        )
        chunk_minima = (
            _compute_bin_minima(chunk, config)
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [
                _pack_bits(_densify(minima, probes), config.bits)
                for minima in chunk_minima
            ]
        )

    return compute_minhash(text)


def estimate_jaccard(
    left: Column | str, right: Column | str, config: MinHashConfig = MinHashConfig()
) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, of two fingerprints. Return null if either is null.

    The estimate is corrected for chance collisions in the few bits stored per bin.
    """
    low_bit_mask = sum(1 << offset for offset in range(0, 64, config.bits))

    def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
        difference = left_word.bitwiseXOR(right_word)
        for step in range(config.bits.bit_length() - 1):
            difference = difference.bitwiseOR(shiftrightunsigned(difference, 1 << step))
        return bit_count(
            difference.bitwiseAND(low_bit_mask) if config.bits > 1 else difference
        )

    n_mismatches = aggregate(
        zip_with(left, right, count_mismatched_bins),
        lit(0),
        lambda total, count: total + count,
    )
    estimate = 1 - n_mismatches / (config.bins * (1 - 0.5**config.bits))
    return when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _compute_bin_minima(texts: pa.Array, config: MinHashConfig) -> np.ndarray:
    hashes, offsets = hash_shingles(*hash_words(texts), config.shingle_words)
    minima = np.full((len(texts), config.bins), _EMPTY_BIN, np.uint64)
    bins = ((hashes >> 32) * config.bins >> 32).view(np.int64)
    np.minimum.at(
        minima.ravel(), offsets_to_row_indices(offsets) * config.bins + bins, hashes
    )
    minima[np.diff(offsets) == 0, 0] = 0
    return minima


def _densify(minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Fill the empty bins. Row ``t`` of ``probes`` gives the bin that each bin probes on attempt ``t``."""
    filled, n_bins = minima.copy(), minima.shape[1]
    empty_indices = np.flatnonzero(minima == _EMPTY_BIN)
    bins = empty_indices % n_bins
    for probe_bins in probes:
        if not len(empty_indices):
            break
        filled.ravel()[empty_indices] = probed_values = minima.ravel()[
            empty_indices - bins + probe_bins[bins]
        ]
        empty_indices = empty_indices[probed_values == _EMPTY_BIN]
        bins = bins[probed_values == _EMPTY_BIN]
    # Rehash with a per-bin salt so that bins copying the same value do not have correlated chance collisions.
    return splitmix64(filled + splitmix64(np.arange(1, n_bins + 1, dtype=np.uint64)))


def _pack_bits(values: np.ndarray, bits: int) -> pa.Array:
    low_bits = (values & (1 << bits) - 1).reshape(len(values), -1, 64 // bits)
    words = np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, bits, dtype=np.uint64), axis=2
    ).view(np.int64)
    return to_list_array(words.ravel(), np.arange(len(words) + 1) * words.shape[1])
