"""Finding where two large tables differ without shuffling the rows in which they agree.

The keys that share a prefix form a range, and ranges of ever longer prefixes form a tree. A range's digest is the sum
of its rows' hashes, so it depends on no order and every task can add up its own share before anything is shuffled.
The tree is descended level by level, and only into the ranges whose digests differ.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    least,
    left,
    lit,
    sequence,
    shiftleft,
    shiftright,
    substring,
    try_sum,
    xxhash64,
)

from lotloom.storage import materialize

_MAX_PREFIX_LENGTH = 64
_MIN_FAN_OUT = 8


def prune_matching_ranges(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    leaf_rows: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Both tables without the key ranges in which they hold the same rows equally often.

    All rows of a key stay or go together, so any comparison by key gives the same on the narrowed tables. The smallest
    ranges hold about ``leaf_rows`` rows. Null equals null. A range that differs is missed with a chance of about one
    in 2**64. The tables are read more than once, so they should be stored ones.
    """
    path = concat_ws("\x1f", *(col(key).cast("string") for key in keys))
    # The hash passes over nulls, so without the flags a value could move to the next column unseen.
    row_hash = xxhash64(
        *(term for name in [*keys, *compared] for term in (isnull(name), col(name)))
    )
    # One table's hashes are added and the other's taken away, in two halves so that the sums have room to grow.
    high, low = (
        try_sum(shiftright(half, 32) * col("sign"))
        for half in ("hash", shiftleft("hash", 32))
    )
    agrees = (high.eqNullSafe(0) & low.eqNullSafe(0)).alias("agrees")

    signed = (
        rows.select(path, row_hash, lit(sign)) for rows, sign in ((old, 1), (new, -1))
    )
    hashes = materialize(DataFrame.union(*signed).toDF("path", "hash", "sign"))
    for length in _compute_prefix_lengths(hashes.filter("sign > 0"), leaf_rows):
        ranges = hashes.groupBy(substring("path", 1, length).alias("_range"))
        # Stored, the differing ranges have a true size: as long as they are few they are broadcast.
        differing = materialize(ranges.agg(agrees).filter("NOT agrees").drop("agrees"))
        hashes = hashes.join(
            differing, substring("path", 1, length) == col("_range"), "left_semi"
        )
        is_inside = substring(path, 1, length) == col("_range")
        old, new = old.join(differing, is_inside, "left_semi"), new.join(
            differing, is_inside, "left_semi"
        )
    return old, new


def _compute_prefix_lengths(hashes: DataFrame, leaf_rows: int) -> list[int]:
    """The prefix lengths of the tree, from the top. Each level is a pass, so the fan-out grows towards the root."""
    lengths = sequence(lit(0), least(F.length("path"), lit(_MAX_PREFIX_LENGTH)))
    prefixes = hashes.select("path", explode(lengths).alias("length")).groupBy("length")
    counted = sorted(
        prefixes.agg(
            count("*"), approx_count_distinct(left("path", "length"), 0.1)
        ).collect()
    )
    n_ranges = list(accumulate((max(distinct, 1) for _, _, distinct in counted), max))

    levels, least_size = [], leaf_rows
    for length in reversed(range(1, len(counted))):
        if (
            n_ranges[length] > 1
            and (size := counted[0][1] / n_ranges[length]) >= least_size
        ):
            levels.insert(0, length)
            least_size = size * max(_MIN_FAN_OUT, size / leaf_rows)
    return levels
