"""Parquet data skipping for key lookups, using predicate pushdown.

Joining on the keys would still scan the whole table. ``build_key_filter`` instead builds literal predicates that are
pushed down to the scan, where Parquet checks them against row group and page min/max statistics and against Bloom
filters. ``write_sorted_with_bloom_filter`` writes files in which all three checks are selective.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, substring

from lotloom.operators.joins import semi_join

# Limits what is collected to the driver. Above this count, keys are grouped into progressively coarser buckets.
MAX_CELLS = 16_384

# Parquet can skip pages for equality predicates, but only row groups for IN lists.
_MAX_EQUALITY_KEYS = 128
_MAX_IN_LIST_KEYS = 2_048
_MAX_RANGES = 16

_PREFIX_LENGTHS = (16, 12, 8, 4, 2, 0)
_MEASURED_BYTES = 64

_Key = bytes | int


def write_sorted_with_bloom_filter(
    df: DataFrame, keys: Sequence[str], path: str, row_group_bytes: int = 16 << 20
) -> None:
    """Write Parquet files, each sorted by ``keys``, with small pages and a Bloom filter on the first key.

    There is no shuffle, so key ranges may overlap between files. Bloom filters let readers skip row groups without
    the requested keys, and sorting lets them skip pages in the remaining row groups.
    """
    options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": 2_000,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": row_group_bytes // 8,
        f"parquet.bloom.filter.enabled#{keys[0]}": True,
        f"parquet.bloom.filter.fpp#{keys[0]}": 0.0001,
        f"parquet.bloom.filter.candidates.number#{keys[0]}": 10,
    }
    df.sortWithinPartitions(*keys).write.options(**options).parquet(path)


def build_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every non-null value of ``key`` in ``keys_df``, with few false positives.

    Small key sets are matched exactly. Large ones are covered by ranges that exclude the widest gaps, so one old key
    among recent ones does not match everything in between. Only string, int and bigint keys are filtered.
    """
    if dict(keys_df.dtypes)[key] not in ("string", "int", "bigint"):
        return lit(True)
    buckets = _get_bucket_bounds(keys_df.select(key).dropna(), key)
    literals = (
        [_to_sql_literal(low) for low, _ in buckets]
        if all(low == high for low, high in buckets)
        else None
    )
    if literals is not None and len(literals) <= _MAX_EQUALITY_KEYS:
        return expr(" OR ".join(f"`{key}` = {value}" for value in literals) or "false")
    range_predicates = (
        f"`{key}` >= {_to_sql_literal(low)} AND `{key}` <= {_to_sql_literal(high)}"
        for low, high in _merge_buckets_into_ranges(buckets)
    )
    in_ranges = expr(" OR ".join(range_predicates))
    if literals is not None and len(literals) <= _MAX_IN_LIST_KEYS:
        return expr(f"`{key}` IN ({', '.join(literals)})") & in_ranges
    return in_ranges


def apply_key_filter(df: DataFrame, predicate: Column) -> DataFrame:
    """Apply a ``build_key_filter`` predicate, unless ``df`` reads from a JDBC source, whose collation may differ."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves().toString()
    return df if "JDBCRelation" in sources else df.filter(predicate)


def semi_join_with_pruning(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``semi_join`` on a stored table, with data skipping on the first key. ``keys_df`` is read twice."""
    return semi_join(
        apply_key_filter(df, build_key_filter(keys_df, keys[0])), keys_df, keys
    )


def _get_bucket_bounds(keys: DataFrame, key: str) -> list[tuple[_Key, _Key]]:
    """Return sorted (min, max) keys per bucket, at the finest granularity with at most ``MAX_CELLS`` non-empty buckets."""
    is_string = dict(keys.dtypes)[key] == "string"
    value = col(key).cast("binary" if is_string else "bigint")
    if is_string:
        bucket_exprs = iter([substring(key, 1, length) for length in _PREFIX_LENGTHS])
    else:
        bucket_exprs = iter([shiftright(value, bits) for bits in range(8, 64, 8)])
    buckets_df = keys.distinct().select(value.alias("low"), value.alias("high"))
    while len(bounds := buckets_df.limit(MAX_CELLS + 1).toArrow()) > MAX_CELLS:
        buckets_df = keys.groupBy(next(bucket_exprs)).agg(
            F.min(value).alias("low"), F.max(value).alias("high")
        )
    return sorted(zip(bounds["low"].to_pylist(), bounds["high"].to_pylist()))


def _merge_buckets_into_ranges(
    buckets: list[tuple[_Key, _Key]],
) -> list[tuple[_Key, _Key]]:
    def get_gap_before(index: int) -> int:
        return _position(buckets[index][0]) - _position(buckets[index - 1][1])

    starts = [
        0,
        *sorted(sorted(range(1, len(buckets)), key=get_gap_before)[1 - _MAX_RANGES :]),
    ]
    return [
        (buckets[start][0], buckets[stop - 1][1])
        for start, stop in zip(starts, [*starts[1:], len(buckets)])
    ]


def _position(key: _Key) -> int:
    return (
        key
        if isinstance(key, int)
        else int.from_bytes(key[:_MEASURED_BYTES].ljust(_MEASURED_BYTES, b"\0"))
    )


def _to_sql_literal(key: _Key) -> str:
    """Format a key as a SQL literal. Strings are hex-encoded to prevent SQL injection."""
    return str(key) if isinstance(key, int) else f"string(X'{key.hex()}')"
