"""Deterministic unique IDs. They depend only on the input, so task retries and reruns produce the same IDs."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    length,
    lit,
    md5,
    pmod,
    raise_error,
    to_json,
    when,
    xxhash64,
)

from lotloom.functions.times import timestamp_ntz_lit, format_compact_timestamp
from lotloom.operators.ordered import row_number, apply_window_measures

BATCH_ID_DIGITS = 20
TRANSACTION_ID_DIGITS = 17

_ID_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S%f"
_MILLISECOND = timedelta(milliseconds=1)

# IDs are allocated per hash bucket (lane). Bucket counts affect the IDs, so they must not depend on cluster size.
_BATCH_LANES = 65_536
_TRANSACTION_LANES = 256


def content_hash_id(*columns: str) -> Column:
    """Hash ``columns`` into an ID for rows that need no ordering. Nulls and empty strings hash differently."""
    return md5(to_json(array(*(col(name).cast("string") for name in columns))))


def assign_batch_ids(
    batches: DataFrame,
    key: str,
    order_by: Sequence[str],
    run_ts: datetime,
    last_issued: str | None = None,
) -> DataFrame:
    """Assign each row a 20-digit ``batch_id``, starting from ``run_ts`` or after ``last_issued``, whichever is greater.

    Within a key, IDs increase with ``order_by``. All rows for a key hash to the same bucket, so each key should
    have few rows, such as one per day.
    """
    first_id = max(
        int(run_ts.strftime(_ID_TIMESTAMP_FORMAT)), int(last_issued or 0) + 1
    )
    bucket = pmod(xxhash64(key), lit(_BATCH_LANES))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(key, *order_by))
        .cast("bigint")
        - 1
    )
    batch_id = (
        lit(str(first_id)).cast("decimal(21,0)") + (row_index * _BATCH_LANES + bucket)
    ).cast("string")
    overflow_error = raise_error(
        lit(f"no {BATCH_ID_DIGITS}-digit batch id is left after {first_id - 1}")
    )
    return batches.withColumn(
        "batch_id",
        when(length(batch_id) == BATCH_ID_DIGITS, batch_id).otherwise(overflow_error),
    )


def assign_transaction_ids(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    run_ts: datetime,
    last_issued: str | None = None,
) -> DataFrame:
    """Assign each row a unique millisecond from ``run_ts`` onward, as ``send_ts`` and a 17-digit ``transaction_id``.

    Within a key, IDs increase with ``order_by``, and a key may have any number of rows. The ID space is limited, so
    IDs are allocated without gaps: keys are hashed into buckets, rows are numbered per bucket (``place_in_lane``),
    and each bucket starts where the previous one ends. ``rows`` is read more than once.
    """
    start_ts = run_ts + timedelta(microseconds=-run_ts.microsecond % 1000)
    if last_issued:
        start_ts = max(
            start_ts,
            datetime.strptime(last_issued, _ID_TIMESTAMP_FORMAT) + _MILLISECOND,
        )

    bucketed_df = rows.withColumn(
        "_lane", pmod(xxhash64(key), lit(_TRANSACTION_LANES)).cast("int")
    )
    bucket_sizes = dict(bucketed_df.groupBy("_lane").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(_TRANSACTION_LANES)), initial=0
    )
    bucket_offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_lane")]
    send_ts = timestamp_ntz_lit(start_ts) + lit(_MILLISECOND) * (
        bucket_offset + col("place_in_lane") - 1
    )
    return (
        apply_window_measures(
            bucketed_df, ["_lane"], [key, *order_by], place_in_lane=row_number()
        )
        .withColumn("send_ts", send_ts)
        .withColumn(
            "transaction_id", format_compact_timestamp("send_ts", TRANSACTION_ID_DIGITS)
        )
        .drop("_lane")
    )
