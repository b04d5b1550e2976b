"""As-of joins and interval operations. Each scans rows in time order, which avoids a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from lotloom.operators.bags import union_by_name
from lotloom.operators.ordered import (
    last_non_null,
    preceding_max,
    apply_window_measures,
)
from lotloom.storage import materialize


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    tiebreak: str,
    into: str,
) -> DataFrame:
    """Add a struct column ``into`` with the key's latest event at or before ``row_time``, or null if there is none.

    Ties on ``event_time`` are resolved by the highest ``tiebreak``. Null keys and null timestamps never match.
    """
    payload = struct(*(name for name in events_df.columns if name not in keys))
    timeline_df = union_by_name(
        df.withColumns({"_at": col(row_time), "_is_row": lit(True)}),
        events_df.dropna(subset=[*keys, event_time]).select(
            *keys,
            col(event_time).alias("_at"),
            lit(False).alias("_is_row"),
            payload.alias("_event")
        ),
    )
    order_by = ["_at", "_is_row", col("_event")[tiebreak]]
    filled_df = apply_window_measures(
        timeline_df, keys, order_by, **{into: last_non_null("_event")}
    )
    return filled_df.filter("_is_row").select(*df.columns, into)


def trim_overlapping_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Drop intervals fully covered by earlier ones for the same key, and add the trimmed start as ``alone_from``.

    A key's trimmed intervals ``[alone_from, end)`` never overlap and cover the same time as the originals. Within
    its trimmed range, an interval is the earliest one still active. Every interval must end after it starts.
    """
    windowed_df = apply_window_measures(
        intervals_df, keys, [start, *tiebreak, end], _covered_to=preceding_max(end)
    )
    trimmed_df = windowed_df.withColumn("alone_from", greatest(start, "_covered_to"))
    return trimmed_df.filter(col("alone_from") < col(end)).drop("_covered_to")


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into ``span_start``, ``span_end``, ``interval_count``."""
    by_start_df = intervals_df.groupBy(*keys, start).agg(
        F.max(end).alias(end), count("*").alias("_intervals")
    )
    windowed_df = apply_window_measures(
        materialize(by_start_df), keys, [start], _covered_to=preceding_max(end)
    )
    is_span_start = col("_covered_to").isNull() | (col(start) > col("_covered_to"))
    labelled_df = apply_window_measures(
        windowed_df,
        keys,
        [start],
        span_start=last_non_null(when(is_span_start, col(start))),
    )
    return labelled_df.groupBy(*keys, "span_start").agg(
        F.max(end).alias("span_end"), F.sum("_intervals").alias("interval_count")
    )
