"""Interval-based hold reports. Each hold covers the half-open interval ``[hold_ts, release_ts)``."""

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from lotloom.functions.times import timestamp_ntz_lit, parse_timestamp, seconds_between
from lotloom.operators.bags import union_by_name
from lotloom.operators.changes import replay_change_log
from lotloom.operators.joins import join_lookup, semi_join
from lotloom.operators.ordered import last_non_null, running_sum, apply_window_measures
from lotloom.operators.quantiles import exact_quantiles
from lotloom.operators.temporal import merge_intervals, trim_overlapping_intervals
from lotloom.plans.closing.selection import get_received_lots
from lotloom.plans.replicas.layouts import HOLDS
from lotloom.storage import materialize

# Sentinel release time for open holds. Logged timestamps are whole seconds, so they never collide with it.
OPEN_END_TS = datetime.max


def get_current_holds(hold_log: DataFrame) -> DataFrame:
    """Replay the full change log and return each remaining hold's key columns, ``hold_ts`` and ``release_ts``."""
    log = hold_log.select(*HOLDS.keys, "seq", "op", "hold_time", "release_time")
    return replay_change_log(log, HOLDS.keys).select(
        *HOLDS.keys,
        parse_timestamp("hold_time").alias("hold_ts"),
        coalesce(parse_timestamp("release_time"), timestamp_ntz_lit(OPEN_END_TS)).alias(
            "release_ts"
        ),
    )


def is_open(release_col: str = "release_ts") -> Column:
    return col(release_col) == timestamp_ntz_lit(OPEN_END_TS)


def summarize_durations_by_code(holds: DataFrame) -> DataFrame:
    """Return hold and lot counts per hold code, with the median, p90 and maximum duration of released holds."""
    seconds = when(
        ~is_open(), seconds_between("hold_ts", "release_ts").cast("bigint")
    ).alias("seconds")
    durations = materialize(
        holds.filter(col("hold_ts") <= col("release_ts")).select(
            "hold_code", "lot_no", seconds
        )
    )
    counts = durations.groupBy("hold_code").agg(
        count("*").alias("hold_count"),
        count_if(col("seconds").isNull()).alias("open_count"),
        count_distinct("lot_no").alias("lot_count"),
    )
    probabilities = {
        "median_seconds": Fraction(1, 2),
        "p90_seconds": Fraction(9, 10),
        "max_seconds": Fraction(1),
    }
    quantiles = exact_quantiles(
        durations, ["hold_code"], "seconds", **probabilities
    ).drop("value_count")
    return join_lookup(counts, quantiles, ["hold_code"], nulls_match=True)


def compute_daily_backlog(
    holds: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the active holds and held lots per hold code at the start of each day.

    Holds are aggregated by date range before the ranges are exploded, so old holds cost no more than new ones.
    """
    ranges = holds.dropna(subset="hold_ts").withColumns(
        {
            "from_day": greatest(
                date_add(_last_midnight_before("hold_ts"), 1), lit(first_day)
            ),
            "to_day": least(_last_midnight_before("release_ts"), lit(last_day)),
        }
    )
    per_lot = (
        ranges.filter(col("from_day") <= col("to_day"))
        .groupBy("hold_code", "lot_no", "from_day", "to_day")
        .agg(count("*").alias("holds"), F.min("hold_ts").alias("hold_ts"))
    )
    # A lot has at most one row per hold code and date range. Count it only on days its preceding rows do not cover.
    preceding = (
        Window.partitionBy("lot_no", "hold_code")
        .orderBy("from_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_range = (
        per_lot.withColumn("covered_to", F.max("to_day").over(preceding))
        .groupBy("hold_code", "from_day", "to_day", "covered_to")
        .agg(
            F.sum("holds").alias("holds"),
            count("*").alias("lots"),
            F.min("hold_ts").alias("hold_ts"),
        )
    )
    is_new_lot = col("covered_to").isNull() | (col("report_day") > col("covered_to"))
    return (
        per_range.withColumn("report_day", explode(sequence("from_day", "to_day")))
        .groupBy("report_day", "hold_code")
        .agg(
            F.sum("holds").alias("hold_count"),
            F.sum(when(is_new_lot, col("lots"))).alias("lot_count"),
            F.min("hold_ts").alias("oldest_hold_ts"),
        )
    )


def merge_hold_intervals(holds: DataFrame) -> DataFrame:
    """Merge each lot's overlapping or adjacent holds into continuous spans. ``span_end`` is null for open spans."""
    spans = merge_intervals(
        _filter_positive_duration(holds), ["lot_no"], "hold_ts", "release_ts"
    )
    span_end = when(~is_open("span_end"), col("span_end")).alias("span_end")
    return spans.select(
        "lot_no", "span_start", span_end, col("interval_count").alias("hold_count")
    )


def find_receipts_during_holds(wip_lots: DataFrame, holds: DataFrame) -> DataFrame:
    """Return receipts made while the lot was on hold, with the active hold count and the oldest active hold.

    A single sweep-line pass per lot tracks both values and reads them at each receipt timestamp.
    """
    holds = materialize(
        _filter_positive_duration(holds).select(
            "lot_no", "hold_no", "hold_ts", "release_ts"
        )
    )
    boundary_events = array(
        struct(col("alone_from").alias("at"), lit(1).alias("change")),
        struct(col("release_ts").alias("at"), lit(-1).alias("change")),
    )
    oldest_hold = struct(
        col("hold_no").alias("first_hold_no"), col("hold_ts").alias("first_hold_ts")
    )
    receipts = (
        get_received_lots(wip_lots)
        .select("lot_no", col("received_ts").alias("at"))
        .dropna()
    )
    timeline = union_by_name(
        trim_overlapping_intervals(
            holds, ["lot_no", "hold_no"], "hold_ts", "release_ts"
        ).select("lot_no", inline(boundary_events)),
        trim_overlapping_intervals(
            holds, ["lot_no"], "hold_ts", "release_ts", tiebreak=["hold_no"]
        ).select(
            "lot_no", col("alone_from").alias("at"), oldest_hold.alias("takes_over")
        ),
        semi_join(receipts, holds, ["lot_no"])
        .distinct()
        .withColumn("is_receipt", lit(True)),
    )
    with_hold_state = apply_window_measures(
        materialize(timeline),
        ["lot_no"],
        ["at", "is_receipt"],
        hold_count=running_sum("change"),
        oldest=last_non_null("takes_over"),
    )
    receipts_on_hold = with_hold_state.filter(
        col("is_receipt") & (col("hold_count") > 0)
    )
    return receipts_on_hold.select(
        "lot_no", col("at").alias("received_ts"), "hold_count", "oldest.*"
    )


def _filter_positive_duration(holds: DataFrame) -> DataFrame:
    return holds.filter(col("hold_ts") < col("release_ts"))


def _last_midnight_before(timestamp_col: str) -> Column:
    return to_date(col(timestamp_col) - expr("INTERVAL 1 MICROSECOND"))
