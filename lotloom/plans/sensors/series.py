"""Time-series analysis of sensor readings.

Readings can be heavily skewed towards a single device, so they are pre-aggregated by second, time bucket or hour.
This bounds the size of each window partition by the time range rather than by the number of readings.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from lotloom.functions.numbers import is_finite
from lotloom.functions.text import is_non_empty
from lotloom.functions.times import (
    DAY,
    HOUR,
    from_seconds,
    timestamp_ntz_lit,
    parse_timestamp,
    bucket_index,
    to_seconds,
    to_seconds_ceil,
)
from lotloom.operators.ranges import aggregate_ranges
from lotloom.operators.skew import (
    ROWS_PER_TASK,
    aggregate_high_cardinality,
    estimate_num_partitions,
)
from lotloom.plans.closing.selection import get_received_lots

SERIES_KEY = ["feed", "device_no"]

# Devices in this feed are the machines that process lots.
MACHINE_FEED = "ads"


def filter_valid_readings(
    readings: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return readings with a device, a finite value and a valid timestamp, converted to seconds in ``second``."""
    filtered = readings.filter(is_non_empty("device_no") & is_finite("reading"))
    # Valid timestamps sort lexicographically, and string comparisons are pushed down to the scan.
    if since:
        filtered = filtered.filter(col("read_time") >= since.isoformat(sep=" "))
    if before:
        filtered = filtered.filter(col("read_time") < before.isoformat(sep=" "))
    # The optimizer cannot push the null filter below explode, which avoids parsing every timestamp twice.
    second = explode(array(to_seconds(parse_timestamp("read_time")))).alias("second")
    return filtered.select(*SERIES_KEY, "reading", second).filter(
        col("second").isNotNull()
    )


def find_gaps(valid_readings: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return gaps longer than ``threshold_seconds`` between consecutive readings of a series.

    Such a gap cannot fit inside a bucket of that length, so only each bucket's first and last readings are needed.
    """
    buckets = valid_readings.groupBy(
        bucket_index("second", threshold_seconds), *SERIES_KEY
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    gaps = buckets.withColumn(
        "before", lag("last").over(Window.partitionBy(*SERIES_KEY).orderBy("first"))
    ).select(
        *SERIES_KEY,
        from_seconds("before").alias("gap_start"),
        from_seconds("first").alias("gap_end"),
        (col("first") - col("before")).alias("gap_seconds"),
    )
    return gaps.filter(col("gap_seconds") > threshold_seconds)


def resample(valid_readings: DataFrame, slot_seconds: int) -> DataFrame:
    """Average each series per time slot from its first to its last reading, forward-filling empty slots."""
    slots = valid_readings.groupBy(
        bucket_index("second", slot_seconds).alias("slot"), *SERIES_KEY
    ).agg(count("*").alias("readings"), avg("reading").alias("slot_value"))
    slots_to_fill = (
        lead("slot").over(Window.partitionBy(*SERIES_KEY).orderBy("slot"))
        - col("slot")
        - 1
    )
    with_offsets = slots.withColumn(
        "ages", sequence(lit(0), coalesce(slots_to_fill, lit(0)))
    )
    offset = col("slots_since_reading")
    return with_offsets.withColumn("slots_since_reading", explode("ages")).select(
        *SERIES_KEY,
        from_seconds((col("slot") + offset) * slot_seconds).alias("slot_start"),
        when(offset == 0, col("readings")).otherwise(0).alias("reading_count"),
        "slot_value",
        offset,
    )


def moments(valid_readings: DataFrame, period: Column) -> DataFrame:
    """Compute ``n``, ``mean``, population ``variance``, ``low`` and ``high`` per series and ``period``."""
    return valid_readings.groupBy(period, *SERIES_KEY).agg(
        count("*").alias("n"),
        avg("reading").alias("mean"),
        var_pop("reading").alias("variance"),
        F.min("reading").alias("low"),
        F.max("reading").alias("high"),
    )


def sum_squared_deviations(period_stats: Column, centre: Column) -> Column:
    """Compute the readings' sum of squared deviations from ``centre``, given an array of their ``moments``.

    This avoids the catastrophic cancellation of a naive sum of squares.
    """
    return aggregate(
        period_stats,
        lit(0.0),
        lambda acc, x: acc + x.n * (x.variance + (x.mean - centre) ** 2),
    )


def find_excursions(
    valid_readings: DataFrame, baseline_hours: int, min_readings: int, sigmas: float
) -> DataFrame:
    """Return readings more than ``sigmas`` standard deviations from the series mean over the preceding clock hours."""
    readings = valid_readings.withColumn("hour", bucket_index("second", HOUR))
    hourly_stats = moments(readings, col("hour"))
    baseline_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    baselines = hourly_stats.withColumns(
        {
            "baseline_n": F.sum("n").over(baseline_window),
            "baseline_mean": F.sum(col("n") * col("mean")).over(baseline_window)
            / F.sum("n").over(baseline_window),
            "varies": F.min("low").over(baseline_window)
            < F.max("high").over(baseline_window),
            "parts": collect_list(struct("n", "mean", "variance")).over(
                baseline_window
            ),
        }
    ).filter(col("varies") & (col("baseline_n") >= max(min_readings, 2)))
    sum_squares = sum_squared_deviations(col("parts"), col("baseline_mean"))
    control_limits = baselines.withColumn(
        "baseline_sd", sqrt(try_divide(sum_squares, col("baseline_n") - 1))
    )

    def is_outlier(column: str) -> Column:
        return F.abs(col(column) - col("baseline_mean")) > sigmas * col("baseline_sd")

    outlier_hours = control_limits.filter(is_outlier("low") | is_outlier("high"))
    return (
        readings.join(outlier_hours, ["hour", *SERIES_KEY])
        .filter(is_outlier("reading"))
        .select(
            *SERIES_KEY,
            from_seconds("second").alias("read_ts"),
            "reading",
            "baseline_mean",
            "baseline_sd",
        )
    )


def find_flatlines(
    valid_readings: DataFrame, min_points: int, readings_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return runs of at least ``min_points`` consecutive timestamps that have the same maximum reading.

    Runs are detected per day, then merged across day boundaries. The partition count scales with the row count, so
    ``valid_readings`` is scanned more than once.
    """
    n_readings = valid_readings.count()
    max_reading = F.max("reading").alias("reading")
    points = aggregate_high_cardinality(
        valid_readings,
        ["second", *SERIES_KEY],
        max_reading,
        n_readings,
        readings_per_task,
    )
    # Leading with a hash avoids most string comparisons in the sort.
    day_window = Window.partitionBy(
        xxhash64("day", *SERIES_KEY), "day", *SERIES_KEY
    ).orderBy("second")
    prev_reading = lag("reading").over(day_window)
    next_reading = lead("reading").over(day_window)
    is_start = ~prev_reading.eqNullSafe(col("reading"))
    at_edge = prev_reading.isNull() | next_reading.isNull()
    is_singleton = is_start & ~next_reading.eqNullSafe(col("reading"))
    segments = (
        points.withColumn("day", bucket_index("second", DAY))
        .repartition(
            estimate_num_partitions(valid_readings, n_readings, readings_per_task),
            "day",
            *SERIES_KEY,
        )
        .withColumns(
            {
                "starts": is_start,
                "at_edge": at_edge,
                "may_count": at_edge | ~is_singleton | (min_points <= 1),
            }
        )
        .filter("may_count")
        .withColumn("first", F.max(when(col("starts"), col("second"))).over(day_window))
        .groupBy("day", *SERIES_KEY, "first", "reading")
        .agg(
            F.max("second").alias("last"),
            count("*").alias("points"),
            bool_or("at_edge").alias("at_edge"),
        )
        .filter(col("at_edge") | (col("points") >= min_points))
    )
    # Interior segments are complete and get their own window partition. A series has at most two edge segments per day.
    merge_window = Window.partitionBy(
        *SERIES_KEY, when(~col("at_edge"), col("first"))
    ).orderBy("first")
    continues_run = (lag("day").over(merge_window) < col("day")) & (
        lag("reading").over(merge_window) == col("reading")
    )
    runs = (
        segments.withColumn("starts", ~continues_run.eqNullSafe(True))
        .withColumn(
            "run_start",
            from_seconds(F.max(when(col("starts"), col("first"))).over(merge_window)),
        )
        .groupBy(*SERIES_KEY, "run_start")
        .agg(
            from_seconds(F.max("last")).alias("run_end"),
            F.max("reading").alias("reading"),
            F.sum("points").alias("point_count"),
        )
    )
    return runs.filter(col("point_count") >= min_points)


def compute_hourly_statistics(valid_readings: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and last reading per series and clock hour. Supports streaming input."""
    hourly = valid_readings.groupBy(
        bucket_index("second", HOUR).alias("hour"), *SERIES_KEY
    ).agg(
        count("*").alias("reading_count"),
        avg("reading").alias("mean_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.max(struct("second", "reading"))["reading"].alias("last_reading"),
    )
    return hourly.select(
        *SERIES_KEY,
        from_seconds(col("hour") * HOUR).alias("hour_start"),
        *hourly.columns[3:],
    )


def compute_lot_exposure(
    wip_lots: DataFrame, readings: DataFrame, since: datetime
) -> DataFrame:
    """Aggregate machine sensor readings over the run of each lot received at or after ``since``."""
    lot_runs = (
        get_received_lots(wip_lots)
        .filter(col("received_ts") >= timestamp_ntz_lit(since))
        .select("lot_no", "device_no", "start_ts", "received_ts")
        .dropna()
        .distinct()
    )
    machine_readings = filter_valid_readings(
        readings.filter(col("feed") == MACHINE_FEED)
    )
    start = to_seconds_ceil("start_ts")
    end = to_seconds_ceil("received_ts")
    return aggregate_ranges(
        lot_runs, machine_readings, ["device_no"], start, end, "second", "reading"
    ).select(
        *lot_runs.columns,
        col("count").alias("reading_count"),
        try_divide("total", "count").alias("mean_reading"),
        col("least").alias("min_reading"),
        col("greatest").alias("max_reading"),
    )
