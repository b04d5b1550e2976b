"""Statistical models of whole sensor series: quantiles, linear drift and daily profiles."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    lit,
    map_from_entries,
    map_values,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    xxhash64,
    zip_with,
)

from lotloom.functions.times import (
    DAY,
    HOUR,
    timestamp_ntz_lit,
    bucket_index,
    to_seconds,
)
from lotloom.operators.joins import join_lookup
from lotloom.plans.sensors.series import SERIES_KEY, moments, sum_squared_deviations
from lotloom.storage import materialize

HOURS_PER_DAY = 24

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_PROFILES_PER_TASK = 50_000
_MAX_ITERATIONS = 300
_MAX_STARTS = 20


def compute_quantiles(valid_readings: DataFrame) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of each series using a mergeable sketch."""
    quantiles = valid_readings.groupBy(*SERIES_KEY).agg(
        count("*").alias("reading_count"),
        percentile_approx("reading", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    quantile_columns = (
        col("found")[index].alias(name)
        for index, name in enumerate(["p01", "p50", "p99"])
    )
    return quantiles.select(*SERIES_KEY, "reading_count", *quantile_columns)


def fit_drift_lines(valid_readings: DataFrame, origin: datetime) -> DataFrame:
    """Fit a least-squares line to each series against days since ``origin``, and compute its RMSE."""
    days = (col("second") - to_seconds(timestamp_ntz_lit(origin))) / DAY
    with_days = valid_readings.withColumn("days", days)
    fits = with_days.groupBy(*SERIES_KEY).agg(
        avg("days").alias("mean_day"),
        avg("reading").alias("mean_reading"),
        try_divide(covar_pop("days", "reading"), var_pop("days")).alias(
            "drift_per_day"
        ),
        (F.min("second") < F.max("second")).alias("spans_time"),
    )
    # Sum residuals in a second pass: subtracting variances causes catastrophic cancellation near a perfect fit.
    residual = (
        col("reading")
        - col("mean_reading")
        - col("drift_per_day") * (col("days") - col("mean_day"))
    )
    intercept = (col("mean_reading") - col("drift_per_day") * col("mean_day")).alias(
        "start_level"
    )
    return (
        join_lookup(
            with_days, fits.filter("spans_time"), SERIES_KEY, "inner", nulls_match=True
        )
        .groupBy(*SERIES_KEY, intercept, "drift_per_day")
        .agg(
            count("*").alias("reading_count"),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
        .select(*SERIES_KEY, "reading_count", "start_level", "drift_per_day", "rmse")
    )


def build_daily_profiles(valid_readings: DataFrame) -> DataFrame:
    """Build each non-constant series' ``profile``: its standardised mean per hour of day, or 0 for empty hours."""
    hourly_stats = moments(
        valid_readings,
        (bucket_index("second", HOUR) % HOURS_PER_DAY).cast("int").alias("hour"),
    )
    series_stats = hourly_stats.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("reading_count"),
        (F.sum(col("n") * col("mean")) / F.sum("n")).alias("level"),
        map_from_entries(
            collect_list(struct("hour", struct("n", "mean", "variance")))
        ).alias("by_hour"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    sum_squares = sum_squared_deviations(map_values("by_hour"), col("level"))

    def z_score(hour: Column) -> Column:
        return coalesce(
            try_divide(col("by_hour")[hour].mean - col("level"), "spread"), lit(0.0)
        )

    profile = transform(sequence(lit(0), lit(HOURS_PER_DAY - 1)), z_score)
    with_stddev = series_stats.filter("varies").withColumn(
        "spread", sqrt(sum_squares / col("reading_count"))
    )
    return with_stddev.select(*SERIES_KEY, "reading_count", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster profiles with k-means, returning each series' ``cluster_id`` and ``centre_distance`` to its centroid."""
    clustered = _assign_clusters(materialize(profiles), n_clusters)
    centroid = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("centre"))
    sq_dist = aggregate(
        zip_with("profile", "centre", lambda a, b: (a - b) ** 2),
        lit(0.0),
        lambda a, b: a + b,
    )
    # Safe to broadcast: there are at most ``n_clusters`` centroids.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        *SERIES_KEY,
        "reading_count",
        "cluster_id",
        sqrt(sq_dist).alias("centre_distance"),
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    series_count, distinct_count = profiles.agg(
        count("*"), count_distinct(xxhash64("profile"))
    ).first()
    n_clusters = min(n_clusters, distinct_count)
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    # K-means samples initial centroids by row position, so partitioning and row order must depend only on the data.
    features_df = (
        profiles.repartition(
            max(n_clusters, series_count // _PROFILES_PER_TASK), *SERIES_KEY
        )
        .sortWithinPartitions(*SERIES_KEY)
        .withColumn("features", array_to_vector(col("profile")))
    )
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            break
    return model.transform(features_df)
