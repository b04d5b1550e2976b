"""Compares each document with the next one by id. Versions of the same page are often adjacent in crawls and exports."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    xxhash64,
)

from lotloom.llm.fingerprints import MinHashConfig, fingerprint, estimate_jaccard
from lotloom.llm.frames import shuffle_tasks

_RANGES_PER_TASK = 32
# Caps the collected and broadcast ids at 16 MB.
_MAX_RANGES = 1 << 20


def compare_with_next(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, full ``text``, ``fingerprint``, ``next_text`` and Jaccard estimate ``near_next``.

    Documents are ordered by descending id, and the last wraps around to the first, so a single document is compared
    with itself. Null ids sort last, and ties are broken by text. Null text is treated as empty. Other columns are
    ignored, and empty input gives empty output. Each text is shuffled once and fingerprinted once.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), coalesce(text_column, lit("")).alias("text")
    )
    window = Window.partitionBy("range").orderBy("is_guest", desc("doc_id"), "text")
    lead_columns = {
        f"next_{name}": lead(name).over(window) for name in ("text", "fingerprint")
    }
    paired = (
        _range_partition_with_overlap(texts)
        .withColumn("fingerprint", fingerprint("text", config))
        .withColumns(lead_columns)
    )
    similarity = estimate_jaccard("fingerprint", "next_fingerprint", config).alias(
        "near_next"
    )
    return paired.filter(~col("is_guest")).select(
        "doc_id", "text", "fingerprint", "next_text", similarity
    )


def _range_partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Assign documents to id ranges, and copy the first of each range into the preceding one, flagged ``is_guest``.

    The overlap ensures that every document's successor is in the same range.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("place", coalesce("doc_id", lit(np.iinfo(np.int64).min)))
    n_ranges = min(_RANGES_PER_TASK * shuffle_tasks(spark), _MAX_RANGES)
    sampled = keyed.select("place").orderBy(xxhash64("place")).limit(n_ranges)
    upper_bounds = np.unique(
        sampled.union(keyed.agg(F.max("place"))).dropna().toArrow()["place"].to_numpy()
    )

    @arrow_udf("bigint")
    def assign_range(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(upper_bounds, sort_keys.to_numpy()))

    target_ranges = spark.createDataFrame(
        pa.table(
            {"place": upper_bounds, "range": np.roll(np.arange(len(upper_bounds)), -1)}
        )
    )
    overlap_rows = (
        keyed.join(broadcast(target_ranges), "place")
        .groupBy("range")
        .agg(F.min("text").alias("text"))
    )
    original_rows = keyed.select(
        "doc_id",
        "text",
        assign_range("place").alias("range"),
        lit(False).alias("is_guest"),
    )
    return original_rows.unionByName(
        overlap_rows.withColumn("is_guest", lit(True)), allowMissingColumns=True
    )
