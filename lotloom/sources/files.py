"""CSV files and folder listings."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from lotloom import storage
from lotloom.functions import quoted_csv
from lotloom.operators.bags import union_all
from lotloom.operators.ordered import running_sum, apply_window_measures
from lotloom.session import preferring
from lotloom.sources.tables import column_names, create_empty_df
from lotloom.storage import get_arrow_filesystem

# Standard CSV with a header: quotes are escaped by doubling, and all other characters in a field are literal.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing tasks at the default parallelism, instead of running one task per folder."""
    n_tasks = spark.sparkContext.defaultParallelism
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    )


def list_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``folder``, including hidden and empty files, with the same schema as ``list_data_files``.

    Tasks query the file system directly, one level at a time, since Spark's own listing skips some files.
    """
    root = storage.qualify_path(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = get_arrow_filesystem(root)
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            if entries := filesystem.get_file_info(
                fs.FileSelector(f"{path}/{prefix}", allow_not_found=True)
            ):
                columns = zip(
                    *(
                        (prefix + entry.base_name, entry.size or 0, entry.type.name)
                        for entry in entries
                    )
                )
                yield pa.record_batch(
                    list(map(list, columns)), names=["relative_path", "length", "kind"]
                )

    file_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("prefix"))
    while True:
        level_df = storage.materialize(
            folders_df.mapInArrow(
                list_folders, "relative_path string, length long, kind string"
            )
        )
        file_dfs.append(level_df.filter(col("kind") == fs.FileType.File.name))
        subfolders_df = level_df.filter(col("kind") == fs.FileType.Directory.name)
        if subfolders_df.isEmpty():
            break
        prefixes_df = subfolders_df.select(
            concat("relative_path", lit("/")).alias("prefix")
        )
        folders_df = prefixes_df.repartition(spark.sparkContext.defaultParallelism)
    return union_all(*file_dfs).select(
        concat(lit(f"{root}/"), "relative_path").alias("path"),
        "relative_path",
        substring_index("relative_path", "/", -1).alias("file_name"),
        "length",
    )


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files Spark would read under ``folder``: ``path``, ``relative_path``, ``file_name`` and ``length``.

    Intended for folders written by Spark. Marker files, checksums and empty part files are excluded.
    """
    if not storage.exists(spark, folder):
        return create_empty_df(
            spark, "path string, relative_path string, file_name string, length bigint"
        )
    prefix_length = len(storage.qualify_path(spark, folder)) + 1
    with batched_listing(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(folder)
        )
    return files_df.select(
        "path",
        substr("path", lit(prefix_length + 1)).alias("relative_path"),
        substring_index("path", "/", -1).alias("file_name"),
        "length",
    )


def read_quoted_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder of files in the ``functions.quoted_csv`` dialect as typed records with a ``file_name`` column.

    An invalid header or field fails the read. Spark's CSV reader cannot split a file across tasks in multiline mode,
    so files are split on the dialect's record delimiter instead. If a first pass finds that delimiter inside a
    field, the fragments are merged back into complete records.
    """
    columns = column_names(schema)
    header = quoted_csv.format_header(columns).removesuffix(
        quoted_csv.RECORD_END.rstrip()
    )
    options = {**CSV_OPTIONS, "mode": "FAILFAST"}

    def read_fragments(files: Iterable[str]) -> DataFrame:
        text_df = spark.read.text(
            [f"{folder}/{file}" for file in files], lineSep=quoted_csv.RECORD_END
        )
        return text_df.select(
            "value", "_metadata.file_name", "_metadata.file_block_start"
        )

    files = set(storage.child_names(spark, folder))
    splittable_files = (
        _find_cleanly_split_files(read_fragments(files), header) if files else set()
    )
    record_dfs = [create_empty_df(spark, "file_name string, value string")]
    if splittable_files:
        record_dfs.append(read_fragments(splittable_files).drop("file_block_start"))
    if remaining_files := files - splittable_files:
        record_dfs.append(_merge_split_records(read_fragments(remaining_files), header))
    records_df = union_all(*record_dfs).filter(col("value") != header)
    return records_df.select(
        "file_name", inline(array(from_csv("value", schema, options)))
    )


def _count_quotes() -> Column:
    return octet_length("value") - octet_length(replace("value", lit('"')))


def _merge_split_records(fragments_df: DataFrame, header: str) -> DataFrame:
    """Merge fragments into records. A fragment starts a record if an even number of quotes precede it in its file."""
    keys = ["file_name"]
    order_by = ["file_block_start", "position"]
    indexed_df = storage.materialize(
        fragments_df.withColumn("position", monotonically_increasing_id())
    )
    counts_df = storage.materialize(
        apply_window_measures(
            indexed_df, keys, order_by, quotes=running_sum(_count_quotes())
        )
    )
    is_start = 1 - (col("quotes") - _count_quotes()) % 2
    text = array_join(
        sort_array(collect_list(struct(*order_by, "value")))["value"],
        quoted_csv.RECORD_END,
    )
    header_error = raise_error(
        concat(lit("the header does not conform in "), "file_name")
    )
    validated_text = when((col("record") > 1) | (text == header), text).otherwise(
        header_error
    )
    numbered_df = apply_window_measures(
        counts_df, keys, order_by, record=running_sum(is_start)
    )
    return (
        numbered_df.groupBy(*keys, "record")
        .agg(validated_text.alias("value"))
        .drop("record")
    )


def _find_cleanly_split_files(fragments_df: DataFrame, header: str) -> set[str]:
    """Return the files that start with ``header`` and have no fragment that ends inside a quoted field."""
    per_block_df = (
        fragments_df.withColumn("position", monotonically_increasing_id())
        .groupBy("file_name", "file_block_start")
        .agg(
            bool_and(_count_quotes() % 2 == 0).alias("is_whole"),
            min_by(col("value") == header, "position").alias("starts_with_header"),
        )
    )
    has_header = bool_or(col("starts_with_header") & (col("file_block_start") == 0))
    per_file_df = per_block_df.groupBy("file_name").agg(
        (has_header & bool_and("is_whole")).alias("is_clean")
    )
    return {row.file_name for row in per_file_df.filter("is_clean").collect()}
