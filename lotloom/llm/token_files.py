"""Read and write flat token files for training loaders: contiguous ids, a separator after each document, no index."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    zeroifnull,
)

from lotloom.llm.arrays import to_list_array
from lotloom.llm.frames import shuffle_tasks
from lotloom.llm.tokenizing import TextEncoder
from lotloom.storage import materialize, qualify_path, get_arrow_filesystem


def count_tokens(
    files_df: DataFrame,
    separator_id: int,
    token_dtype: str = "<u2",
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Locate each document in the token files listed in the ``path`` column and count its tokens.

    Returns ``path``, ``ordinal`` (zero-based per file), ``start`` (token offset), ``n_tokens`` (excluding the
    separator) and ``terminated``, which is false for trailing tokens after a file's last separator.

    Files are split into blocks of ``block_tokens`` tokens that are scanned in parallel across the cluster. A prefix
    scan over one summary row per block then gives the number of documents that ended before each block and the end
    offset of the last one. A document may span any number of blocks.

    Consecutive separators delimit an empty document. Empty files, null paths and other columns are ignored, and paths
    are deduplicated. A missing file, or one truncated mid-token, raises an error. Empty input returns no rows.
    """
    bytes_per_token = np.dtype(token_dtype).itemsize

    def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_input_file(path) as file:
                size, remainder = divmod(file.size(), bytes_per_token)
            if remainder:
                raise ValueError(f"{path} ends within a token")
            offsets = np.arange(0, size, block_tokens)
            paths = pa.repeat(path, len(offsets))
            sizes = np.full_like(offsets, size)
            yield pa.record_batch({"path": paths, "first": offsets, "size": sizes})

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            path, offset, size = block.to_pylist()[0].values()
            with _open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(
                        min(block_tokens, size - offset) * bytes_per_token,
                        offset * bytes_per_token,
                    ),
                    token_dtype,
                )
            doc_ends = offset + np.flatnonzero(tokens == separator_id)
            if offset + len(tokens) == size and tokens[-1] != separator_id:
                doc_ends = np.append(doc_ends, size)
            yield block.append_column(
                "ends", to_list_array(doc_ends, np.array([0, len(doc_ends)]))
            )

    block_schema = "path string, first bigint, size bigint"
    blocks_df = (
        files_df.select("path")
        .dropna()
        .distinct()
        .mapInArrow(list_blocks, block_schema)
    )
    # Each small row triggers megabytes of I/O, so fix the partition count to stop AQE from coalescing by size.
    repartitioned_df = blocks_df.repartition(
        shuffle_tasks(files_df.sparkSession), "path", "first"
    )
    scanned_df = materialize(
        repartitioned_df.mapInArrow(
            find_document_ends, f"{block_schema}, ends array<bigint>"
        )
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = scanned_df.select(
        "path",
        "first",
        zeroifnull(F.sum(F.size("ends")).over(preceding_window)).alias("ended"),
        coalesce(F.max(array_max("ends")).over(preceding_window), lit(-1)).alias(
            "last_end"
        ),
    )
    docs_df = scanned_df.join(prefix_df, ["path", "first"]).select(
        "*", posexplode("ends").alias("place", "end")
    )
    start = coalesce(get("ends", col("place") - 1), "last_end") + 1
    return docs_df.select(
        "path",
        (col("ended") + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("size")).alias("terminated"),
    )


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    separator_id: int,
    token_dtype: str = "<u2",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize ``docs_df`` and write one file per task to ``output_dir`` on shared storage.

    Returns ``doc_id``, ``path`` and ``ordinal``. Each task attempt writes its own file, and the result references only
    files from committed attempts. Null text is treated as empty, every row is a document regardless of its id, and
    empty input writes no files. Special-token strings are encoded as plain text. Raises an error if a text produces
    ``separator_id`` or an id that overflows ``token_dtype``.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    output_dir, app_id = (
        qualify_path(spark, output_dir),
        spark.sparkContext.applicationId,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = TextEncoder(tokenizer_broadcast.value, plain_specials=True)
        n_written = 0
        filename = f"tokens-{app_id}-{TaskContext.get().taskAttemptId()}.bin"
        filesystem, fs_path = get_arrow_filesystem(output_dir)
        filesystem.create_dir(fs_path)
        with filesystem.open_output_stream(f"{fs_path}/{filename}") as file:
            for batch in chain([first_batch], batches):
                ids, offsets = encoder.encode(batch["text"])
                if (ids == separator_id).any() or ids.max(
                    initial=separator_id
                ) > np.iinfo(token_dtype).max:
                    raise ValueError(
                        f"token ids must fit {token_dtype} and differ from the separator"
                    )
                file.write(
                    np.insert(ids.astype(token_dtype), offsets[1:], separator_id)
                )
                locations = {
                    "path": pa.repeat(f"{output_dir}/{filename}", len(batch)),
                    "ordinal": n_written + np.arange(len(batch)),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | locations)
                n_written += len(batch)

    texts_df = docs_df.select(
        col(id_column).cast("bigint").alias("doc_id"), col(text_column).alias("text")
    )
    return materialize(
        texts_df.mapInArrow(
            write_partition, "doc_id bigint, path string, ordinal bigint"
        )
    )


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = get_arrow_filesystem(
        f"file:{path}" if path.startswith("/") else path
    )
    return filesystem.open_input_file(fs_path)
