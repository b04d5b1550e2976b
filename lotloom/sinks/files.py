"""Write single named files for consumers that cannot read a directory of part files.

Spark formats and sorts the content in parallel. One task per file then concatenates the parts with a plain byte copy.
"""

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    lit,
    regexp_extract,
    sort_array,
)

from lotloom.functions.text import from_folder_name, to_folder_name
from lotloom.operators.bags import union_by_name
from lotloom.sources.files import list_data_files
from lotloom.storage import qualify_path, new_scratch_path, get_arrow_filesystem

_COPY_BUFFER_BYTES = 1 << 20


def write_text_files(
    df: DataFrame,
    folder: str,
    relative_path: Column,
    line: Column,
    header: str = "",
    required_paths: Sequence[str] = (),
) -> None:
    """Write each row's ``line`` to the UTF-8 file at its ``relative_path``, overwriting any existing file.

    Every file starts with ``header``. The relative paths in ``required_paths`` are written even if they have no rows.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "text_parts")
    lines_df = df.select(
        to_folder_name(relative_path).alias("file"), line.alias("line")
    )
    lines_df.hint("rebalance", "file").write.partitionBy("file").text(scratch_dir)

    file_name = from_folder_name(regexp_extract("relative_path", "=(.*)/", 1)).alias(
        "name"
    )
    parts_df = union_by_name(
        list_data_files(spark, scratch_dir).select(file_name, "path"),
        spark.range(1, numPartitions=1).select(
            explode(lit(list(required_paths)).cast("array<string>")).alias("name")
        ),
    )
    target = concat(lit(f"{qualify_path(spark, folder)}/"), "name").alias("target")
    manifest_df = parts_df.groupBy(target).agg(
        sort_array(collect_list("path")).alias("sources")
    )
    assemble_files_or_raise(manifest_df, header.encode())


def write_part_files(
    df: DataFrame,
    keys: Sequence[str],
    line: Column,
    build_path: Callable[..., str],
    header: bytes = b"",
) -> DataFrame:
    """Write each group of consecutive rows with equal ``keys`` as one file: ``header``, then each row's ``line``.

    ``build_path`` takes a unique part name and the key values as bytes, and returns a fully qualified path (see
    ``qualify_path``). A retried task overwrites its own parts. Files are written lazily, when the result is evaluated.
    The result has one row per part, with its ``keys`` as bytes, its ``task`` and its ``path``.

    Intended for large numbers of small files. Without Hadoop's native library, Spark's built-in writer spawns a process
    for each file and directory, and then has the driver move it into place.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        schema = pa.schema(
            [
                *((name, pa.binary()) for name in keys),
                ("task", pa.int32()),
                ("path", pa.string()),
            ]
        )
        written_parts = []
        for key, chunks in groupby(_iter_key_groups(batches), itemgetter(0)):
            path = build_path(f"part-{partition_id:05d}-{len(written_parts):05d}", *key)
            with _open_atomic_output(path) as output:
                output.write(header)
                for _, text in chunks:
                    output.write(text)
            written_parts.append(dict(zip(schema.names, (*key, partition_id, path))))
        yield pa.RecordBatch.from_pylist(written_parts, schema)

    terminated_line = concat(line, lit("\n")).cast("binary").alias("_line")
    lines_df = df.select(*(col(name).cast("binary") for name in keys), terminated_line)
    return lines_df.mapInArrow(
        write_partition,
        ", ".join([*(f"{name} binary" for name in keys), "task int, path string"]),
    )


def assemble_files(manifest_df: DataFrame, header: bytes = b"") -> DataFrame:
    """Write each row's ``target`` by concatenating ``header`` and the files in ``sources``, in order.

    A leading ``header`` in a source file is skipped. Each target is written atomically, so task retries are safe.
    Files are copied lazily, when the result is evaluated. The result is ``manifest_df`` with an ``error`` column that
    is null on success; one failure does not stop the other files.
    """

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [
                _try_to_assemble(row["target"], row["sources"], header)
                for row in batch.to_pylist()
            ]
            yield batch.append_column("error", pa.array(errors, pa.string()))

    repartitioned_df = manifest_df.repartition(
        manifest_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        assemble_partition, f"{manifest_df.schema.toDDL()}, error string"
    )


def assemble_files_or_raise(manifest_df: DataFrame, header: bytes = b"") -> None:
    """Run ``assemble_files`` eagerly and raise ``OSError`` if any file could not be written."""
    (error,) = assemble_files(manifest_df, header).agg({"error": "min"}).first()
    if error:
        raise OSError(error)


def _iter_key_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Buffer]]:
    """Yield the keys and concatenated lines (the last column) of each group of consecutive equal keys in each batch."""
    for batch in batches:
        *keys, lines = batch.columns
        offsets = sorted(
            {
                0,
                *(
                    end
                    for key in keys
                    for end in pc.run_end_encode(key).run_ends.to_pylist()
                ),
            }
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"")
        for start, text in zip(offsets, texts):
            yield tuple(key[start].as_py() for key in keys), text.as_buffer()


@contextmanager
def _open_atomic_output(target: str) -> Iterator[pa.NativeFile]:
    """Open a hidden staging file for writing, and rename it to ``target`` if the block succeeds."""
    filesystem, path = get_arrow_filesystem(target)
    staging_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    try:
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(staging_path, compression=None) as output:
            yield output
        filesystem.move(staging_path, path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(staging_path)
        raise


def _try_to_assemble(target: str, sources: Sequence[str], header: bytes) -> str | None:
    try:
        with _open_atomic_output(target) as output:
            output.write(header)
            for source in sources:
                _copy_without_header(source, header, output)
    except OSError as error:
        return f"{target}: {error}"
    return None


def _copy_without_header(source: str, header: bytes, output: pa.NativeFile) -> None:
    filesystem, path = get_arrow_filesystem(source)
    with filesystem.open_input_stream(path, compression=None) as input_stream:
        if header and (prefix := input_stream.read(len(header))) != header:
            output.write(prefix)
        shutil.copyfileobj(input_stream, output, _COPY_BUFFER_BYTES)
