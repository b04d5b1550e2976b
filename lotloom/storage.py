"""Shared storage utilities: folder listing, atomic commits and per-application scratch space."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lotloom.session import SKEW_JOIN_CONF, preferring

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_NAME = f"lotloom-{uuid.uuid4().hex}"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def get_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location from ``qualify_path``.

    Python workers need this because they cannot access the Hadoop file system API.
    """
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(path)}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, location = _locate(spark, path)
    return filesystem.exists(location)


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, location = _locate(spark, folder)
    return filesystem.getContentSummary(location).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as it appears in Spark's file listings."""
    filesystem, location = _locate(spark, path)
    return filesystem.makeQualified(location).toString()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, except those Spark treats as hidden. A missing folder counts as empty."""
    filesystem, location = _locate(spark, folder)
    if not filesystem.exists(location):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(location))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, such as an index, without running a Spark job."""
    filesystem, location = _locate(spark, path)
    with closing(filesystem.create(location)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, location = _locate(spark, path)
    with closing(filesystem.open(location)) as stream:
        return stream.readAllBytes().decode()


def archive_folder(spark: SparkSession, folder: str) -> None:
    """Move a replaced ``folder`` into the sibling ``_earlier`` folder, where it is kept but hidden from readers."""
    parent, name = posixpath.split(folder)
    filesystem, location = _locate(spark, folder)
    _, target = _locate(spark, f"{parent}/_earlier/{name}-{uuid.uuid4().hex[:12]}")
    if not (
        filesystem.mkdirs(target.getParent()) and filesystem.rename(location, target)
    ):
        raise OSError(f"could not set {folder} aside")


@contextmanager
def publishing(
    spark: SparkSession,
    target: str,
    replaced: Sequence[str] = (),
    tentative: bool = False,
) -> Iterator[str]:
    """Yield a hidden staging folder, and commit it by renaming it to ``target`` if the block succeeds.

    The commit is atomic, so the existence of ``target`` also tells a restarted job that the write is complete.
    The folders in ``replaced`` are archived just before the rename, so that no reader sees both old and new data.
    With ``tentative``, data is staged in scratch space if that is on the same file system, so an aborted write does
    not leave even an empty folder behind.
    """
    filesystem, target_location = _locate(spark, target)
    staging_path = f"{posixpath.dirname(target)}/_drafts/{uuid.uuid4().hex}"
    if (
        tentative
        and _locate(spark, _shared_folder(spark))[0].getUri() == filesystem.getUri()
    ):
        staging_path = new_scratch_path(spark, "draft")
    _, staging_location = _locate(spark, staging_path)
    try:
        yield staging_path
        for folder in replaced:
            archive_folder(spark, folder)
        if filesystem.exists(target_location):
            raise FileExistsError(f"another writer has published {target}")
        if not (
            filesystem.mkdirs(target_location.getParent())
            and filesystem.rename(staging_location, target_location)
        ):
            raise OSError(f"could not publish {target}")
    finally:
        filesystem.delete(staging_location, True)


@contextmanager
def kept_until_done(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique folder path starting with ``prefix``. The folder is deleted on success and kept on failure."""
    filesystem, location = _locate(spark, f"{prefix}{uuid.uuid4().hex}")
    yield filesystem.makeQualified(location).toString()
    filesystem.delete(location, True)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lotloom-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_folder().name}"


def _get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is created on first use and deleted on exit."""
    folder = f"{_shared_folder(spark)}/{_SCRATCH_NAME}"
    filesystem, location = _locate(spark, folder)
    if not filesystem.exists(location) and filesystem.mkdirs(location):
        filesystem.deleteOnExit(location)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder, cleaned up when the ``scratch_scope`` or application ends."""
    parent = _current_scope.get() or _get_application_folder(spark)
    return f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. DataFrames backed by them become unreadable."""
    folder = f"{_shared_folder(spark)}/lotloom-{uuid.uuid4().hex}"
    filesystem, location = _locate(spark, folder)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        filesystem.delete(location, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch Parquet table and reading it back.

    This truncates the lineage and survives executor loss. Downstream reads also get column pruning and accurate
    size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    with preferring(df.sparkSession, SKEW_JOIN_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
