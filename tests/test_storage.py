"""Tests for scratch directories, atomic publishing and site parameters."""

from pathlib import Path
from unittest import mock

import pytest

from lotloom import storage
from lotloom.sources.parameters import MissingParameterError, Scope, lookup_parameter
from lotloom.sources.tables import query_tables
from tests.building import Crash, table


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = storage.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(storage.CHECKPOINT_DIR_KEY) in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.new_scratch_path(cluster_session, "anything")


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    outer_dir = Path(storage.new_scratch_path(spark, "outer"))
    outer_dir.mkdir(parents=True)
    with storage.scratch_scope(spark):
        inner_dir = Path(storage.new_scratch_path(spark, "inner"))
        inner_dir.mkdir(parents=True)
    assert outer_dir.exists() and not inner_dir.exists()


def test_only_application_scratch_dir_is_deleted_on_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "_shared_folder", lambda _: str(tmp_path))
    # Hadoop closes its file systems on exit. Use a dedicated instance so the test can close it early.
    hadoop = spark._jvm.org.apache.hadoop.fs
    filesystem = hadoop.FileSystem.newInstanceLocal(spark._jsc.hadoopConfiguration())
    monkeypatch.setattr(
        storage, "_locate", lambda _, path: (filesystem, hadoop.Path(path))
    )
    (tmp_path / "foreign").mkdir()
    assert storage.materialize(spark.range(3)).count() == 3
    filesystem.close()
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_publishing_cleans_up_on_failure_and_never_overwrites_target(spark, tmp_path):
    target_dir = tmp_path / "target"
    with pytest.raises(Crash), storage.publishing(
        spark, str(target_dir)
    ) as staging_dir:
        Path(staging_dir).mkdir(parents=True)
        raise Crash
    assert not target_dir.exists() and not Path(staging_dir).exists()

    target_dir.mkdir()
    with pytest.raises(FileExistsError), storage.publishing(
        spark, str(target_dir)
    ) as staging_dir:
        Path(staging_dir).mkdir(parents=True)
    assert list(target_dir.iterdir()) == []


def test_lookup_parameter_requires_exactly_one_distinct_value(spark):
    rows = [
        ("ONE", "500"),
        ("ONE", "500"),
        ("EMPTY", ""),
        ("NULL", None),
        ("TWO", "500"),
        ("TWO", "600"),
    ]
    parameters_df = table(spark, "name string, value string", rows)
    assert lookup_parameter(parameters_df, "ONE") == "500"
    for name in ("EMPTY", "NULL", "TWO", "ABSENT"):
        with pytest.raises(MissingParameterError, match=name):
            lookup_parameter(parameters_df, name)


@pytest.mark.parametrize("client", ["", " ", None])
def test_scope_rejects_blank_client(client):
    with pytest.raises(MissingParameterError):
        Scope(client, "1031", "3AA")


def test_bound_parameters_prevent_sql_injection(spark, small_dir):
    sql = "SELECT mo_no FROM {work_orders} WHERE mo_state = :state"
    assert not query_tables(spark, small_dir, sql, state="99").isEmpty()
    # Synthetic SQL injection attempt.
    assert query_tables(spark, small_dir, sql, state="99' OR '1' = '1").isEmpty()
