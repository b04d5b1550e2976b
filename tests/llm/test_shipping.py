"""Tests that operator code and models are serialized with tasks, so executors do not need the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import lotloom

_JOB_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from lotloom.llm import queries
from lotloom.session import build_session

spark = build_session(master="local[4]", settings={"spark.sql.shuffle.partitions": "4"})
for query in (queries.multi_index_neighbours, queries.language_id, queries.ordinal_quality, queries.sentence_piece_ids):
    assert query(spark, sys.argv[2]).collect()
"""


def test_models_run_on_executors_without_package_installed(small_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        _JOB_SCRIPT,
        Path(lotloom.__file__).parent.parent,
        small_dir,
    ]
    job = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert job.returncode == 0, job.stderr[-2_000:]
