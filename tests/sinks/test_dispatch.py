"""Tests that requests are sent in order and that a restart sends only those without a stored response."""

import io
import os
import time
import urllib.error
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from lotloom.sinks import dispatch
from lotloom.sinks.dispatch import RESPONSES_PER_FLUSH, Response, HttpTransport, Outbox
from lotloom.sinks.retention import find_superseded_table_files
from tests.building import Crash, bag, crashing_after, table

SCHEMA = "key string, place int"


def make_recording_transport(log_dir):
    """Return a transport that logs each request to a per-key file and times out when ``place`` is 3."""

    def transport(request):
        with open(f"{log_dir}/{request['key']}", "a") as log_file:
            print(request["place"], file=log_file)
        if request["place"] == 3:
            raise TimeoutError("no answer")
        return Response(200, request["text"])

    return transport


def arrivals(log_dir, key):
    return [int(line) for line in Path(log_dir, key).read_text().split()]


@pytest.fixture
def outbox(strained_spark, store):
    rows = [("hot", position, f"h{position}") for position in range(100)] + [
        ("cold", position, None) for position in range(5)
    ]
    outbox = Outbox(
        strained_spark,
        store,
        "key",
        ["place"],
        SCHEMA,
        payload="text string",
        wave_size=40,
    )
    outbox.enqueue(
        table(strained_spark, f"{SCHEMA}, text string", reversed(rows)), "run"
    )
    return outbox


def test_failure_does_not_block_or_reorder_later_requests(outbox, tmp_path):
    responses = outbox.dispatch("run", make_recording_transport(tmp_path), senders=2)
    assert arrivals(tmp_path, "hot") == list(range(100))
    assert arrivals(tmp_path, "cold") == list(range(5))
    assert bag(responses, "http_code", "error") == {
        (200, None): 103,
        (None, "TimeoutError: no answer"): 2,
    }
    assert ("hot", 99, "h99") in bag(responses, "key", "place", "body")
    assert (
        os.listdir(f"{outbox.root}/journals") == [] and outbox.count_waiting("run") == 0
    )


def test_restart_after_failed_wave_commit_does_not_resend_requests(outbox, tmp_path):
    with pytest.raises(Crash), crashing_after(1):
        outbox.dispatch("run", make_recording_transport(tmp_path), senders=2)
    for _ in range(2):
        responses = outbox.dispatch(
            "run", make_recording_transport(tmp_path), senders=2
        )
    assert arrivals(tmp_path, "hot") == list(range(100))
    assert arrivals(tmp_path, "cold") == list(range(5))
    assert Counter(bag(responses, "key", "place").values()) == {1: 105}
    (orphaned_journal,) = Path(outbox.root, "journals").iterdir()
    assert find_superseded_table_files(outbox.spark, str(tmp_path)) == [
        str(orphaned_journal)
    ]


def test_restart_after_crash_resends_only_requests_with_unflushed_responses(
    spark, store, tmp_path
):
    recording_transport = make_recording_transport(tmp_path)

    def crashing_transport(request):
        return os._exit(1) if request["place"] == 990 else recording_transport(request)

    outbox = Outbox(spark, store, "key", ["place"], SCHEMA, payload="text string")
    outbox.enqueue(
        table(
            spark, f"{SCHEMA}, text string", [("hot", n, f"h{n}") for n in range(1_000)]
        ),
        "run",
    )
    with pytest.raises(Py4JJavaError):
        outbox.dispatch("run", crashing_transport, senders=1)
    responses = outbox.dispatch("run", recording_transport, senders=3)
    assert arrivals(tmp_path, "hot") == [
        *range(990),
        *range(990 - 990 % RESPONSES_PER_FLUSH, 1_000),
    ]
    assert bag(responses, "place", "body") == {
        (n, None if n == 3 else f"h{n}"): 1 for n in range(1_000)
    }


def test_retried_task_reuses_responses_saved_by_previous_attempt(tmp_path):
    requests = pa.record_batch(
        {
            "key": ["k"] * 120,
            "turn": range(120),
            "place": range(120),
            "text": ["t"] * 120,
        }
    )
    schema = pa.schema(
        {
            "key": pa.string(),
            "turn": pa.int64(),
            "body": pa.string(),
            "is_final": pa.bool_(),
        }
    )
    sender = dispatch._Sender(make_recording_transport(tmp_path), "key", connections=2)
    with mock.patch.object(
        dispatch.TaskContext, "get", return_value=mock.Mock(partitionId=lambda: 0)
    ):
        for batch in (requests[:70], requests):
            responses = list(sender.run([batch], f"file:{tmp_path}", schema, tokens={}))
    assert (
        arrivals(tmp_path, "k")
        == sorted(pa.Table.from_batches(responses)["turn"].to_pylist())
        == list(range(120))
    )


def test_slow_key_does_not_block_other_keys(spark, store, tmp_path):
    def transport(request):
        """Block the first key's request until the last key has been processed."""
        deadline = time.monotonic() + 20
        while (
            request["key"] == "a"
            and not (tmp_path / "z").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.01)
        (tmp_path / request["key"]).touch()
        return Response(200, str((tmp_path / "z").exists()))

    outbox = Outbox(spark, store, "key", ["place"], SCHEMA)
    outbox.enqueue(table(spark, SCHEMA, [(key, 0) for key in "abcdefghijklmz"]), "run")
    assert ("a", "True") in bag(
        outbox.dispatch("run", transport, senders=1, connections=2), "key", "body"
    )


def test_http_error_status_is_returned_as_response():
    http_error = urllib.error.HTTPError(
        "http://mes.invalid", 503, "unavailable", {}, io.BytesIO("忙".encode())
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert HttpTransport("http://mes.invalid")(
            {"request_xml": "<箱/>"}
        ) == Response(503, "忙")
    (http_request,) = urlopen.call_args.args
    assert (http_request.get_method(), http_request.data) == ("POST", "<箱/>".encode())


def test_pending_requests_anti_join_does_not_broadcast(outbox, tmp_path, capsys):
    with pytest.raises(Crash), crashing_after(1):
        outbox.dispatch("run", make_recording_transport(tmp_path), senders=2)
    pending_requests = outbox.waiting("run")
    assert sorted((row.key, row.place) for row in pending_requests.collect()) == [
        ("hot", position) for position in range(40, 100)
    ]
    pending_requests.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
