"""Dispatch a table of requests to an external system, preserving per-key order and persisting every response."""

import copy
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, closing, nullcontext
from dataclasses import dataclass
from http import HTTPStatus
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotloom import storage
from lotloom.functions.times import bucket_index
from lotloom.operators.bags import union_all
from lotloom.operators.joins import anti_join
from lotloom.operators.ordered import row_number, apply_window_measures
from lotloom.sinks.pacing import (
    CircuitBreaker,
    DispatchPolicy,
    TokenBucket,
    allocate_tokens,
    sleep_until,
)
from lotloom.sinks.tables import AppendTable
from lotloom.sources.tables import create_empty_df
from lotloom.storage import get_arrow_filesystem

DEFAULT_WAVE_SIZE = 50_000
DEFAULT_CONNECTIONS = 4
RESPONSES_PER_FLUSH = 50

_RESPONSES_DIR = "answers"
_JOURNALS_DIR = "journals"
_CALL_SCHEMA = """
    http_code int, body string, error string, turn bigint, dispatch_no int, attempt_no int, is_final boolean"""


class Response(NamedTuple):
    http_code: int
    body: str | None


Transport = Callable[[Mapping[str, Any]], Response]
"""Sends one request, given as a mapping of column names to values. Each connection uses its own transport copy."""


@dataclass(frozen=True)
class HttpTransport:
    """Posts each request's ``request_xml`` to ``url``."""

    url: str
    timeout_seconds: float = 60.0

    def __call__(self, request: Mapping[str, Any]) -> Response:
        headers = {"Content-Type": "text/xml; charset=utf-8"}
        http_request = urllib.request.Request(
            self.url, request["request_xml"].encode(), headers
        )
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(response.status, response.read().decode(errors="replace"))


@dataclass(frozen=True)
class Outbox:
    """Persisted requests and their responses. Requests with the same ``key`` are sent in ``order_by`` order.

    ``columns`` is the schema of the request metadata stored with each response; ``payload`` declares the columns that
    only the transport needs. A key's requests must be sent sequentially, so a hot key is split into successive waves.
    No task gets more than ``wave_size`` requests per key, and all other keys finish in the first wave.

    Each task flushes to a journal every ``RESPONSES_PER_FLUSH`` responses. If the task or the whole job fails, only
    in-flight requests and those with unflushed responses are resent. Delivery is therefore at-least-once, and requests
    should carry an idempotency key so the receiver can deduplicate. The journal is deleted once its wave is committed.

    Every attempt has a row in ``answers``. ``is_final`` marks the one that completes a request, which is pending
    until then.
    """

    spark: SparkSession
    root: str
    key: str
    order_by: Sequence[str]
    columns: str
    payload: str = ""
    wave_size: int = DEFAULT_WAVE_SIZE

    @property
    def requests(self) -> AppendTable:
        schema = ", ".join(
            filter(None, [self.columns, self.payload, "turn bigint, wave int"])
        )
        return AppendTable(
            self.spark, f"{self.root}/requests", schema, partition_by=["wave"]
        )

    @property
    def answers(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.root}/{_RESPONSES_DIR}",
            f"{self.columns}, {_CALL_SCHEMA}",
        )

    def enqueue(self, df: DataFrame, run: str, sequence_col: str | None = None) -> None:
        """Persist the requests in ``df`` under ``run``.

        If they fit in one wave and a column already numbers them from 1 in send order, per key or per group of keys,
        pass it as ``sequence_col`` to avoid a sort.
        """
        if sequence_col is None:
            df = apply_window_measures(
                df, [self.key], self.order_by, _place=row_number()
            )
            sequence_col = "_place"
        order_cols = {
            "turn": col(sequence_col),
            "wave": bucket_index(col(sequence_col) - 1, self.wave_size),
        }
        self.requests.append(
            df.withColumns(order_cols),
            run,
            n_requests=count("*"),
            n_waves=F.max("wave") + 1,
        )

    def dispatch(
        self,
        run: str,
        transport: Transport,
        senders: int | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        pacing: DispatchPolicy = DispatchPolicy(),
        behind: Sequence[str] = (),
    ) -> DataFrame:
        """Send the pending requests of ``run`` and return all of the run's final responses.

        ``senders`` tasks run in parallel, each handling ``connections`` keys at a time, so a slow key does not block
        others. Transport exceptions are recorded in ``error``. Requests after a failed one are still sent, unless
        ``pacing`` defers them to a later dispatch. A key is also deferred if it has pending requests in any of the
        preceding runs listed in ``behind``.
        """
        senders = senders or self.spark.sparkContext.defaultParallelism
        senders = min(senders, pacing.rate or senders)
        backlog_dfs = [
            self.waiting(prior_run)
            for prior_run in behind
            if self.count_waiting(prior_run)
        ]
        for wave in range(self.requests.measures(run)["n_waves"] or 0):
            pending_df = self._waiting(run, wave)
            n_prior_dispatches = len(self._dispatches(run, wave))
            if n_prior_dispatches and pending_df.isEmpty():
                continue
            if wave and pacing.may_leave_requests:
                pending_df = _anti_join(
                    pending_df, self._waiting(run, wave - 1), [self.key]
                )
            if backlog_dfs:
                pending_df = _anti_join(pending_df, union_all(*backlog_dfs), [self.key])
            sender = _Sender(
                transport,
                self.key,
                connections,
                pacing,
                dispatch_no=n_prior_dispatches + 1,
            )
            self._send_wave(
                pending_df, f"{run}-wave-{wave}-{sender.dispatch_no}", sender, senders
            )
        return self.answers.read_runs(self._dispatches(run)).where("is_final")

    def waiting(self, run: str) -> DataFrame:
        """Return the requests of ``run`` that have no final response yet."""
        return self._without_answered(
            self.requests.read(run), self.answers.read_runs(self._dispatches(run))
        )

    def count_waiting(self, run: str) -> int:
        """Count the pending requests of ``run`` from stored metrics, without scanning any rows."""
        n_final = sum(
            self.answers.measures(name)["n_final"] for name in self._dispatches(run)
        )
        return self.requests.measures(run)["n_requests"] - n_final

    def _dispatches(self, run: str, wave: int | None = None) -> list[str]:
        prefix = f"{run}-wave-" if wave is None else f"{run}-wave-{wave}-"
        return [name for name in self.answers.runs() if name.startswith(prefix)]

    def _waiting(self, run: str, wave: int) -> DataFrame:
        requests_df = self.requests.read(run).where(col("wave") == wave)
        dispatches = self._dispatches(run, wave)
        return (
            self._without_answered(requests_df, self.answers.read_runs(dispatches))
            if dispatches
            else requests_df
        )

    def _without_answered(
        self, requests_df: DataFrame, responses_df: DataFrame
    ) -> DataFrame:
        return _anti_join(
            requests_df, responses_df.where("is_final"), [self.key, "turn"]
        )

    def _send_wave(
        self, pending_df: DataFrame, name: str, sender: "_Sender", n_tasks: int
    ) -> None:
        schema = self.answers.schema
        journals_dir = f"{self.root}/{_JOURNALS_DIR}"
        recovered_df = create_empty_df(self.spark, schema)
        if orphaned := [
            entry
            for entry in storage.child_names(self.spark, journals_dir)
            if entry.startswith(f"{name}.")
        ]:
            folders = (f"{journals_dir}/{entry}" for entry in orphaned)
            recovered_df = self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
            recovered_df = recovered_df.where("NOT is_final").union(
                recovered_df.where("is_final").dropDuplicates([self.key, "turn"])
            )
            pending_df = self._without_answered(pending_df, recovered_df)

        partition_id, tokens = pmod(F.hash(self.key), lit(n_tasks)), {}
        if sender.pacing.rate:
            loads = dict(pending_df.groupBy(partition_id).count().collect())
            tokens = allocate_tokens(
                min(sender.pacing.rate, sum(loads.values()) * sender.pacing.tries),
                loads,
            )
        sorted_df = pending_df.repartitionById(
            n_tasks, partition_id
        ).sortWithinPartitions(self.key, "turn")
        journal_schema = to_arrow_schema(StructType.fromDDL(schema))
        with storage.kept_until_done(self.spark, f"{journals_dir}/{name}.") as folder:
            responses_df = sorted_df.mapInArrow(
                lambda batches: sender.run(batches, folder, journal_schema, tokens),
                schema,
            )
            self.answers.append(
                responses_df.unionByName(recovered_df),
                name,
                n_final=count_if("is_final"),
            )


def find_obsolete_journals(spark: SparkSession, root: str) -> list[str]:
    """Return the journal directories left in the outbox ``root`` by crashed runs whose waves are now committed."""
    names = storage.child_names(spark, f"{root}/{_JOURNALS_DIR}")
    responses = AppendTable(spark, f"{root}/{_RESPONSES_DIR}", "")
    return [
        f"{root}/{_JOURNALS_DIR}/{name}"
        for name in names
        if responses.has(name.rpartition(".")[0])
    ]


def _anti_join(
    requests_df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the requests whose ``keys`` have no match in ``excluded_df``.

    ``excluded_df`` grows with the outbox, but is so small on disk that Spark would broadcast millions of rows through
    the driver. A shuffle hash join avoids that without having to sort the payloads.
    """
    return anti_join(
        requests_df, excluded_df.hint("shuffle_hash"), keys, nulls_match=True
    )


class _ResponseJournal:
    """A log of one task's responses, in small Parquet files that survive task failure. ``add`` is thread-safe.

    A dedicated writer thread flushes batches in the order they fill up. The persisted responses for a key are therefore
    always a prefix of its sequence, and only the sender thread that filled a batch blocks on the write.
    """

    def __init__(self, folder: str, schema: pa.Schema) -> None:
        (self._filesystem, self._folder), self._schema = (
            get_arrow_filesystem(folder),
            schema,
        )
        self._unsaved = []
        self._saved = deque()
        self._lock = threading.Lock()
        self._writer = ThreadPoolExecutor(1)
        self._filesystem.create_dir(self._folder)

    def earlier_answers(self) -> Iterator[dict[str, Any]]:
        """Yield the responses persisted by failed attempts of this task."""
        for file in self._filesystem.get_file_info(fs.FileSelector(self._folder)):
            if not file.base_name.startswith("."):
                with pq.ParquetFile(
                    file.path, filesystem=self._filesystem
                ) as parquet_file:
                    yield from parquet_file.read().to_pylist()

    def add(self, response: Mapping[str, Any]) -> None:
        with self._lock:
            self._unsaved.append(response)
            if len(self._unsaved) < RESPONSES_PER_FLUSH:
                return
            flush_future, self._unsaved = (
                self._writer.submit(self._write, self._unsaved),
                [],
            )
        flush_future.result()

    def close(self) -> None:
        self._writer.shutdown()
        if self._unsaved:
            self._write(self._unsaved)

    def take_saved(self) -> Iterator[pa.RecordBatch]:
        while self._saved:
            yield self._saved.popleft()

    def _write(self, responses: list[Mapping[str, Any]]) -> None:
        batch = pa.RecordBatch.from_pylist(responses, self._schema)
        file_name = f"{uuid.uuid4().hex}.parquet"
        with self._filesystem.open_output_stream(
            f"{self._folder}/.{file_name}", buffer_size=1 << 16
        ) as file:
            pq.write_table(
                pa.table(batch), file, use_dictionary=False, write_statistics=False
            )
        self._filesystem.move(
            f"{self._folder}/.{file_name}", f"{self._folder}/{file_name}"
        )
        self._saved.append(batch)


@dataclass(frozen=True)
class _Sender:
    """Executor-side logic that sends one partition of a wave."""

    transport: Transport
    key: str
    connections: int
    pacing: DispatchPolicy = DispatchPolicy()
    dispatch_no: int = 1

    def run(
        self,
        batches: Iterator[pa.RecordBatch],
        folder: str,
        schema: pa.Schema,
        tokens: Mapping[int, int],
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests, presorted by key and ``turn``. Each thread handles one key at a time."""
        partition_id = TaskContext.get().partitionId()
        get_request_id = itemgetter(self.key, "turn")
        journal = _ResponseJournal(f"{folder}/{partition_id}", schema)
        breaker = CircuitBreaker(self.pacing.breaks_after)
        recovered = list(journal.earlier_answers())
        completed = {
            get_request_id(response): response
            for response in recovered
            if response["is_final"]
        }
        yield pa.RecordBatch.from_pylist(
            [*completed.values(), *(row for row in recovered if not row["is_final"])],
            schema,
        )
        acquire_token = (
            TokenBucket(tokens.get(partition_id, 1)).token
            if self.pacing.rate
            else nullcontext
        )
        thread_local = threading.local()

        def init_transport() -> None:
            thread_local.transport = copy.deepcopy(self.transport)

        def send_in_order(key_requests: list[dict[str, Any]]) -> None:
            for response in self._calls(
                key_requests, thread_local.transport, acquire_token, breaker
            ):
                journal.add(response)

        pending = (
            row
            for batch in batches
            for row in _iter_row_dicts(batch)
            if get_request_id(row) not in completed
        )
        with closing(journal), ThreadPoolExecutor(
            self.connections, initializer=init_transport
        ) as pool:
            running = set()
            for _, key_requests in groupby(pending, itemgetter(self.key)):
                running.add(pool.submit(send_in_order, list(key_requests)))
                if len(running) > self.connections:
                    finished, running = wait(running, return_when=FIRST_COMPLETED)
                    for future in finished:
                        future.result()
                    yield from journal.take_saved()
            for future in running:
                future.result()
        yield from journal.take_saved()

    def _calls(
        self,
        key_requests: list[dict[str, Any]],
        transport: Transport,
        acquire_token: Callable[[], AbstractContextManager],
        breaker: CircuitBreaker,
    ) -> Iterator[dict[str, Any]]:
        """Send one key's requests with retries and yield each attempt's result. Stop at the first deferred request."""
        # Another task may have only just made this key's previous call.
        pacing = self.pacing
        last_call_time = time.monotonic()
        for request in key_requests:
            for attempt_no in range(1, pacing.tries + 1):
                if breaker.is_open:
                    return
                sleep_until(last_call_time + pacing.pause_for(request, attempt_no))
                with acquire_token():
                    response = _send_request(transport, request)
                has_failed = response.get("http_code") != HTTPStatus.OK
                last_call_time = time.monotonic()
                breaker.record(has_failed)
                is_final = not has_failed or (
                    attempt_no == pacing.tries
                    and not (pacing.holds_keys or breaker.is_open)
                )
                yield dict(
                    request,
                    **response,
                    dispatch_no=self.dispatch_no,
                    attempt_no=attempt_no,
                    is_final=is_final,
                )
                if is_final:
                    break
            else:
                return


def _send_request(transport: Transport, request: Mapping[str, Any]) -> dict[str, Any]:
    try:
        return Response(*transport(request))._asdict()
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}"}


def _iter_row_dicts(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    """Iterate over rows like ``batch.to_pylist()``. Strings and timestamps use NumPy, which is several times faster."""
    names = batch.schema.names
    fast_types = (pa.string(), pa.timestamp("us"))
    columns = (
        (
            column.to_numpy(zero_copy_only=False).tolist()
            if column.type in fast_types
            else column.to_pylist()
        )
        for column in batch.columns
    )
    return (dict(zip(names, values)) for values in zip(*columns))
