"""Command-line interface for scheduled jobs: ``python -m lotloom JOB --tables DIR --store DIR``."""

import importlib
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotloom.plans.closing.audits import check_quantities
from lotloom.plans.closing.job import ClosingJob
from lotloom.plans.confirmations.job import ConfirmationJob
from lotloom.plans.interfaces.imports import TableImport
from lotloom.plans.interfaces.load import load_interfaces
from lotloom.plans.replicas.layouts import HOLDS, LABELS
from lotloom.plans.replicas.repair import repair_labels
from lotloom.plans.replicas.sync import ChangeDrain, ReplicaSync
from lotloom.plans.sensors.archive import SensorArchive
from lotloom.plans.sensors.buffers import BufferDrain
from lotloom.plans.sensors.loading import SensorLoader
from lotloom.plans.standards.times import publish_standard_times
from lotloom.plans.stock.backlog import CommandBacklog
from lotloom.plans.stock.messages import SenderConfig, takes_box_back
from lotloom.plans.stock.movements import Cursors, StockTables
from lotloom.plans.stock.packing import BucketedReceipts
from lotloom.plans.stock.sync import RequestsDeferredError, StockSync, send_if_rendered
from lotloom.plans.yields.export import deliver_files, export_day
from lotloom.session import build_session
from lotloom.sinks.dispatch import HttpTransport
from lotloom.sinks.pacing import DispatchPolicy
from lotloom.sinks.retention import save_retention_report, find_superseded_table_files
from lotloom.sources.database import Database
from lotloom.sources.parameters import (
    CLIENT_PARAMETER,
    LIVE_SCOPE,
    Scope,
    lookup_parameter,
)
from lotloom.sources.tables import SCHEMAS, table_path
from lotloom.storage import materialize, scratch_scope
from lotloom.streaming.ledger import SettlementStream
from lotloom.streaming.monitors import CallHealthMonitor, SensorHourMonitor
from lotloom.streaming.orders import CompletionStream
from lotloom.streaming.replicas import ReplicaStream
from lotloom.streaming.runner import read_stream
from lotloom.streaming.state import ChainedQuery
from lotloom.streaming.stock import MovementStream, ReceiptBoxStream, StockSyncStream
from lotloom.systems import (
    DatabaseSystem,
    FolderSystem,
    System,
    ExternalTable,
    get_input_table,
    read_input,
)

_LAYOUTS = {layout.name: layout for layout in (LABELS, HOLDS)}

_OPTIONS = {
    "--tables": {
        "required": True,
        "help": "folder of input tables as NAME.parquet or, for a batch job, a JDBC URL",
    },
    "--target": {"help": "folder or JDBC URL of the system to deliver to"},
    "--connections": {
        "type": Path,
        "help": "JSON file that gives each JDBC URL its properties, such as the user",
    },
    "--store": {
        "required": True,
        "help": "folder in which the job keeps its output and its progress",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "run time, by default now; the same time resumes a run",
    },
    "--client": {"default": LIVE_SCOPE.client, "help": "ERP client"},
    "--parameters": {
        "help": f"Parquet table (name, value) whose {CLIENT_PARAMETER} replaces --client"
    },
    "--plant": {"default": LIVE_SCOPE.plant},
    "--planner": {"default": LIVE_SCOPE.planner},
    "--url": {"required": True, "help": "address of the MES's SOAP service"},
    "--sender": {
        "type": Path,
        "help": "JSON file with the site's request header fields",
    },
    "--rate": {
        "type": int,
        "help": "the most calls to the MES in any second; by default there is no limit",
    },
    "--tries": {"type": int, "default": 1, "help": "the most calls for one request"},
    "--pause": {
        "type": float,
        "help": "seconds before a first retry (default 1) and, if given, before a take-back",
    },
    "--break-after": {
        "type": int,
        "help": "failed calls in a row after which the rest waits for the next run",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "where to start if the store is empty",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "the last posted day, for a client without ledger rows",
    },
    "--orders": {"required": True, "help": "text file with one order number per line"},
    "--commands": {
        "help": "Parquet files of commands (order_no, event_ts, box_no, direction) to add first"
    },
    "--changes": {"help": "Parquet files of changes to add to the log first"},
    "--outbox": {"required": True, "help": "folder of the files for the customer"},
    "--to": {"required": True, "help": "folder to deliver to"},
    "--every": {
        "help": "keep running with this trigger interval, such as '1 minute'; else stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files to take at once; by default all that are waiting",
    },
    "--net-across-runs": {
        "action": "store_true",
        "help": "let earlier runs' take-backs cancel later returns",
    },
    "--skip-closed": {
        "action": "store_true",
        "help": "leave out the orders that an earlier run has closed",
    },
    "--out": {
        "help": "new folder to write the rows to as Parquet; else print the first of them"
    },
    "--by": {"required": True, "help": "the column to cut the table by"},
    "--slices": {"type": int, "default": 16, "help": "how many ranges to read at once"},
    "--buckets": {
        "type": int,
        "required": True,
        "help": "number of buckets, each of which is one task of a join",
    },
    "--labels": {
        "default": "labels",
        "help": "name of the source's label table, which has the replica's columns",
    },
    "table": {"choices": list(SCHEMAS)},
    "replica": {"choices": list(_LAYOUTS)},
    "query": {
        "help": "a query under lotloom.plans, such as stock.queries.missed_receipts"
    },
}
_BATCH_OPTIONS = "--tables --connections --store --at"
_STREAM_OPTIONS = "--tables --store --every --files-per-batch"
_MES_OPTIONS = "--url --sender --rate --tries --pause --break-after"
_SCOPE_OPTIONS = "--client --parameters --plant --planner"


@dataclass(frozen=True)
class _JobContext:
    spark: SparkSession
    options: Namespace

    def system(self, location: str) -> System:
        if not location.startswith("jdbc:"):
            return FolderSystem(self.spark, location)
        properties = (
            json.loads(self.options.connections.read_text())
            if self.options.connections
            else {}
        )
        return DatabaseSystem(
            Database(self.spark, location, properties.get(location, {}))
        )

    def target(self) -> System | None:
        return self.system(self.options.target) if self.options.target else None

    def table(self, name: str) -> DataFrame:
        return read_input(self.system(self.options.tables), name)

    def stock_tables(self) -> StockTables:
        return StockTables(
            *map(self.table, ["stock_docs", "pack_lines", "work_orders"])
        )

    def stream(self, name: str) -> DataFrame:
        return read_stream(
            self.spark,
            table_path(self.options.tables, name),
            name,
            self.options.files_per_batch,
        )

    def scope(self) -> Scope:
        client = self.options.client
        if self.options.parameters:
            client = lookup_parameter(
                self.spark.read.parquet(self.options.parameters), CLIENT_PARAMETER
            )
        return Scope(client, self.options.plant, self.options.planner)

    def orders(self) -> DataFrame:
        return self.spark.read.text(self.options.orders).toDF("order_no")

    def cursors(self) -> Cursors:
        return Cursors(self.options.since, self.options.since)

    def sender(self) -> SenderConfig:
        return (
            SenderConfig(**json.loads(self.options.sender.read_text()))
            if self.options.sender
            else SenderConfig()
        )

    def stock_sync(self) -> StockSync:
        options = self.options
        pause_kwargs = (
            {}
            if options.pause is None
            else {"pause_seconds": options.pause, "pauses_before": takes_box_back}
        )
        policy = DispatchPolicy(
            options.rate,
            options.tries,
            breaks_after=options.break_after,
            **pause_kwargs,
        )
        return StockSync(
            self.spark,
            options.store,
            HttpTransport(options.url),
            self.sender(),
            pacing=policy,
        )

    def confirmations(self) -> ConfirmationJob:
        return ConfirmationJob(
            self.spark, self.options.store, self.table("posting_ledger"), self.target()
        )

    def closing(self) -> ClosingJob:
        inputs = self.table("wip_lots"), self.table("work_orders"), self.scope()
        return ClosingJob(
            self.spark,
            self.options.store,
            *inputs,
            self.options.skip_closed,
            self.target(),
        )

    def archive(self) -> SensorArchive:
        return SensorArchive(self.spark, f"{self.options.store}/sensor_archive")


_Job = Callable[[_JobContext, Namespace], StreamingQuery | ChainedQuery | None]
_JOBS: dict[str, tuple[_Job, list[str]]] = {}


def _register_job(name: str, options: str) -> Callable[[_Job], _Job]:
    def register(job_fn: _Job) -> _Job:
        _JOBS[name] = job_fn, options.split()
        return job_fn

    return register


@_register_job(
    "stock-sync",
    f"{_BATCH_OPTIONS} {_MES_OPTIONS} --since --net-across-runs {_SCOPE_OPTIONS}",
)
def _sync_stock(run: _JobContext, options: Namespace):
    """Send new stock movements to the MES."""
    tables = run.stock_tables()
    run.stock_sync().run(
        tables, run.scope(), options.at, run.cursors(), options.net_across_runs
    )


@_register_job(
    "stock-replay", f"{_BATCH_OPTIONS} {_MES_OPTIONS} --orders {_SCOPE_OPTIONS}"
)
def _replay_stock(run: _JobContext, options: Namespace):
    """Resend all receipts for the listed orders."""
    run.stock_sync().replay(run.stock_tables(), run.scope(), run.orders(), options.at)


@_register_job("stock-backlog", f"--store --at --commands {_MES_OPTIONS}")
def _process_stock_backlog(run: _JobContext, options: Namespace):
    """Process the stock command backlog. The job fails if an order is deferred, and the next run resumes from there."""
    backlog = CommandBacklog(run.spark, options.store, sender=run.sender())
    if options.commands:
        backlog.load(run.spark.read.parquet(options.commands), options.at)
    transport = partial(send_if_rendered, HttpTransport(options.url))
    pause_seconds = (
        DispatchPolicy.pause_seconds if options.pause is None else options.pause
    )
    if n_deferred := backlog.work_off(
        transport, options.rate, options.tries, pause_seconds, options.break_after
    ):
        raise RequestsDeferredError(
            f"{n_deferred} requests of the backlog wait for the next run"
        )


@_register_job("bucket-receipts", "--tables --connections --store --buckets")
def _bucket_receipts(run: _JobContext, options: Namespace):
    """Write receipts and pack lines with matching bucketing, so that reports can join them without a shuffle."""
    BucketedReceipts(run.spark, options.store).load(
        run.table("stock_docs"), run.table("pack_lines"), options.buckets
    )


@_register_job("confirm", f"{_BATCH_OPTIONS} --target --last-day {_SCOPE_OPTIONS}")
def _post_confirmations(run: _JobContext, options: Namespace):
    """Settle the posting ledger and post the outstanding days."""
    job, scope = run.confirmations(), run.scope()
    job.settle(run.table("erp_results"), scope.client, scope.plant, options.at)
    job.post(run.table("production_ops"), scope.client, options.at, options.last_day)


@_register_job("repost", f"{_BATCH_OPTIONS} --target --orders {_SCOPE_OPTIONS}")
def _repost_confirmations(run: _JobContext, options: Namespace):
    """Post the listed orders' late, rejected, failed or cancelled days."""
    run.confirmations().repost(
        run.table("production_ops"), run.scope().client, run.orders(), options.at
    )


@_register_job("close-day", f"{_BATCH_OPTIONS} --target --skip-closed {_SCOPE_OPTIONS}")
def _close_day(run: _JobContext, options: Namespace):
    """Close the completed orders with stock received yesterday."""
    run.closing().close_daily(options.at.date())


@_register_job(
    "close-month", f"{_BATCH_OPTIONS} --target --skip-closed {_SCOPE_OPTIONS}"
)
def _close_month(run: _JobContext, options: Namespace):
    """Close the completed orders with stock received this month."""
    run.closing().close_month_to_date(options.at.date())


@_register_job(
    "close-catch-up", f"{_BATCH_OPTIONS} --target --skip-closed {_SCOPE_OPTIONS}"
)
def _close_catch_up(run: _JobContext, options: Namespace):
    """Backfill order closings for every day since the last closing."""
    run.closing().catch_up(options.at.date())


@_register_job(
    "close-listed", f"{_BATCH_OPTIONS} --target --skip-closed --orders {_SCOPE_OPTIONS}"
)
def _close_listed_orders(run: _JobContext, options: Namespace):
    """Close the listed orders."""
    run.closing().close_listed(run.orders(), options.at)


@_register_job("check-quantities", _BATCH_OPTIONS)
def _check_quantities(run: _JobContext, options: Namespace):
    """Report the work orders whose received quantity differs from the ordered quantity."""
    check_quantities(
        run.table("wip_lots"),
        run.table("work_orders"),
        options.store,
        options.at.date(),
    )


@_register_job("sync-replica", f"replica {_BATCH_OPTIONS} --changes")
def _sync_replica(run: _JobContext, options: Namespace):
    """Apply pending changes to a replica. An empty store is bootstrapped from the input change log."""
    layout = _LAYOUTS[options.replica]
    sync = ReplicaSync(
        run.spark, options.store, layout, *layout.split(run.table(layout.log_table))
    )
    if options.changes:
        sync.receive(
            run.spark.read.schema(SCHEMAS[layout.log_table]).parquet(options.changes)
        )
    sync.run()


@_register_job("drain-log", "replica --tables --connections --store --target")
def _drain_change_log(run: _JobContext, options: Namespace):
    """Apply a source's change log to a replica (in the store by default) and delete applied changes from the source."""
    source = run.system(options.tables)
    target = run.system(options.target or options.store)
    ChangeDrain(
        run.spark, options.store, _LAYOUTS[options.replica], source, target
    ).run()


@_register_job("repair-labels", "--tables --connections --store --target --labels")
def _repair_labels(run: _JobContext, options: Namespace):
    """Reconcile the label replica (in the store by default) with the source's label table."""
    labels_df = materialize(
        run.system(options.tables).read(
            ExternalTable(options.labels, LABELS.schema, LABELS.keys)
        )
    )
    repair_labels(labels_df, run.system(options.target or options.store), options.store)


@_register_job("import-table", "table --tables --connections --store --by --slices")
def _import_table(run: _JobContext, options: Namespace):
    """Copy a full table into the store, reading balanced range partitions in parallel."""
    table_import = TableImport(
        run.spark, options.store, get_input_table(options.table), options.by
    )
    table_import.run(run.system(options.tables), options.slices)


@_register_job("standard-times", f"{_BATCH_OPTIONS} --target")
def _publish_standard_times(run: _JobContext, options: Namespace):
    """Compute and publish the standard times."""
    publish_standard_times(
        run.table("time_settings"), options.store, options.at, run.target()
    )


@_register_job("load-interfaces", f"{_BATCH_OPTIONS} --target {_SCOPE_OPTIONS}")
def _load_interfaces(run: _JobContext, options: Namespace):
    """Deliver the day's confirmations, closings and standard times, by default to STORE/interfaces."""
    target = run.system(options.target or f"{options.store}/interfaces")
    load_interfaces(
        run.spark,
        run.system(options.tables),
        target,
        options.store,
        run.scope(),
        options.at.date(),
    )


@_register_job("export-yield", "--tables --connections --outbox --at")
def _export_yield(run: _JobContext, options: Namespace):
    """Write yesterday's yield file."""
    export_day(run.table("wip_lots"), options.outbox, options.at.date())


@_register_job("deliver-yield", "--store --outbox --to")
def _deliver_yield(run: _JobContext, options: Namespace):
    """Deliver pending yield files."""
    deliver_files(run.spark, options.outbox, options.to, options.store)


@_register_job("archive-sensors", _STREAM_OPTIONS)
def _archive_sensors(run: _JobContext, options: Namespace):
    """Drain the sensor buffers into the CSV archive."""
    return run.archive().drain(run.stream("sensor_readings"), options.every)


@_register_job("drain-sensor-tables", _BATCH_OPTIONS)
def _drain_sensor_tables(run: _JobContext, options: Namespace):
    """Move rows from the FEED_buffer tables into the CSV archive, and report the superseded staging files."""
    drain = BufferDrain(run.system(options.tables), run.archive())
    report_path = f"{options.store}/reports/drained_copies"
    drain.run()
    save_retention_report(
        run.spark, report_path, options.at.date(), drain.superseded_files()
    )


@_register_job("compact-sensors", "--store --at")
def _compact_sensors(run: _JobContext, options: Namespace):
    """Compact the archive into one file per device and day, and report its live and superseded folders."""
    archive = run.archive()
    report_path = f"{options.store}/reports/sensor_archive_folders"
    archive.compact()
    save_retention_report(
        run.spark,
        report_path,
        options.at.date(),
        archive.superseded_folders(),
        archive.live_folders(),
    )


@_register_job("list-superseded", "--store --at")
def _list_superseded_files(run: _JobContext, options: Namespace):
    """Report the table files that the store no longer references and that can be expired."""
    superseded = find_superseded_table_files(run.spark, options.store)
    save_retention_report(
        run.spark,
        f"{options.store}/reports/superseded_files",
        options.at.date(),
        superseded,
    )


@_register_job("load-sensors", "--store --every")
def _load_sensors(run: _JobContext, options: Namespace):
    """Load newly archived readings into a typed table."""
    return SensorLoader(run.spark, options.store).load(
        run.archive().drained_folder, options.every
    )


@_register_job("stream-replica", f"replica {_STREAM_OPTIONS}")
def _stream_replica(run: _JobContext, options: Namespace):
    """Stream changes into a replica in log order."""
    layout = _LAYOUTS[options.replica]
    return ReplicaStream(run.spark, options.store, layout).start(
        run.stream(layout.log_table), options.every
    )


@_register_job("stream-stock-feed", f"{_STREAM_OPTIONS} --since {_SCOPE_OPTIONS}")
def _stream_stock_feed(run: _JobContext, options: Namespace):
    """Incrementally update the netted stock feed."""
    job = MovementStream(
        run.spark, options.store, run.table, run.scope(), run.cursors()
    )
    return job.start(run.stream("stock_docs"), run.stream("pack_lines"), options.every)


@_register_job(
    "stream-stock-sync", f"{_STREAM_OPTIONS} {_MES_OPTIONS} --since {_SCOPE_OPTIONS}"
)
def _stream_stock_sync(run: _JobContext, options: Namespace):
    """Send stock movements to the MES as their documents arrive."""
    job = StockSyncStream(run.stock_sync(), run.table, run.scope(), run.cursors())
    return job.start(run.stream("stock_docs"), run.stream("pack_lines"), options.every)


@_register_job("stream-boxes", f"{_STREAM_OPTIONS} {_SCOPE_OPTIONS}")
def _stream_box_matches(run: _JobContext, options: Namespace):
    """Match receipts with pack lines as both arrive."""
    job = ReceiptBoxStream(run.spark, options.store, run.scope())
    return job.start(run.stream("stock_docs"), run.stream("pack_lines"), options.every)


@_register_job("stream-settlement", f"{_STREAM_OPTIONS} {_SCOPE_OPTIONS}")
def _stream_settlement(run: _JobContext, options: Namespace):
    """Settle pending postings as result lines arrive."""
    job = SettlementStream(
        run.spark, options.store, run.table("posting_ledger"), run.scope()
    )
    return job.start(run.stream("erp_results"), options.every)


@_register_job("stream-completion", _STREAM_OPTIONS)
def _stream_completion(run: _JobContext, options: Namespace):
    """Track the completion progress of each work order."""
    return CompletionStream(run.spark, options.store, run.table).start(
        run.stream("wip_lots"), options.every
    )


@_register_job("stream-call-health", _STREAM_OPTIONS)
def _stream_call_health(run: _JobContext, options: Namespace):
    """Monitor the MES interface for outages."""
    return CallHealthMonitor(run.spark, options.store).start(
        run.stream("mes_calls"), options.every
    )


@_register_job("stream-sensor-hours", _STREAM_OPTIONS)
def _stream_sensor_hours(run: _JobContext, options: Namespace):
    """Incrementally update hourly sensor statistics."""
    return SensorHourMonitor(run.spark, options.store).start(
        run.stream("sensor_readings"), options.every
    )


@_register_job("report", "query --tables --out")
def _run_report(run: _JobContext, options: Namespace):
    """Run a report or extract with its default parameters."""
    module_name, _, query_name = options.query.rpartition(".")
    report_df = getattr(
        importlib.import_module(f"lotloom.plans.{module_name}"), query_name
    )(run.spark, options.tables)
    if options.out:
        report_df.write.parquet(options.out)
    else:
        report_df.show(truncate=60)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="lotloom", description="Run one of the factory's data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job_fn, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        for option in options:
            job_parser.add_argument(option, **_OPTIONS[option])
        job_parser.set_defaults(at=datetime.now())
    return parser.parse_args(argv)


def run_job(spark: SparkSession, options: Namespace) -> None:
    """Run the selected job and block until it terminates."""
    job_fn, _ = _JOBS[options.job]
    if query := job_fn(_JobContext(spark, options), options):
        query.awaitTermination()


def main() -> None:
    options = parse_arguments()
    with build_session(f"lotloom {options.job}") as spark, scratch_scope(spark):
        run_job(spark, options)
