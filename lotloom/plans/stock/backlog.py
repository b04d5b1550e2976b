"""Rate-limited dispatch of a backlog of stock commands to the MES."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotloom.operators.joins import anti_join
from lotloom.plans.stock.messages import SenderConfig, takes_box_back
from lotloom.plans.stock.sync import BACKLOG_OUTBOX, save_requests, stock_outbox
from lotloom.sinks.dispatch import DEFAULT_WAVE_SIZE, Outbox, Transport
from lotloom.sinks.pacing import DispatchPolicy
from lotloom.sinks.tables import format_run_name
from lotloom.storage import scratch_scope

COMMAND_COLUMNS = ["order_no", "event_ts", "box_no", "direction"]

_JOB = "backlog"


@dataclass(frozen=True)
class CommandBacklog:
    """A queue of commands persisted under ``store``, each with a transaction ID that is stable across retries and runs.

    Commands can be added at any time. Each order's commands are sent in load order, and within a load by timestamp,
    box and direction.
    """

    spark: SparkSession
    store: str
    wave_size: int = DEFAULT_WAVE_SIZE
    sender: SenderConfig = SenderConfig()

    @property
    def outbox(self) -> Outbox:
        return replace(
            stock_outbox(self.spark, self.store, BACKLOG_OUTBOX),
            wave_size=self.wave_size,
        )

    def load(self, commands: DataFrame, run_ts: datetime) -> None:
        """Enqueue a request for each command not previously loaded. Does nothing if ``run_ts`` was already loaded."""
        run_name = format_run_name(_JOB, run_ts)
        requests = self.outbox.requests
        if requests.has(run_name):
            return
        deduplicated = commands.select(*COMMAND_COLUMNS).distinct()
        new_commands = anti_join(
            deduplicated, requests.read(), COMMAND_COLUMNS, nulls_match=True
        )
        # Backlog commands have no movement or customer lot, so direction is the only sort key after the box.
        null_string = lit(None).cast("string")
        with_sort_keys = new_commands.withColumns(
            {
                "movement": null_string,
                "customer_lot": null_string,
                "step": col("direction"),
            }
        )
        with scratch_scope(self.spark):
            save_requests(with_sort_keys, self.outbox, run_name, run_ts, self.sender)

    def work_off(
        self,
        transport: Transport,
        rate_limit: int | None,
        tries: int = 3,
        pause_seconds: float = 1.0,
        breaks_after: int | None = None,
    ) -> int:
        """Send requests not yet accepted, at up to ``rate_limit`` calls per second, and return how many remain.

        A request that exhausts its ``tries`` blocks later requests for the same order, including those in later loads,
        until the next run. Other orders continue until ``breaks_after`` consecutive failures trip the task's circuit
        breaker. Retries and box stock-outs wait at least ``pause_seconds`` after the order's previous call.
        """
        policy_options = {
            "pauses_before": takes_box_back,
            "holds_keys": True,
            "breaks_after": breaks_after,
        }
        policy = DispatchPolicy(rate_limit, tries, pause_seconds, **policy_options)
        outbox = self.outbox
        pending_runs = [
            run_name
            for run_name in outbox.requests.runs()
            if outbox.count_waiting(run_name)
        ]
        for index, run_name in enumerate(pending_runs):
            outbox.dispatch(
                run_name, transport, pacing=policy, behind=pending_runs[:index]
            )
        return sum(map(outbox.count_waiting, pending_runs))

    def count_waiting(self) -> int:
        return sum(map(self.outbox.count_waiting, self.outbox.requests.runs()))

    def calls(self) -> DataFrame:
        """Return every call so far, with its load's ``run_no``, its ``attempt_no`` within that run, and its outcome."""
        return self.outbox.answers.read().withColumnRenamed("dispatch_no", "run_no")
