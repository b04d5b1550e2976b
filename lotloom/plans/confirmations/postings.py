"""Build confirmations from finished operations. Each order-day is validated, numbered and written as one unit."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from lotloom.functions.numbers import sum_counts
from lotloom.functions.text import parse_unsigned_int
from lotloom.functions.times import parse_day
from lotloom.operators.identifiers import assign_batch_ids
from lotloom.operators.joins import join_lookup
from lotloom.plans.confirmations.ledger import (
    EXEC_TYPE_ADD,
    ORDER_DAY_KEY,
    PENDING,
    WRITE_FAILED,
    check_posting_eligibility,
)
from lotloom.session import run_concurrently
from lotloom.sinks.reports import build_alert_from_count, get_alert_table
from lotloom.sinks.tables import AppendTable
from lotloom.systems import System, ExternalTable

_COUNTER_DIGITS = 9

_KEY_SCHEMA = (
    "batch_id string, plant string, order_no string, op_no string, counter bigint"
)
HEADER_SCHEMA = f"""
    {_KEY_SCHEMA}, rework_flag string, good_qty decimal(18,3), scrap_qty decimal(18,3), posting_date string,
    client string"""
COMPONENT_SCHEMA = f"{_KEY_SCHEMA}, material string, material_lot string, client string"
CONTROL_SCHEMA = (
    f"{_KEY_SCHEMA}, event_ts timestamp_ntz, exec_type string, client string"
)
POSTING_SCHEMA = f"""
    {HEADER_SCHEMA}, event_ts timestamp_ntz, components array<struct<material: string, material_lot: string>>,
    source_counter string, is_sound boolean"""
DEAD_LETTER_SCHEMA = """
    order_no string, posting_date string, row_count bigint, bad_counter_rows bigint, missing_op_rows bigint,
    bad_date boolean, withheld_components bigint"""

CONFIRMATION = ExternalTable("CONFIRMATION", HEADER_SCHEMA)
COMPONENT = ExternalTable("COMPONENT", COMPONENT_SCHEMA)
CONTROL = ExternalTable("CONTROL", CONTROL_SCHEMA)


def validate_order_days(ops: DataFrame, counter_col: str = "counter") -> DataFrame:
    """Return one row per order-day with error counts, max counter (``top_counter``) and validity (``is_sound``)."""
    order_day_stats = ops.groupBy(*ORDER_DAY_KEY).agg(
        count("*").alias("row_count"),
        (count("*") - count(_parse_day_counter(counter_col))).alias("bad_counter_rows"),
        count_if(col("op_no").isNull()).alias("missing_op_rows"),
        parse_day("posting_date").isNull().alias("bad_date"),
        sum_counts(array_size("components")).alias("withheld_components"),
        F.max(_parse_day_counter(counter_col)).alias("top_counter"),
    )
    is_valid = (
        (col("bad_counter_rows") == 0)
        & (col("missing_op_rows") == 0)
        & ~col("bad_date")
    )
    return order_day_stats.withColumn("is_sound", is_valid)


def accumulate_counter_offsets(order_days: DataFrame) -> DataFrame:
    """Increase each day's ``counter_offset`` by the sum of ``top_counter`` over the order's preceding valid days."""
    preceding_days = (
        Window.partitionBy("order_no")
        .orderBy("posting_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_total = F.sum(when(col("is_sound"), col("top_counter"))).over(
        preceding_days
    )
    return order_days.withColumn(
        "counter_offset", col("counter_offset") + coalesce(preceding_total, lit(0))
    )


def get_eligible_order_days(
    ops: DataFrame, ledger: DataFrame, client: str
) -> DataFrame:
    """Return the order-days of ``ops`` eligible for posting, with their validation results and counter offsets."""
    return accumulate_counter_offsets(
        check_posting_eligibility(validate_order_days(ops), ledger, client).filter(
            "admitted"
        )
    )


def assign_batch_ids_and_counters(
    ops: DataFrame,
    ledger: DataFrame,
    client: str,
    run_ts: datetime,
    last_batch_id: str | None = None,
) -> DataFrame:
    """Return the rows of eligible order-days with their batch id and running counter, as ``POSTING_SCHEMA``.

    A multi-day run produces the same numbering as one run per day.
    """
    order_days = assign_batch_ids(
        get_eligible_order_days(ops, ledger, client),
        "order_no",
        ["posting_date"],
        run_ts,
        last_batch_id,
    )
    eligible_ops = join_lookup(
        ops,
        order_days.select(*ORDER_DAY_KEY, "batch_id", "counter_offset", "is_sound"),
        ORDER_DAY_KEY,
        "inner",
        nulls_match=True,
    )
    return eligible_ops.withColumns(
        {
            "source_counter": col("counter"),
            "counter": _parse_day_counter("counter") + col("counter_offset"),
            "client": lit(client),
        }
    )


def build_ledger_rows(postings: DataFrame) -> DataFrame:
    """Build one ledger row per batch and counter: ``PENDING``, or ``WRITE_FAILED`` if the order-day is invalid."""
    return postings.select(
        "batch_id",
        "order_no",
        "counter",
        "posting_date",
        "client",
        lit(EXEC_TYPE_ADD).alias("exec_type"),
        when(col("is_sound"), PENDING).otherwise(WRITE_FAILED).alias("status"),
        lit(None).cast("string").alias("original_posting_date"),
    ).distinct()


@dataclass(frozen=True)
class ConfirmationTables:
    """The three ERP input tables, plus the quarantine, dead-letter and alert tables for invalid order-days."""

    headers: AppendTable
    components: AppendTable
    control: AppendTable
    quarantine: AppendTable
    dead_letters: AppendTable
    alerts: AppendTable

    @classmethod
    def under(cls, spark: SparkSession, store: str) -> "ConfirmationTables":
        return cls(
            AppendTable(spark, f"{store}/confirmation_headers", HEADER_SCHEMA),
            AppendTable(spark, f"{store}/confirmation_components", COMPONENT_SCHEMA),
            AppendTable(spark, f"{store}/confirmation_control", CONTROL_SCHEMA),
            AppendTable(spark, f"{store}/confirmation_quarantine", POSTING_SCHEMA),
            AppendTable(
                spark, f"{store}/confirmation_dead_letters", DEAD_LETTER_SCHEMA
            ),
            get_alert_table(spark, store),
        )

    def write(self, postings: DataFrame, run_name: str) -> None:
        """Write valid order-days and quarantine invalid ones, each as a whole.

        Control rows release a batch to the ERP, so they are written last. Row counts are collected during each
        write. If there are dead letters, a single alert reports their count.
        """
        valid_postings = postings.filter(col("is_sound"))
        n_rows = count("*")
        run_concurrently(
            postings.sparkSession,
            lambda: self._withhold(postings.filter(~col("is_sound")), run_name),
            lambda: self.headers.append(valid_postings, run_name, n_rows=n_rows),
            lambda: self.components.append(
                valid_postings.select("*", inline("components")),
                run_name,
                n_rows=n_rows,
            ),
        )
        # Deduplicate: rework repeats an operation, and the ERP rejects duplicate control rows.
        control_rows = valid_postings.select(
            "batch_id", "plant", "order_no", "op_no", "counter", "event_ts", "client"
        ).distinct()
        self.control.append(
            control_rows.withColumn("exec_type", lit(EXEC_TYPE_ADD)),
            run_name,
            n_rows=n_rows,
        )

    def row_counts(self, run_name: str) -> dict[str, int]:
        """Return the number of rows the run wrote to each table, without scanning the data."""
        return {
            name: table.measures(run_name)["n_rows"]
            for name, table in vars(self).items()
            if table is not self.alerts
        }

    def deliver(self, target: System, run_name: str) -> None:
        """Append the run's output to the ERP tables in ``target``, writing the control rows last."""
        for target_table, source_table in (
            (CONFIRMATION, self.headers),
            (COMPONENT, self.components),
            (CONTROL, self.control),
        ):
            target.append(target_table, source_table.read(run_name), run_name)

    def _withhold(self, invalid_postings: DataFrame, run_name: str) -> None:
        self.quarantine.append(invalid_postings, run_name, n_rows=count("*"))
        dead_letters = validate_order_days(
            self.quarantine.read(run_name), "source_counter"
        )
        self.dead_letters.append(dead_letters, run_name, n_rows=count("*"))
        if n_dead_letters := self.dead_letters.measures(run_name)["n_rows"]:
            detail = f"order-days were withheld from the ERP by {run_name}"
            self.alerts.append(
                build_alert_from_count(
                    invalid_postings.sparkSession,
                    n_dead_letters,
                    "confirmations",
                    detail,
                ),
                run_name,
            )


def _parse_day_counter(counter_col: str) -> Column:
    return parse_unsigned_int(counter_col, _COUNTER_DIGITS)
