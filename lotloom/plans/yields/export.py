"""Export, validate and deliver the customer's daily yield file."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    lit,
    struct,
    substring,
    to_date,
    when,
)

from lotloom import storage
from lotloom.functions import quoted_csv
from lotloom.functions.text import first_matching_label
from lotloom.functions.times import (
    parse_day,
    reporting_window,
    format_compact_timestamp,
)
from lotloom.sinks.files import assemble_files, write_text_files
from lotloom.sinks.reports import get_alert_table
from lotloom.sinks.tables import AppendTable
from lotloom.sources.files import list_all_files, read_quoted_csv

FILE_PREFIX = "Yield"

# Export schema, in the column order the customer requires. Only the quantity is unquoted.
FIELDS = {
    "lot_no": "string",
    "product_no": "string",
    "qty": "decimal(18,3)",
    "pnp_input": "bigint",
    "pnp_output": "bigint",
    "total_reject_qty": "bigint",
    "pnp_yield": "decimal(9,2)",
    "bsc_qty": "bigint",
    "bsc_rate": "decimal(9,2)",
    "remark": "string",
}
UNQUOTED_FIELDS = {"qty"}
HEADER = quoted_csv.format_header(list(FIELDS))

DELIVERY_SCHEMA = "relative_path string, file_name string, length bigint"


class ExportMismatchError(RuntimeError):
    """Raised when the record count read back from the exported files differs from the count written."""


def build_yield_records(wip_lots: DataFrame) -> DataFrame:
    """Return each lot's ``csv_record`` and target ``file_name``, dated the day after the lot was received."""
    run_date = date_add(to_date("received_ts"), 1)
    return wip_lots.dropna(subset="received_ts").select(
        concat(
            lit(FILE_PREFIX), format_compact_timestamp(run_date, 8), lit(".csv")
        ).alias("file_name"),
        quoted_csv.format_record(list(FIELDS), UNQUOTED_FIELDS).alias("csv_record"),
    )


def export_day(wip_lots: DataFrame, outbox: str, run_date: date) -> DataFrame:
    """Write the previous day's lots to the file for ``run_date``, overwriting it, and return its header and records."""
    file_name = f"{FILE_PREFIX}{run_date:%Y%m%d}.csv"
    records = build_yield_records(
        wip_lots.filter(
            reporting_window(run_date, "previous_day").contains("received_ts")
        )
    )
    write_files(records, outbox, always=[file_name])
    header = wip_lots.sparkSession.range(1, numPartitions=1).select(
        lit(file_name).alias("file_name"),
        lit(True).alias("is_header"),
        lit(HEADER).alias("csv_record"),
    )
    return header.unionByName(records.withColumn("is_header", lit(False)))


def write_files(records: DataFrame, outbox: str, always: Sequence[str] = ()) -> None:
    """Write one CSV file with a header per ``file_name``. Files listed in ``always`` are written even with no records."""
    write_text_files(
        records, outbox, col("file_name"), col("csv_record"), f"{HEADER}\n", always
    )


def read_files(spark: SparkSession, outbox: str) -> DataFrame:
    """Read all files in ``outbox`` as typed records with their ``run_date``. A malformed header or field fails the read."""
    records = read_quoted_csv(
        spark,
        outbox,
        ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items()),
    )
    return records.select(
        parse_day(substring("file_name", len(FILE_PREFIX) + 1, 8)).alias("run_date"),
        *FIELDS,
    )


def export_and_validate(wip_lots: DataFrame, outbox: str) -> DataFrame:
    """Export all days to an empty ``outbox``, read the files back and return the records that fail validation."""
    exported = build_yield_records(wip_lots)
    write_files(exported, outbox)
    validated = validate_yield_metrics(read_files(wip_lots.sparkSession, outbox))
    # Store valid records as nulls so they can be counted without reading the files again.
    validation_results = storage.materialize(
        validated.select(when(col("problem").isNotNull(), struct("*")).alias("fault"))
    )
    n_written = exported.count()
    n_read = validation_results.count()
    if n_read != n_written:
        raise ExportMismatchError(
            f"{n_written} records were written to {outbox}, but {n_read} were read"
        )
    return validation_results.dropna().select("fault.*")


def validate_yield_metrics(records: DataFrame) -> DataFrame:
    """Label each record's ``problem``, if any: a null metric, unbalanced quantities or a yield off by over 0.01 points."""
    metric_cols = ["pnp_input", "pnp_output", "total_reject_qty", "pnp_yield"]
    input_qty, output_qty, reject_qty, yield_pct = (
        col(name).cast("decimal(21,2)") for name in metric_cols
    )
    problem = first_matching_label(
        {
            "MISSING": (input_qty + output_qty + reject_qty + yield_pct).isNull(),
            "BALANCE": output_qty + reject_qty != input_qty,
            "RATE": F.abs(col("pnp_yield") * input_qty - 100 * output_qty) * 100
            > input_qty,
        }
    )
    return records.select(
        "run_date", "lot_no", *metric_cols, "remark", problem.alias("problem")
    )


def get_delivered_table(spark: SparkSession, store: str) -> AppendTable:
    return AppendTable(spark, f"{store}/delivered_files", DELIVERY_SCHEMA)


def build_delivery_manifest(
    spark: SparkSession, outbox: str, delivered: DataFrame
) -> DataFrame:
    """Recursively list the CSV files in ``outbox`` whose ``relative_path`` is not in ``delivered``."""
    is_csv = col("file_name").contains(".csv") | col("file_name").contains(".CSV")
    return (
        list_all_files(spark, outbox)
        .filter(is_csv)
        .join(delivered, "relative_path", "left_anti")
    )


def deliver_files(
    spark: SparkSession, outbox: str, destination: str, store: str
) -> DataFrame:
    """Copy undelivered files to ``destination``, then record and return the successful deliveries.

    A failed copy is written to the alert table, and the file is retried on the next run.
    """
    delivered_table = get_delivered_table(spark, store)
    run_name = f"delivery-{uuid.uuid4().hex}"
    target_path = concat(
        lit(f"{storage.qualify_path(spark, destination)}/"), "relative_path"
    )
    pending_files = build_delivery_manifest(spark, outbox, delivered_table.read())
    copy_results = storage.materialize(
        assemble_files(
            pending_files.withColumns({"target": target_path, "sources": array("path")})
        )
    )
    alerts = copy_results.dropna(subset="error").select(
        lit("deliver_yield_files").alias("job"),
        col("error").alias("detail"),
        lit(1).alias("row_count"),
    )
    get_alert_table(spark, store).append(alerts, run_name)
    delivered_table.append(copy_results.filter(col("error").isNull()), run_name)
    return delivered_table.read(run_name)
