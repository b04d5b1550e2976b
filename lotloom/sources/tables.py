"""The factory's tables and their declared schemas."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "work_orders": """
        mo_no string, order_no string, mo_state string, plant string, planner string, product_no string,
        product_version string, order_qty decimal(18,3), statuses array<string>, closed_ts timestamp_ntz""",
    "stock_docs": """
        batch_id string, doc_type string, client string, plant string, order_no string, material string,
        receipt_no string, status string, event_ts timestamp_ntz""",
    "pack_lines": """
        batch_id string, order_no string, material string, receipt_no string, box_no string,
        customer_lot string, box_qty decimal(18,3)""",
    "mes_calls": """
        transaction_id string, run_ts timestamp_ntz, direction string, order_no string, box_no string,
        event_ts timestamp_ntz, http_code int, body string""",
    "production_ops": """
        order_no string, plant string, op_no string, counter string, rework_flag string, good_qty decimal(18,3),
        scrap_qty decimal(18,3), posting_date string, event_ts timestamp_ntz,
        components array<struct<material: string, material_lot: string>>""",
    "posting_ledger": """
        batch_id string, order_no string, counter bigint, posting_date string, client string, exec_type string,
        status string, original_posting_date string""",
    "erp_results": """
        batch_id string, client string, plant string, order_no string, op_no string, counter string,
        exec_type string, status string, posting_date string""",
    "wip_lots": """
        lot_no string, status string, received_ts timestamp_ntz, qty decimal(18,3), product_no string,
        device_no string, start_ts timestamp_ntz, pnp_input bigint, pnp_output bigint, total_reject_qty bigint,
        pnp_yield decimal(9,2), bsc_qty bigint, bsc_rate decimal(9,2), remark string""",
    "label_log": """
        seq bigint, op string, modify_ts timestamp_ntz, lot_no string, qty decimal(18,3), ro_no string,
        component_no string, product_no string, datecode string, mfg_date string, label_text string""",
    "hold_log": """
        seq bigint, op string, modify_ts timestamp_ntz, lot_no string, hold_no string, hold_code string,
        hold_eq_name string, hold_time string, release_time string, hold_desc string""",
    "time_settings": """
        setting_id bigint, product_no string, product_version string, process_no string, op_group string,
        unit_no string, attr_value string, attr string, keep_flag string, formula string, area_no string,
        op_no string, equipment_no string, equipment_type string, gross_die double, frame_die double,
        product_size double, mmr double, count_op_unit_qty double""",
    "sensor_readings": "feed string, device_no string, reading double, read_time string",
}


@cache
def column_types(schema: str) -> Mapping[str, str]:
    """Parse a DDL schema string into a mapping of column name to data type."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def column_names(schema: str) -> list[str]:
    return list(column_types(schema))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def query_tables(
    spark: SparkSession, data_dir: str, sql: str, **parameters: object
) -> DataFrame:
    """Run SQL with ``{table}`` and ``:parameter`` placeholders. Values are bound, never interpolated."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in SCHEMAS
        if f"{{{name}}}" in sql
    }
    return spark.sql(sql, args=parameters, **tables)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in column_types(schema).items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
