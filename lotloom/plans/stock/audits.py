"""Audits and aggregations over ERP stock documents."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    to_date,
    trunc,
    when,
)

from lotloom.functions.numbers import TOTAL_QUANTITY_TYPE, sum_quantity
from lotloom.functions.text import is_non_empty
from lotloom.functions.times import floor_timestamp, timestamp_ntz_lit, seconds_between
from lotloom.operators.bags import union_by_name
from lotloom.operators.joins import anti_join, add_exists_flag, join_lookup, semi_join
from lotloom.operators.ordered import running_sum, apply_window_measures
from lotloom.operators.temporal import join_as_of
from lotloom.plans.stock import movements
from lotloom.plans.stock.calls import get_accepted_commands
from lotloom.plans.stock.movements import (
    IN,
    IN_OUT,
    RECEIPT,
    RECEIPT_KEY,
    Cursors,
    StockTables,
)
from lotloom.plans.stock.outcomes import derive_call_outcomes, read_cursors
from lotloom.sources.parameters import Scope
from lotloom.storage import materialize


def missed_receipts(tables: StockTables, calls: DataFrame, scope: Scope) -> DataFrame:
    """Return boxes at or before the receipt cursor that the MES never accepted. Regular runs do not reprocess them."""
    box_key = ["order_no", "box_no", "event_ts"]
    stock_ins = derive_call_outcomes(calls.filter(col("direction") == IN))
    is_behind_cursor = col("event_ts") <= timestamp_ntz_lit(
        read_cursors(stock_ins).receipts
    )
    boxes = movements.received_boxes(
        tables,
        scope,
        movements.filter_planned_orders(tables.work_orders, scope),
        is_behind_cursor,
    )
    failed_id = when(~col("ok_strict"), col("transaction_id")).alias("failed_id")
    receipts_and_calls = union_by_name(
        boxes.select(*box_key, lit(True).alias("received")),
        stock_ins.select(*box_key, "ok_strict", failed_id),
    )
    per_box = receipts_and_calls.groupBy(*box_key).agg(
        (bool_or("received") & (count_if("ok_strict") == 0)).alias("missed"),
        count_distinct("failed_id").alias("attempts"),
    )
    reason = when(col("attempts") == 0, "NEVER_SENT").otherwise("FAILED")
    return per_box.filter("missed").select(*box_key, "attempts", reason.alias("reason"))


def find_stock_discrepancies(
    tables: StockTables, calls: DataFrame, scope: Scope
) -> DataFrame:
    """Return boxes that are surplus in or missing from MES stock, as of the last run in ``calls``.

    A box is expected in stock if it was received after its order's latest stock-out (a return or a reversal). A box
    with a null receipt timestamp is expected only if its order has no stock-out, and a return with a null timestamp
    removes only those boxes.
    """
    last_run_ts = calls.agg(F.max("run_ts")).first()[0]
    has_timestamp = col("event_ts").isNotNull()
    is_due = (col("event_ts") < timestamp_ntz_lit(last_run_ts)) | (
        ~has_timestamp & lit(last_run_ts is not None)
    )
    tables = replace(tables, docs=tables.docs.filter(is_due))
    planned_orders = movements.filter_planned_orders(tables.work_orders, scope)
    boxes = materialize(
        movements.get_boxes_by_document(tables, scope, planned_orders, lit(True))
    )
    reversals = boxes.filter(col("direction") == IN_OUT)
    returns = semi_join(
        movements.get_dated_returns(tables.docs, scope), planned_orders, ["order_no"]
    )
    stock_outs = union_by_name(
        reversals, anti_join(returns, reversals, ["batch_id", "order_no"])
    )
    last_stock_outs = stock_outs.groupBy("order_no").agg(
        F.max("event_ts").alias("emptied_ts"), lit(True).alias("was_emptied")
    )

    is_after_stock_out = coalesce(
        col("event_ts") > col("emptied_ts"), has_timestamp | isnull("was_emptied")
    )
    is_expected = (col("direction") == IN) & is_after_stock_out
    combined = union_by_name(
        join_lookup(boxes, last_stock_outs, ["order_no"]),
        get_accepted_commands(calls).dropna(subset="box_no"),
    )
    per_box = combined.groupBy("order_no", "box_no").agg(
        (count_if(is_expected) > 0).alias("is_expected"),
        (count_if("is_held") > 0).alias("is_held"),
        F.max("event_ts").alias("receipt_ts"),
        F.max("last_id").alias("last_transaction_id"),
    )
    missing_reason = when(
        col("last_transaction_id").isNull(), "NEVER_ACCEPTED"
    ).otherwise("REMOVED")
    finding = when(col("is_held"), "SURPLUS").otherwise(missing_reason).alias("finding")
    discrepancies = per_box.filter(col("is_expected") != col("is_held"))
    return discrepancies.select(
        "order_no", "box_no", finding, "receipt_ts", "last_transaction_id"
    )


def find_suppressed_returns(
    tables: StockTables, scope: Scope, cursors: Cursors
) -> DataFrame:
    """Find returns dropped by netting. ``read_again`` flags those that the next run would reread and send."""
    reversals = movements.get_new_boxes(tables, scope, cursors.receipts).filter(
        col("direction") == IN_OUT
    )
    returns = movements.flag_duplicate_returns(
        movements.get_returned_orders(tables, scope, cursors.returns), reversals
    )
    timeline = materialize(
        union_by_name(
            returns,
            reversals.groupBy("order_no", "event_ts").agg(count("*").alias("in_outs")),
        )
    )
    stock_outs = timeline.filter(col("in_outs").isNotNull() | ~col("is_duplicate"))
    next_cursor = stock_outs.agg(floor_timestamp(F.max("event_ts"))).scalar()
    # Returns have a null in_outs, so they sort before reversals with the same timestamp.
    with_counts = apply_window_measures(
        timeline,
        ["order_no"],
        ["event_ts", "in_outs"],
        earlier_in_outs=running_sum("in_outs"),
    )
    read_again = (col("event_ts") > next_cursor).alias("read_again")
    suppressed = with_counts.filter("is_duplicate")
    return suppressed.select(
        "order_no", "event_ts", "first_in_out_ts", "earlier_in_outs", read_again
    )


def compute_daily_receipt_totals(
    docs: DataFrame, pack_lines: DataFrame, scope: Scope
) -> DataFrame:
    """Total received boxes and pieces per material and day, with month-to-date quantity. Returns are not subtracted."""
    receipts = (
        docs.filter(movements.is_finished_receipt(scope) & col("event_ts").isNotNull())
        .groupBy(*RECEIPT_KEY)
        .agg(to_date(F.min("event_ts")).alias("receipt_day"))
    )
    receipt_lines = join_lookup(
        pack_lines.filter(is_non_empty("box_no")).distinct(),
        receipts,
        RECEIPT_KEY,
        "inner",
    )
    daily_totals = receipt_lines.groupBy("material", "receipt_day").agg(
        count_distinct("box_no").alias("box_count"),
        sum_quantity("box_qty").alias("day_qty"),
    )
    month_window = Window.partitionBy(
        "material", trunc("receipt_day", "month")
    ).orderBy("receipt_day")
    return daily_totals.withColumn(
        "month_to_date_qty",
        F.sum("day_qty").over(month_window).cast(TOTAL_QUANTITY_TYPE),
    )


def audit_receipt_packing(docs: DataFrame, pack_lines: DataFrame) -> DataFrame:
    """Find receipts without boxes, boxes without a receipt, and box numbers shared by multiple receipts."""
    boxes = (
        pack_lines.filter(is_non_empty("box_no"))
        .select(*RECEIPT_KEY, "box_no")
        .distinct()
    )
    shared_boxes = boxes.groupBy("box_no").count().filter(col("count") > 1)
    receipts = docs.filter(col("doc_type") == RECEIPT).select(*RECEIPT_KEY)
    per_receipt = (
        union_by_name(
            add_exists_flag(boxes, shared_boxes, ["box_no"], "is_shared"), receipts
        )
        .groupBy(*RECEIPT_KEY)
        .agg(
            bool_or(col("box_no").isNull()).alias("is_booked"),
            count("box_no").alias("boxes"),
            count_if("is_shared").alias("shared_boxes"),
        )
    )
    box_counts = [
        when(col("boxes") == 0, col("boxes")).alias("NO_BOX"),
        when(~col("is_booked"), col("boxes")).alias("NO_RECEIPT"),
        when(col("shared_boxes") > 0, col("shared_boxes")).alias("SHARED_BOX"),
    ]
    return per_receipt.unpivot(RECEIPT_KEY, box_counts, "finding", "box_count").dropna(
        subset="box_count"
    )


def match_returns_to_receipts(docs: DataFrame, scope: Scope) -> DataFrame:
    """As-of join each return to its order's latest receipt at or before it, adding the whole seconds elapsed."""
    docs = docs.dropna(subset=["order_no", "event_ts"])
    returns = movements.get_dated_returns(docs, scope).withColumnRenamed(
        "event_ts", "return_ts"
    )
    receipts = docs.filter(movements.is_finished_receipt(scope)).select(
        "order_no",
        col("batch_id").alias("receipt_batch_id"),
        col("event_ts").alias("receipt_ts"),
    )
    joined = join_as_of(
        returns,
        receipts,
        ["order_no"],
        "return_ts",
        "receipt_ts",
        "receipt_batch_id",
        into="receipt",
    )
    elapsed_seconds = floor(seconds_between("receipt.receipt_ts", "return_ts")).cast(
        "bigint"
    )
    return joined.select(
        *returns.columns, "receipt.*", elapsed_seconds.alias("seconds_in_stock")
    )
