"""Synthetic stock documents, ledger rows and MES responses shared across tests."""

from datetime import datetime

from lotloom.plans.stock.movements import Cursors, StockTables
from lotloom.sinks.dispatch import Response
from tests.building import table

_OLD_POSTING_DEFAULTS = {
    "batch_id": "20240201000000000000",
    "posting_date": "20240131",
    "client": "500",
    "exec_type": "A",
}


def at(minute):
    return datetime(2024, 2, 1, 8, minute)


CURSORS = Cursors(at(30), at(30))


def receipt(batch_id, order_no, minute, status="F"):
    return {
        "doc_type": "RECEIPT",
        "batch_id": batch_id,
        "order_no": order_no,
        "event_ts": at(minute),
        "status": status,
    }


def make_return_line(batch_id, order_no, minute):
    return {
        "doc_type": "RETURN_LINE",
        "batch_id": batch_id,
        "order_no": order_no,
        "event_ts": at(minute),
    }


def make_return_header(batch_id):
    return {"doc_type": "RETURN_HEAD", "batch_id": batch_id, "client": "600"}


def documents(spark, rows):
    return table(
        spark,
        "stock_docs",
        rows,
        client="500",
        plant="1031",
        material="M",
        receipt_no="1",
    )


def stock_tables(spark):
    docs = [
        receipt("R1", "O1", 31),
        receipt("R1", "O1", 31),
        receipt("R2", "O2", 32),
        receipt("R3", "O1", 30),
        receipt("R4", "O3", 33),
        receipt("R5", "O4", 34),
        receipt("R6", "O5", 35),
        receipt("R7", "O1", 36),
        receipt("R8", "O1", 37),
        receipt("R9", "O1", 38, status="E"),
        make_return_header("R2"),
        make_return_line("R2", "O2", 40),
        make_return_line("T1", "O2", 32),
        make_return_line("T2", "O2", 44),
        make_return_line("T3", "O1", 41),
        make_return_line("T3", "O1", 45),
        make_return_line("T4", "O3", 46),
        make_return_line("T5", "O5", 47),
    ]
    boxes = [
        {
            "batch_id": doc["batch_id"],
            "order_no": doc["order_no"],
            "box_no": doc["batch_id"].replace("R", "B"),
        }
        for doc in docs
        if doc["doc_type"] == "RECEIPT" and doc["batch_id"] != "R7"
    ]
    boxes.append(
        {"batch_id": "R8", "order_no": "O1", "box_no": "B8", "customer_lot": "L2"}
    )
    orders = [
        {"order_no": "O1"},
        {"order_no": "O2", "statuses": []},
        {"order_no": "O3", "statuses": ["D"]},
        {"order_no": "O4", "statuses": ["D", "F"]},
        {"order_no": "O5", "planner": "7TQ"},
    ]
    return StockTables(
        documents(spark, docs),
        table(
            spark, "pack_lines", boxes, material="M", receipt_no="1", customer_lot="L1"
        ),
        table(spark, "work_orders", orders, plant="1031", planner="3AA"),
    )


def mes(locked=(), unreachable=()):
    def transport(request):
        if request["order_no"] in unreachable:
            raise ConnectionError
        is_locked = request["order_no"] in locked
        return Response(
            200,
            (
                "<result>fail</result><sysmsg>locked</sysmsg>"
                if is_locked
                else "<result>success</result>"
            ),
        )

    return transport


def ledger(spark, rows):
    return table(spark, "posting_ledger", rows, counter=1, **_OLD_POSTING_DEFAULTS)


def make_erp_results(spark, rows):
    return table(
        spark,
        "erp_results",
        rows,
        counter="0001",
        plant="1031",
        op_no="0010",
        **_OLD_POSTING_DEFAULTS
    )
