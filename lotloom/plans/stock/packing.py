"""Receipts and pack lines, co-bucketed for reports that repeatedly join the full tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from lotloom.functions.text import is_non_empty
from lotloom.plans.stock.movements import RECEIPT, RECEIPT_KEY, is_finished_receipt
from lotloom.sinks.catalogue import CoBucketedTables
from lotloom.sources.parameters import Scope
from lotloom.sources.tables import SCHEMAS


@dataclass(frozen=True)
class BucketedReceipts:
    """Receipt reports that run without a shuffle once ``load`` has bucketed both tables on the join key."""

    spark: SparkSession
    store: str

    @property
    def tables(self) -> CoBucketedTables:
        schemas = {"receipts": SCHEMAS["stock_docs"], "lines": SCHEMAS["pack_lines"]}
        return CoBucketedTables(
            self.spark, f"{self.store}/packed_receipts", RECEIPT_KEY, schemas
        )

    def load(self, docs: DataFrame, pack_lines: DataFrame, n_buckets: int) -> None:
        """Overwrite both tables. Reports run one task per bucket, so choose enough buckets to use the whole cluster."""
        self.tables.replace(
            {"receipts": docs.filter(col("doc_type") == RECEIPT), "lines": pack_lines},
            n_buckets,
        )

    def boxes(self, scope: Scope) -> DataFrame:
        """Return one row per finished receipt and box, with quantity, customer lot count and earliest receipt timestamp."""

        def join_box_totals(receipts: DataFrame, lines: DataFrame) -> DataFrame:
            lines_by_box = lines.filter(is_non_empty("box_no")).groupBy(
                *RECEIPT_KEY, "box_no"
            )
            box_totals = lines_by_box.agg(
                F.sum("box_qty").alias("box_qty"),
                count_distinct("customer_lot").alias("lot_count"),
            )
            return _get_booked_receipts(receipts, scope).join(box_totals, RECEIPT_KEY)

        return self.tables.per_key(join_box_totals)

    def totals(self, scope: Scope) -> DataFrame:
        """Return box count and packed quantity per finished receipt. Receipts never packed have a box count of 0."""

        def join_receipt_totals(receipts: DataFrame, lines: DataFrame) -> DataFrame:
            lines_by_receipt = lines.filter(is_non_empty("box_no")).groupBy(
                *RECEIPT_KEY
            )
            receipt_totals = lines_by_receipt.agg(
                count_distinct("box_no").alias("box_count"),
                F.sum("box_qty").alias("packed_qty"),
            )
            return (
                _get_booked_receipts(receipts, scope)
                .join(receipt_totals, RECEIPT_KEY, "left")
                .fillna({"box_count": 0})
            )

        return self.tables.per_key(join_receipt_totals)


def _get_booked_receipts(receipts: DataFrame, scope: Scope) -> DataFrame:
    return (
        receipts.filter(is_finished_receipt(scope))
        .groupBy(*RECEIPT_KEY)
        .agg(F.min("event_ts").alias("booked_ts"))
    )
