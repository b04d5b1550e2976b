"""Material lineage tracing. An order is upstream of any other order that consumed one of its lots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from lotloom.functions.text import extract_work_order
from lotloom.operators.graph import (
    connected_components,
    find_nearest_seeds,
    shortest_paths,
)
from lotloom.operators.joins import add_exists_flag, join_lookup, semi_join
from lotloom.plans.production.usage import explode_components
from lotloom.storage import materialize


def build_lineage_edges(ops: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Materialize distinct edges from producing (``source``) to consuming (``target``) orders, without self-loops."""
    consumed = (
        explode_components(ops)
        .select(extract_work_order("material_lot"), "order_no")
        .toDF("mo_no", "target")
    )
    edges = consumed.distinct().join(
        work_orders.select("mo_no", col("order_no").alias("source")), "mo_no"
    )
    return materialize(
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )


def trace_lots(lots: DataFrame, ops: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return ``order_no``, ``hops`` and the nearest ``lot_no`` for every order downstream of ``lots``.

    Ties are broken by the lowest ``lot_no``.
    """
    usage = explode_components(ops).select(
        col("order_no").alias("node"), col("material_lot").alias("seed")
    )
    direct_consumers = semi_join(
        usage.distinct(), lots.select(col("lot_no").alias("seed")), ["seed"]
    )
    return find_nearest_seeds(
        build_lineage_edges(ops, work_orders), direct_consumers
    ).select(
        col("node").alias("order_no"),
        (col("hops") + 1).alias("hops"),
        col("seed").alias("lot_no"),
    )


def find_order_families(ops: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return each order with the ID and size of its family.

    A family is a connected component of the undirected lineage graph, identified by its lowest ``order_no``.
    """
    orders = (
        ops.select("order_no").union(work_orders.select("order_no")).dropna().distinct()
    )
    component_ids = connected_components(
        build_lineage_edges(ops, work_orders)
    ).withColumnRenamed("node", "order_no")
    members = materialize(
        orders.join(component_ids, "order_no", "left").withColumn(
            "component", coalesce("component", "order_no")
        )
    )
    families = members.groupBy("component").agg(
        F.min("order_no").alias("family_id"), count("*").alias("family_size")
    )
    return join_lookup(members, families, ["component"]).drop("component")


def find_order_ancestors(ops: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return each order's ancestors at any depth. ``is_origin`` flags ancestors with no upstream order."""
    edges = build_lineage_edges(ops, work_orders)
    paths = add_exists_flag(
        shortest_paths(edges),
        edges.select(col("target").alias("source")),
        ["source"],
        "is_fed",
    )
    return paths.select(
        col("target").alias("order_no"),
        col("source").alias("ancestor_order_no"),
        "hops",
        (~col("is_fed")).alias("is_origin"),
    )
