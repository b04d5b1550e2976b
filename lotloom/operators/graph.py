"""Graph reachability over a directed edge list with columns ``source`` and ``target``.

Each iteration runs a few joins and materializes the result, so lineage stays short and losing an executor recomputes
at most one iteration. All algorithms run until convergence, with no depth limit.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, try_divide, xxhash64

from lotloom.operators.bags import count_occurrences, union_all
from lotloom.operators.picking import deduplicate_keep_first
from lotloom.storage import materialize, new_scratch_path

# Bounds task memory to half a million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 50

_PASSES_PER_STRIDE = 4

# The stride is doubled only if the required join outputs at most this many rows per input row.
_MAX_JOIN_FAN_OUT = 2


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its weakly connected ``component``, identified by one of its nodes.

    In each iteration, every task contracts the nodes connected within its partition, and the edges between contracted
    nodes form the next, smaller graph. Nodes are ranked by a new hash each time, so a constant fraction is eliminated
    per iteration even on a long path, and the number of iterations is at worst logarithmic.
    """
    node_type = edges_df.schema["source"].dataType.simpleString()
    mappings = []
    while not mappings or not edges_df.isEmpty():
        undirected_df = edges_df.unionByName(
            edges_df.select(
                col("target").alias("source"), col("source").alias("target")
            )
        )
        ranks = {
            f"{endpoint}_rank": xxhash64(endpoint, lit(len(mappings)))
            for endpoint in ("source", "target")
        }
        # Rebalancing co-locates a node's edges when they fit in one partition and splits skewed partitions otherwise.
        rebalanced_df = (
            undirected_df.hint("rebalance", "source")
            .withColumns(ranks)
            .sortWithinPartitions("source_rank")
        )
        roots_df = rebalanced_df.mapInPandas(
            _merge_local_components,
            f"node {node_type}, leader {node_type}, rank bigint",
        )
        mappings.append(
            materialize(
                roots_df.groupBy("node").agg(
                    min_by("leader", "rank").alias("component")
                )
            )
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "source", mappings[-1]), "target", mappings[-1]
        )
        edges_df = materialize(
            contracted_df.where(col("source") != col("target")).distinct()
        )

    components_df = mappings.pop()
    while mappings:
        components_df = _relabel_nodes(mappings.pop(), "component", components_df)
    return components_df


def find_nearest_seeds(edges_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``seeds_df``, which has columns ``node`` and ``seed``.

    Returns each reachable ``node``, its minimum ``hops`` from a seed node, and the smallest ``seed`` at that distance.

    Deep searches periodically double their stride, advancing the last ``stride`` levels at once over shortcut edges
    of that many hops. A path of 1,000 edges then takes about 30 iterations.
    """
    visited_path = new_scratch_path(edges_df.sparkSession, "reached")
    discovered_df = seeds_df.groupBy("node").agg(
        lit(0).alias("hops"), F.min("seed").alias("seed")
    )
    shortcuts_df, stride, depth = edges_df, 1, 0
    for iteration in count(1):
        discovered_df.write.mode("append").parquet(visited_path)
        visited_df = edges_df.sparkSession.read.schema(discovered_df.schema).parquet(
            visited_path
        )
        if visited_df.where(col("hops") == depth).isEmpty():
            return visited_df
        if (
            iteration % _PASSES_PER_STRIDE == 0
            and _estimate_join_fan_out(shortcuts_df, shortcuts_df) <= _MAX_JOIN_FAN_OUT
        ):
            shortcuts_df = materialize(
                _extend_paths(shortcuts_df, shortcuts_df)
                .select("source", "target")
                .distinct()
            )
            stride = 2 * stride
        frontier_df = visited_df.where(col("hops") > depth - stride).withColumnRenamed(
            "node", "source"
        )
        candidates_df = shortcuts_df.join(frontier_df, "source").select(
            col("target").alias("node"), (col("hops") + stride).alias("hops"), "seed"
        )
        discovered_df = deduplicate_keep_first(
            candidates_df, ["node"], ["hops", "seed"]
        ).join(visited_df, "node", "left_anti")
        depth += stride


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    ``edges_df`` must have no duplicates or self-loops. Any new shortest path of up to twice the current depth is a
    path of exactly that depth followed by a known path, so each iteration can double the depth. In a dense graph this
    would generate many duplicate pairs, so the iteration extends paths by a single edge instead.
    """
    path_dfs = [edges_df.withColumn("hops", lit(1))]
    depth = 1
    while True:
        known_df = union_all(*path_dfs)
        frontier_df = path_dfs[-1].where(col("hops") == depth).drop("hops")
        fan_out = _estimate_join_fan_out(frontier_df, known_df)
        if not fan_out:
            return known_df
        suffixes_df, stride = (
            (known_df, depth) if fan_out <= _MAX_JOIN_FAN_OUT else (path_dfs[0], 1)
        )
        extended_df = (
            _extend_paths(frontier_df, suffixes_df)
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        path_dfs.append(
            materialize(extended_df.join(known_df, ["source", "target"], "left_anti"))
        )
        depth += stride


def label_local_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node index with the lowest index in its connected component, in memory within a single task."""
    parent = np.arange(n_nodes)
    while (sources != targets).any():
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
        sources = parent[sources]
        targets = parent[targets]
    return parent


def _extend_paths(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join each path in ``left_df`` to the paths in ``right_df`` that start at its target, dropping self-loops."""
    paths_df = left_df.withColumnRenamed("target", "via").join(
        right_df.withColumnRenamed("source", "via"), "via"
    )
    return paths_df.where(col("source") != col("target"))


def _estimate_join_fan_out(left_df: DataFrame, right_df: DataFrame) -> float:
    """Estimate the rows ``_extend_paths`` would output per row of ``right_df``. High-degree nodes make this large."""
    degrees_df = count_occurrences(
        entering=left_df.select("target").toDF("via"),
        leaving=right_df.select("source").toDF("via"),
    )
    n_paths = F.sum(col("entering").cast("double") * col("leaving"))
    return degrees_df.agg(try_divide(n_paths, F.sum("leaving"))).first()[0] or 0.0


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component ids. Unmapped nodes are left unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_merged", column))
        .select(*df.columns)
    )


def _merge_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node in its connected component, within each bounded chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges_pdf = pd.concat(chunk)
        codes, nodes = pd.factorize(
            pd.concat([edges_pdf["source"], edges_pdf["target"]])
        )
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate(
            [edges_pdf["source_rank"], edges_pdf["target_rank"]]
        )
        by_rank = np.argsort(ranks)
        sources, targets = np.split(np.argsort(by_rank)[codes], 2)
        roots = label_local_components(len(nodes), sources, targets)
        yield pd.DataFrame(
            {
                "node": nodes[by_rank],
                "leader": nodes[by_rank[roots]],
                "rank": ranks[by_rank[roots]],
            }
        )
