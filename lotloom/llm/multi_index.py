"""Approximate nearest neighbour search by inner product, using an inverted multi-index (Babenko and Lempitsky).

Each half of a vector is quantised with its own codebook, and the pair of codes identifies the vector's *cell*. A query
visits cells in order of summed distance, and their entries are reranked using the original vectors. The distance to a
centroid is the negated inner product, which is additive over the two halves.

Cells are concatenated and split into evenly sized shards, so a large cell can span several shards. A query produces
one *probe* row per shard it visits, and each task reranks one block of a shard's probes. A shard is therefore only
replicated once per block of probes. Only the codebooks and cell sizes are sent to every task, at most about 9 MB.
"""

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lotloom.llm.arrays import (
    to_ragged_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from lotloom.llm.frames import (
    group_round_robin,
    shuffle_tasks,
    materialize_result,
    uniform,
)
from lotloom.llm.vectors import is_valid_vector, get_distinct_dimensions
from lotloom.operators.bags import union_all
from lotloom.sources.tables import create_empty_df
from lotloom.storage import materialize

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 16
_KMEANS_ITERATIONS = 10
_QUERIES_PER_BATCH = 256


class IndexLayout(NamedTuple):
    """Index metadata: the two codebooks, the start offset of each cell, and the number of entries per shard."""

    codebooks: list[np.ndarray]
    offsets: np.ndarray
    shard_rows: int

    @property
    def dimension(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def n_shards(self) -> int:
        return math.ceil(self.offsets[-1] / self.shard_rows)

    def cell_ranges(self) -> list[tuple[int, int]]:
        """Return the half-open range of cells covered by each shard."""
        shard_starts = np.arange(0, self.offsets[-1], self.shard_rows)
        first_cells = np.searchsorted(self.offsets, shard_starts, "right") - 1
        stop_cells = np.searchsorted(
            self.offsets, np.minimum(shard_starts + self.shard_rows, self.offsets[-1])
        )
        return list(zip(first_cells.tolist(), stop_cells.tolist()))

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        return [
            -(codebook @ half)
            for codebook, half in zip(self.codebooks, np.array_split(query, 2))
        ]

    def costs(self, k: int) -> np.ndarray:
        """Return each cell's search cost, capped so that a cell full of duplicates cannot exhaust a query's budget."""
        cell_sizes = np.diff(self.offsets)
        return np.minimum(cell_sizes, max(k + 1, math.ceil(4 * cell_sizes.mean())))


class MultiIndex(NamedTuple):
    """An index layout and its ``entries``, a materialized table of ``vec_id``, ``vector``, ``cell`` and ``shard``."""

    layout: IndexLayout
    entries: DataFrame


def nearest_neighbours(
    corpus_df: DataFrame, queries_df: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Index ``corpus_df`` and find the ``k`` nearest neighbours of each row in ``queries_df``.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
    the double-precision inner product. Ties go to the smaller id, a query never matches its own id, and all candidates
    are returned if there are fewer than ``k``. The search budget is tuned on a sample of queries to reach ``recall``.

    Inputs are filtered with ``select_valid_vectors``; if no rows are valid, the result is empty. The inner product is
    undefined across dimensions, so each dimension gets its own index and a query only matches rows of its dimension.
    """

    def search_dimension(
        vectors_df: DataFrame, valid_queries_df: DataFrame, dimension: int
    ) -> DataFrame:
        has_dimension = size("vector") == dimension
        if (index := build_index(vectors_df.filter(has_dimension))) is None:
            return empty_df
        valid_queries_df = valid_queries_df.filter(has_dimension)
        return search(
            index,
            valid_queries_df,
            k,
            tune_search_budget(index, valid_queries_df, k, recall),
        ).drop("cell")

    def build_result() -> DataFrame:
        vectors_df = materialize(select_valid_vectors(corpus_df))
        valid_queries_df = materialize(select_valid_vectors(queries_df))
        return union_all(
            empty_df,
            *(
                search_dimension(vectors_df, valid_queries_df, dim)
                for dim in get_distinct_dimensions(valid_queries_df, "vector")
            ),
        )

    empty_df = create_empty_df(corpus_df.sparkSession, NEIGHBOURS_SCHEMA)
    return materialize_result(corpus_df.sparkSession, build_result)


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector without nulls.

    Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    vector = col(vector_column)
    is_valid = is_valid_vector(vector) & exists(vector, lambda value: value != 0)
    valid_df = df.filter(is_valid).select(
        col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector")
    )
    return valid_df.dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))


def build_index(
    vectors_df: DataFrame, sample_rows: int = 32_768, shard_rows: int = 8_192
) -> MultiIndex | None:
    """Build an index from the output of ``select_valid_vectors``. All vectors must have the same dimension.

    The input is scanned several times. Codebooks are trained on at most ``sample_rows`` rows.
    """
    n_rows, min_dim, max_dim = vectors_df.agg(
        count("*"), F.min(size("vector")), F.max(size("vector"))
    ).first()
    if not n_rows:
        return None
    if min_dim != max_dim:
        raise ValueError(
            f"one index cannot hold vectors of lengths {min_dim} and {max_dim}"
        )
    shard_rows = math.ceil(n_rows / math.ceil(n_rows / shard_rows))
    sample_key = uniform("vec_id")
    sample = (
        vectors_df.filter(sample_key < 1.1 * sample_rows / n_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    n_centroids = min(
        math.ceil(math.sqrt(n_rows / _ENTRIES_PER_CELL)), _MAX_CENTROIDS, len(sample)
    )
    codebooks = [
        _fit_kmeans(half, n_centroids)
        for half in np.array_split(_to_matrix(sample), 2, axis=1)
    ]

    @arrow_udf("bigint")
    def assign_cell(column: pa.Array) -> pa.Array:
        first_codes, second_codes = map(
            _nearest_centroids, np.array_split(_to_matrix(column), 2, axis=1), codebooks
        )
        return pa.array(first_codes * n_centroids + second_codes)

    entries_df = materialize(vectors_df.withColumn("cell", assign_cell("vector")))
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    offsets = lengths_to_offsets(
        np.bincount(cell_counts["cell"], cell_counts["count"], n_centroids**2).astype(
            np.int64
        )
    )

    @arrow_udf("bigint")
    def assign_shard(ids: pa.Array, cells: pa.Array) -> pa.Array:
        starts = offsets[cells.to_numpy()]
        ends = offsets[cells.to_numpy() + 1]
        return pa.array(
            (
                starts
                + splitmix64(ids.to_numpy().view(np.uint64)).view(np.int64)
                % (ends - starts)
            )
            // shard_rows
        )

    return MultiIndex(
        IndexLayout(codebooks, offsets, shard_rows),
        entries_df.withColumn("shard", assign_shard("vec_id", "cell")),
    )


def tune_search_budget(
    index: MultiIndex,
    queries_df: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 256,
) -> int:
    """Return the smallest budget that reaches ``recall`` on a sample of queries, measured against exact search."""
    sample_df = materialize(
        queries_df.orderBy(xxhash64("vec_id", lit("recall"))).limit(sample_queries)
    )
    exact_hits = search(index, sample_df, k, budget=None).toArrow()
    costs = index.layout.costs(k)
    required_budgets = [0]
    for query_id, vector in sample_df.collect():
        order = np.argsort(
            np.add.outer(*index.layout.distances(np.array(vector))), axis=None
        )
        cumulative_costs = np.empty_like(costs)
        cumulative_costs[order] = np.cumsum(costs[order])
        required_budgets += cumulative_costs[
            exact_hits.filter(pc.field("query_id") == query_id)["cell"].to_numpy()
        ].tolist()
    # Add two standard errors to allow for sampling error in a small sample.
    target_recall = min(
        1.0, recall + 2 * math.sqrt(recall * (1 - recall) / len(required_budgets))
    )
    return int(np.quantile(required_budgets, target_recall, method="higher"))


def search(
    index: MultiIndex,
    queries_df: DataFrame,
    k: int,
    budget: int | None,
    block_probes: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` hits, with their ``cell``, after scanning about ``budget`` entries.

    A budget of ``None`` runs an exact search. ``block_probes`` sizes the reranking tasks and does not affect results.
    """
    layout = index.layout
    n_queries = max(1, queries_df.count())

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = layout.costs(k).tolist()
        effective_budget = None if budget is None else max(budget, k + 1)
        for batch in batches:
            for start in range(0, len(batch), 16):
                yield _build_probes(
                    layout, batch.slice(start, 16), costs, effective_budget
                )

    def rerank_block(probes: pa.Table, entries: pa.Table) -> pa.Table:
        hits = [_build_hits_table(*np.zeros((3, 0), np.int64), np.zeros(0))]
        if len(entries):
            entries = entries.sort_by("cell")
            vectors = _to_matrix(entries["vector"])
            batch_starts = range(0, len(probes), _QUERIES_PER_BATCH)
            hits += [
                _rerank(probes.slice(start, _QUERIES_PER_BATCH), entries, vectors, k)
                for start in batch_starts
            ]
        return pa.concat_tables(hits)

    n_partitions = min(
        math.ceil(n_queries / _QUERIES_PER_BATCH),
        shuffle_tasks(queries_df.sparkSession),
    )
    schema = (
        f"{queries_df.schema.toDDL()}, shard bigint, first_cell bigint, cells binary"
    )
    probes_df = materialize(
        queries_df.repartition(n_partitions, "vec_id").mapInArrow(
            generate_probes, schema
        )
    )
    block_counts_df = probes_df.groupBy("shard").agg(
        ceil(count("*") / block_probes).alias("n_blocks")
    )

    def group_by_task(df: DataFrame, block: Column) -> GroupedData:
        task = (col("block") * layout.n_shards + col("shard")).cast("int")
        assigned_df = (
            df.join(block_counts_df, "shard")
            .withColumn("block", block)
            .withColumn("task", task)
        )
        return group_round_robin(
            assigned_df.drop("n_blocks"),
            "task",
            layout.n_shards * math.ceil(n_queries / block_probes),
        )

    probe_block = pmod(xxhash64("vec_id"), "n_blocks")
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    cogrouped = group_by_task(probes_df, probe_block).cogroup(
        group_by_task(index.entries, explode(all_blocks))
    )
    hits_df = cogrouped.applyInArrow(
        rerank_block, "query_id bigint, vec_id bigint, cell bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(col("rank") <= k)


def iter_cells_by_distance(
    row_dists: np.ndarray, column_dists: np.ndarray
) -> Iterator[int]:
    """Yield cell ids in ascending order of summed distance. The heap only holds the frontier of the visited pairs."""
    rows, columns = np.argsort(row_dists, kind="stable"), np.argsort(
        column_dists, kind="stable"
    )
    row_dists, column_dists, rows, columns = (
        arr.tolist() for arr in (row_dists[rows], column_dists[columns], rows, columns)
    )
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heappop(heap)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heappush(heap, (row_dists[row] + column_dists[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centroids).sum(axis=1)
    batches = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct points, so that duplicates do not bias the centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[np.arange(n_centroids) % len(points)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        order = np.argsort(assignments, kind="stable")
        offsets = run_offsets(assignments[order])
        centroids[assignments[order[offsets[:-1]]]] = (
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return centroids


def _build_probes(
    layout: IndexLayout, queries: pa.RecordBatch, costs: list[int], budget: int | None
) -> pa.RecordBatch:
    """Build one row per query and visited shard. ``cells`` is a bitmap of visited cells, starting at ``first_cell``."""
    cell_masks = np.full((len(queries), len(costs)), budget is None)
    if budget is not None:
        for cell_mask, query in zip(cell_masks, _to_matrix(queries["vector"])):
            cell_mask[_select_cells(layout, query, costs, budget)] = True
    probes = []
    for shard, (first_cell, stop_cell) in enumerate(layout.cell_ranges()):
        bitmaps = np.packbits(cell_masks[:, first_cell:stop_cell], axis=1)
        probes += [
            (row, shard, first_cell, bitmaps[row].tobytes())
            for row in np.flatnonzero(bitmaps.any(axis=1))
        ]
    query_rows, *probe_columns = map(pa.array, zip(*probes))
    names = [*queries.schema.names, "shard", "first_cell", "cells"]
    return pa.record_batch(
        [*queries.take(query_rows).columns, *probe_columns], names=names
    )


def _select_cells(
    layout: IndexLayout, query: np.ndarray, costs: list[int], budget: int
) -> list[int]:
    selected_cells = []
    for cell in filter(
        costs.__getitem__, iter_cells_by_distance(*layout.distances(query))
    ):
        selected_cells.append(cell)
        budget -= costs[cell]
        if budget <= 0:
            break
    return selected_cells


def _rerank(
    probes: pa.Table, entries: pa.Table, vectors: np.ndarray, k: int
) -> pa.Table:
    """Return each probe's top ``k`` entries from its cells. ``entries`` and ``vectors`` must be sorted by cell."""
    queries = _to_matrix(probes["vector"])
    first_cell = probes["first_cell"][0].as_py()
    query_ids = probes["vec_id"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    cell_masks = np.unpackbits(
        to_ragged_bytes(probes["cells"])[0].reshape(len(probes), -1), axis=1
    )

    approx_scores = np.full((len(queries), len(vectors)), -np.inf)
    cell_offsets = run_offsets(cells)
    for start, end in zip(cell_offsets, cell_offsets[1:]):
        query_rows = np.flatnonzero(cell_masks[:, cells[start] - first_cell])
        approx_scores[query_rows, start:end] = (
            queries[query_rows] @ vectors[start:end].T
        )
    approx_scores[query_ids[:, None] == ids] = -np.inf

    # Matrix multiplication can round identical vectors differently, so rescore all candidates in or near the top k
    # using a fixed summation order.
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    kth = -min(k, len(vectors))
    cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, entry_idx = np.nonzero(
        approx_scores >= np.maximum(cutoffs, np.finfo(float).min)[:, None]
    )
    scores = sum(
        query_col[query_idx] * entry_col[entry_idx]
        for query_col, entry_col in zip(queries.T, vectors.T)
    )
    order = np.lexsort((ids[entry_idx], -scores, query_idx))
    top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
    return _build_hits_table(
        query_ids[query_idx[top_k]],
        ids[entry_idx[top_k]],
        cells[entry_idx[top_k]],
        scores[top_k],
    )


def _build_hits_table(
    query_ids: np.ndarray, ids: np.ndarray, cells: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table(
        {"query_id": query_ids, "vec_id": ids, "cell": cells, "score": scores}
    )
