"""Test the inverted multi-index against brute-force search."""

import math

import numpy as np
import pytest

from lotloom.llm.multi_index import (
    tune_search_budget,
    build_index,
    nearest_neighbours,
    search,
    iter_cells_by_distance,
    select_valid_vectors,
)
from tests.building import bag
from tests.llm.corpus import embeddings, with_conflicting_columns


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def test_cells_are_visited_once_in_order_of_summed_distance():
    first, second = np.random.default_rng(0).normal(size=(2, 9))
    assert (
        list(iter_cells_by_distance(first, second))
        == np.argsort(np.add.outer(first, second), axis=None).tolist()
    )


def test_recall_is_high_with_small_search_budget(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 17))[
        rng.integers(30, size=4_000)
    ] + 0.6 * rng.normal(size=(4_000, 17))
    vectors = (vectors * rng.uniform(0.5, 2, (4_000, 1))).astype(np.float32)
    vectors_df = select_valid_vectors(embeddings(spark, enumerate(vectors.tolist())))
    index = build_index(vectors_df, sample_rows=1_000, shard_rows=500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    budget = tune_search_budget(index, queries_df, 20, 0.95, sample_queries=50)
    actual = set(
        bag(search(index, queries_df, 20, budget), "query_id", "vec_id", "score")
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(
            vectors, range(0, 4_000, 20), 20
        )
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert budget < 1_000


def test_duplicate_vectors_are_spread_across_shards_with_ties_broken_by_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8)).astype(np.float32)
    vectors[::3] = 3 * vectors[1]
    vectors_df = select_valid_vectors(embeddings(spark, enumerate(vectors.tolist())))
    index = build_index(vectors_df, shard_rows=50)
    assert max(bag(index.entries, "shard").values()) < 100
    neighbours_df = search(
        index, vectors_df.filter("vec_id < 10"), 20, budget=None
    ).drop("cell")
    assert sorted(bag(neighbours_df)) == sorted(reference_top_k(vectors, range(10), 20))


def test_splitting_hot_shard_across_tasks_preserves_results(spark):
    vectors = np.random.default_rng(3).normal(size=(1_200, 6)).astype(np.float32)
    vectors[:150] += 8
    vectors_df = select_valid_vectors(embeddings(spark, enumerate(vectors.tolist())))
    index = build_index(vectors_df, shard_rows=100)
    queries_df = vectors_df.filter("vec_id < 170")
    unsplit_result, split_result = (
        bag(search(index, queries_df, 5, budget=60, block_probes=size))
        for size in (1_000, 16)
    )
    assert split_result == unsplit_result and len(unsplit_result) == 170 * 5


def test_excludes_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 1.0])]
        ),
        "vector",
        "cell",
        "score",
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 1"))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 0.5),
        (0, 2, 2, -1.0),
        (2, 1, 1, -0.5),
        (2, 2, 0, -1.0),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rng = np.random.default_rng(4)
    vectors_8d = rng.normal(size=(12, 8)).astype(np.float32)
    vectors_1d = rng.normal(size=(7, 1)).astype(np.float32)
    vectors_df = embeddings(
        spark,
        [
            *enumerate(vectors_8d.tolist()),
            *enumerate(vectors_1d.tolist(), 100),
            (200, [1.0, 2.0]),
        ],
    )
    expected = list(reference_top_k(vectors_8d, [0, 5, 10], 20))
    expected += [
        (100 + query_id, rank, 100 + vec_id, score)
        for query_id, rank, vec_id, score in reference_top_k(vectors_1d, [0, 5], 20)
    ]
    assert (
        sorted(bag(nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 5 = 0"))))
        == expected
    )
    with pytest.raises(ValueError, match="lengths 1 and 8"):
        build_index(select_valid_vectors(vectors_df))


def test_returns_no_neighbours_for_empty_inputs_or_single_vector(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0, 2.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        neighbours_df = nearest_neighbours(vectors_df, queries_df)
        assert neighbours_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert neighbours_df.collect() == []
