"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lotloom.llm import jaccard_join, signature_tree
from lotloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from lotloom.llm.signature_tree import Nodes, build_overlap_bitmaps, find_similar_pairs
from tests.building import bag
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)


def reference_jaccard_join(rows, percent=80, width=5):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= percent * len(shingle_sets[left] | shingle_sets[right]):
            n_links.update([left, right])
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingle_sets[i]), min(ids[i], default=None), n_links[i])
        for i in range(len(rows))
    )


def found(spark, rows, **options):
    return bag(
        jaccard_components(documents(spark, rows), **options),
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    )


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        ({}, {}),
        ({}, {"block_bytes": 9_000, "slice_sets": 8}),
        ({"percent": 55, "width": 2}, {"slice_sets": 40}),
    ],
)
def test_matches_reference_for_clusters_chains_templates_and_edge_cases(
    spark, similarity, sizes
):
    rng = random.Random(1)
    original = generate_text(rng, 120)
    footer = generate_text(rng, 30)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [replace_random_words(rng, original, n % 5) for n in range(120)]
        + chain
        + EDGE_CASE_TEXTS * 2
    )
    texts += [f"{generate_text(rng, n % 9)} {footer}" for n in range(45)] + [
        f"ticket{n} {original}" for n in range(10)
    ]
    texts += [
        original.upper(),
        original.replace(" ", "\x0b\n"),
        "ONE",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a b c",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, original),
        (None, "x y"),
        (None, "x y"),
        (3, "same id"),
        *[(-5, chain[9])] * 20,
    ]
    assert found(spark, rows, **similarity, **sizes) == reference_jaccard_join(
        rows, **similarity
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(104)]
    long_text = generate_text(rng, 120_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    rows += [
        (4, long_text),
        (5, replace_random_words(rng, long_text, 500)),
        (6, f"{long_text[:400_000]} {generate_text(rng, 60_000)}"),
    ]
    result = found(spark, rows)
    assert result == reference_jaccard_join(rows)
    assert {row[0]: row[2] for row in result} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(4)
    assignment_counts = []
    assign_cells = jaccard_join._seats
    original = generate_text(rng, 250)
    rows = list(
        enumerate(
            replace_random_words(rng, original, n_edits)
            for n_edits in [2] * 300 + [4, 5, 6]
        )
    )
    monkeypatch.setattr(
        jaccard_join,
        "_seats",
        lambda *args: assignment_counts.append(assign_cells(*args).count())
        or assign_cells(*args),
    )
    assert found(spark, rows, slice_sets=10) == reference_jaccard_join(rows)
    assert assignment_counts[0] < 2 * len(rows)


def test_cluster_that_fits_one_task_is_still_distributed_across_tasks(
    spark, monkeypatch
):
    rng = random.Random(5)
    cell_sizes = Counter()
    assign_cells = jaccard_join._seats

    def record_cell_sizes(*args):
        cell_sizes.update(
            bag(assignments_df := assign_cells(*args), "host", "left", "right")
        )
        return assignments_df

    original = generate_text(rng, 200)
    rows = [(i, replace_random_words(rng, original, 4 + i % 3)) for i in range(400)]
    monkeypatch.setattr(jaccard_join, "_seats", record_cell_sizes)
    monkeypatch.setattr(jaccard_join, "shuffle_tasks", lambda _: 100)
    assert found(spark, rows) == reference_jaccard_join(rows)
    assert len(cell_sizes) > 50 and max(cell_sizes.values()) < len(rows) / 4


def test_shingle_sets_are_shuffled_as_small_deltas_from_cluster_centre(
    spark, monkeypatch
):
    rng = random.Random(6)
    payload_sizes = []
    original_compared_links = jaccard_join._compared_links

    def record_payload_sizes(assignments_df, encoded_sets_df, percent):
        payload_sizes.extend(
            encoded_sets_df.selectExpr(
                "sum(length(central) + length(rest))", "sum(8 * size)"
            ).first()
        )
        return original_compared_links(assignments_df, encoded_sets_df, percent)

    original = generate_text(rng, 300)
    rows = [(i, replace_random_words(rng, original, 3 + i % 4)) for i in range(300)]
    monkeypatch.setattr(jaccard_join, "_compared_links", record_payload_sizes)
    assert found(spark, rows, slice_sets=40) == reference_jaccard_join(rows)
    assert payload_sizes[0] < payload_sizes[1] / 10


def test_traversal_prunes_unrelated_branches(monkeypatch):
    shingle_sets = [np.arange(20) + 100 * (n // 16) for n in range(256)]
    sizes = np.full(256, 20)
    comparison_counts = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_may_link(*args),
    )
    leaves = Nodes(
        build_overlap_bitmaps(shingle_sets), np.zeros((256, 1), np.uint64), sizes, sizes
    )
    left_indices, right_indices = find_similar_pairs(
        leaves, np.arange(256), np.arange(256), 80
    )
    assert (
        len(left_indices) == 16 * 120
        and (left_indices // 16 == right_indices // 16).all()
    )
    assert sum(comparison_counts) < 256 * 255 / 2 / 10


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(3), 80)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (9, "alone"),
        (None, "x"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "key", "class", "is_first")
    )
    expected = [(2, f"{text} more"), (9, "alone"), (None, "x"), (5, None)]
    assert bag(deduplicated_df) == Counter(
        (*row, "mine", "mine", "mine") for row in expected
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert not found(spark, [])
    assert found(spark, [(1, None), (2, " ")]) == Counter([(1, 0, 1, 0), (2, 0, 2, 0)])
