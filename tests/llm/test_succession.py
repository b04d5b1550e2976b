"""Tests that each document is compared with the next in global sort order, including across range partitions."""

import random

import pytest

from lotloom.llm.succession import compare_with_next
from tests.building import bag
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)


def test_compares_adjacent_documents_in_descending_id_order(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 50_000), generate_text(rng, 100)]
    for _ in range(600):
        texts.append(replace_random_words(rng, texts[-1], rng.randrange(30)))
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts, -300)), "range", "next_text", "fingerprint"
    )
    rows = sorted(compare_with_next(docs_df).collect())
    assert [row.text for row in rows] == [text or "" for text in texts]
    for row, next_row in zip(rows, [rows[-1], *rows]):
        shingles = shingle_set(row.text)
        next_shingles = shingle_set(next_row.text)
        assert row.next_text == next_row.text
        assert row.near_next == pytest.approx(
            (
                len(shingles & next_shingles) / len(shingles | next_shingles)
                if shingles | next_shingles
                else 1
            ),
            abs=0.15,
        )


@pytest.mark.parametrize(
    ("rows", "pairs"),
    [
        ([], []),
        ([(5, "a")], ["aa"]),
        (
            [(None, "n"), (7, "b"), (7, "b"), (7, "a"), (-(2**63), "m")],
            ["ab", "bb", "bm", "mn", "na"],
        ),
    ],
)
def test_wraps_around_with_small_inputs_and_null_or_duplicate_ids(spark, rows, pairs):
    assert sorted(
        bag(compare_with_next(documents(spark, rows)), "text", "next_text")
    ) == list(map(tuple, pairs))
