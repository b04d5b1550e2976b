"""Test MinHash fingerprint estimates against exact Jaccard similarity."""

import random

import numpy as np
import pytest

from lotloom.llm.fingerprints import (
    MinHashConfig,
    add_fingerprints,
    fingerprint_to_hex,
    fingerprint,
    estimate_jaccard,
)
from tests.building import bag, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)


def compute_jaccard_errors(spark, pairs, sketch):
    df = add_fingerprints(table(spark, "text string, other string", pairs), sketch)
    df = df.withColumn(
        "guess", estimate_jaccard("fingerprint", fingerprint("other", sketch), sketch)
    )
    results = [
        (shingle_set(row.text), shingle_set(row.other), row.guess)
        for row in df.collect()
    ]
    return np.array(
        [
            estimate - len(left & right) / len(left | right)
            for left, right, estimate in results
        ]
    )


@pytest.mark.parametrize(
    "sketch", [MinHashConfig(), MinHashConfig(bins=512, bits=1), MinHashConfig(bits=32)]
)
@pytest.mark.parametrize("n_words", [25, 1_000])
def test_estimates_are_close_and_unbiased_with_or_without_empty_bins(
    spark, sketch, n_words
):
    rng = random.Random(1)
    texts = [generate_text(rng, n_words) for _ in range(200)]
    errors = compute_jaccard_errors(
        spark,
        [
            (text, replace_random_words(rng, text, rng.randrange(n_words // 8)))
            for text in texts
        ],
        sketch,
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.04


def test_estimates_are_accurate_for_very_long_and_unrelated_texts(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 100_000)
    pairs = [
        (long_text, f"{long_text} {generate_text(rng, 100_000)}"),
        *((f"one{n}", f"other{n}") for n in range(100)),
    ]
    assert np.abs(compute_jaccard_errors(spark, pairs, MinHashConfig())).max() < 0.1


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    docs_df = add_fingerprints(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2),
            "fingerprint",
        )
    )
    row_counts = bag(
        docs_df.select(
            "text",
            fingerprint_to_hex("fingerprint"),
            estimate_jaccard("fingerprint", "fingerprint"),
        )
    )
    assert set(row_counts.values()) == {2} and {
        (len(hex_value), similarity) for _, hex_value, similarity in row_counts
    } == {(256, 1.0)}
    hex_by_text = {text: hex_value for text, hex_value, _ in row_counts}
    assert (
        hex_by_text[None] == hex_by_text[""] == hex_by_text[" \t\n"]
        and len(set(hex_by_text.values())) == len(EDGE_CASE_TEXTS) - 2
    )
    assert add_fingerprints(documents(spark, [])).collect() == []
