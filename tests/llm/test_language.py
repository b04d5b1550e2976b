"""Test the language identification kernel against exact n-gram counts, and model accuracy on held-out texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lotloom.llm.language import (
    fit_language_model,
    identify_languages,
    kernel_matrix,
    presence_bitmaps,
)
from tests.building import bag, table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = ["en"] * 400 + ["de", "fr", "es"] * 25
    rows = [
        (i, generate_text(rng, rng.randint(5, 200), lang), lang)
        for i, lang in enumerate(labels)
    ]
    rows += [
        (None, generate_text(rng, 50), "en"),
        (1, None, "xx"),
        (2, "12 34", "yy"),
        (3, "abc", None),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows), "label", "draw"),
        max_examples=120,
        n_landmarks=32,
    )


def test_kernel_counts_shared_ngrams():
    texts = ["Banana", "bandana", "ü"]
    encoded_texts = [text.lower().encode() for text in texts]
    ngram_sets = [
        {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}
        for text in encoded_texts
    ]
    bitmaps = presence_bitmaps(pa.array(texts))
    expected = [
        len(left & right) / math.sqrt(len(left) * len(right))
        for left in ngram_sets
        for right in ngram_sets
    ]
    assert kernel_matrix(bitmaps, bitmaps).ravel().tolist() == pytest.approx(expected)


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, rng.randint(3, 80), lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 50)
    ]
    rows += [
        (0, generate_text(rng, 30, "fr").upper(), "fr"),
        (0, "1 " * 40_000 + generate_text(rng, 30_000, "de"), "de"),
    ]
    predictions = identify_languages(
        table(spark, LABELLED_SCHEMA, rows), model
    ).collect()
    assert model.languages == ["de", "en", "es", "fr"]
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(4)
    labels = ["de"] * 12 + ["fr"] * 12
    train_texts = [generate_text(rng, 30, lang) for lang in labels]
    test_texts = [generate_text(rng, 9, lang) for lang in SYLLABLES]
    fitted_model = fit_language_model(
        table(spark, LABELLED_SCHEMA, zip(range(24), train_texts, labels)),
        n_landmarks=24,
        ridge=0.1,
    )

    train_bitmaps = presence_bitmaps(pa.array(train_texts))
    test_bitmaps = presence_bitmaps(pa.array(test_texts))
    dual_coefs = np.linalg.solve(
        kernel_matrix(train_bitmaps, train_bitmaps) + 0.1 * np.eye(24),
        np.equal.outer(labels, ["de", "fr"]),
    )
    features = np.unpackbits(test_bitmaps.view(np.uint8), axis=1)
    scores = (
        features @ fitted_model.weights / np.sqrt(features.sum(axis=1, keepdims=True))
    )
    assert scores == pytest.approx(
        kernel_matrix(test_bitmaps, train_bitmaps) @ dual_coefs, abs=1e-3
    )


def test_learns_language_with_mostly_missing_texts(spark):
    rng = random.Random(5)
    rows = [(i, None if i % 2 else "123", "fr") for i in range(2_000)]
    rows += [
        (i, generate_text(rng, 30, lang), lang)
        for i, lang in enumerate(["en"] * 40 + ["fr"] * 2)
    ]
    assert fit_language_model(
        table(spark, LABELLED_SCHEMA, rows), max_examples=20
    ).languages == ["en", "fr"]


def test_breaks_ties_alphabetically_by_language(spark, model):
    tied_model = model._replace(weights=model.weights[:, [0, 1, 1, 3]])
    assert (
        identify_languages(
            documents(spark, [(1, generate_text(random.Random(6), 40))]), tied_model
        )
        .first()
        .lang_pred
        == "en"
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    text = generate_text(random.Random(3), 4)
    rows = [
        (1, None),
        (1, ""),
        (1, "12 … 🙂"),
        (2, "日本語の文章です"),
        *[(None, text)] * 21,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "fields"), model
    )
    assert bag(predictions_df.filter("doc_id = 1"), "lang_pred", "score", "fields") == {
        ("und", 0.0, "mine"): 3
    }
    assert predictions_df.filter("doc_id = 2").first().score < 0.5
    assert list(bag(predictions_df.filter("doc_id IS NULL")).values()) == [21]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    assert bag(
        identify_languages(documents(spark, [(1, "abc")]), untrained_model),
        "lang_pred",
        "score",
    ) == {("und", 0.0): 1}
