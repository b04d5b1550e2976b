"""Tests for ordinal quality scoring on held-out texts."""

import random

import numpy as np
import pytest

from lotloom.llm.arrays import sigmoid
from lotloom.llm.quality import fit_quality_model, score_quality
from tests.building import bag, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RATED_SCHEMA = "doc_id bigint, text string, grade int"


def make_rated_docs(spark, seed, n_docs):
    """Generate labeled documents: grade 1 repeats a line, grade 3 ends in a marker word, grade 4 is unmodified."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_docs):
        grade = rng.choice([1, 3, 4, 4])
        text = generate_text(rng, rng.randint(20, 150))
        degraded_texts = {
            1: f"{generate_text(rng, 6)}\n" * 12,
            3: f"{text} {rng.choice(['drivel', 'twaddle'])}",
        }
        rows.append((doc_id, degraded_texts.get(grade, text), grade))
    return table(spark, RATED_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = table(
        spark,
        RATED_SCHEMA,
        [(None, "no id", 1), (-1, None, 1), (-2, "no grade", None), (-1, None, 1)],
    )
    train_df = with_conflicting_columns(
        make_rated_docs(spark, 1, 700).union(edge_cases_df), "id", "slots"
    )
    return fit_quality_model(train_df, train_df, max_examples=600, max_features=40_000)


def test_predicts_held_out_grades_and_selects_top_grade(spark, model):
    rows = score_quality(make_rated_docs(spark, 2, 300), model, min_grade=4).collect()
    assert model.grades.tolist() == [1, 3, 4] and (np.diff(model.thresholds) > 0).all()
    assert np.mean([abs(row.expected_grade - row.grade) for row in rows]) < 0.1
    assert (
        np.mean([(row.tail_probability >= 0.5) == (row.grade == 4) for row in rows])
        >= 0.98
    )


def test_tail_probabilities_sum_to_expected_grade(spark, model):
    docs_df = documents(spark, [(1, "some drivel")])
    rows = [
        score_quality(docs_df, model, min_grade).first() for min_grade in range(1, 6)
    ]
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)
    assert sum(tail_probs) == pytest.approx(rows[0].expected_grade)


def test_fitted_likelihood_is_close_to_grid_search_optimum(spark):
    counts = {"drivel": [300, 150, 50], "wisdom": [60, 140, 300]}
    examples = [
        (text, grade)
        for text, grade_counts in counts.items()
        for grade, count in enumerate(grade_counts)
        for _ in range(count)
    ]
    train_df = table(
        spark, RATED_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(examples)]
    )
    fitted_model = fit_quality_model(train_df, train_df, sparsity=0.5)
    docs_df = documents(spark, enumerate(counts)).orderBy("doc_id")
    tail_probs = np.array(
        [
            [
                row.tail_probability
                for row in score_quality(docs_df, fitted_model, min_grade).collect()
            ]
            for min_grade in (1, 2)
        ]
    )

    def log_likelihood(p_above_0, p_above_1, grade_counts):
        return sum(
            n * np.log(prob)
            for n, prob in zip(
                grade_counts, [1 - p_above_0, p_above_0 - p_above_1, p_above_1]
            )
        )

    score, threshold, gap = np.meshgrid(
        np.linspace(0, 4, 81), np.linspace(-2, 2, 81), np.linspace(0.05, 4, 80)
    )
    grid_loglik = sum(
        log_likelihood(
            sigmoid(text_score - threshold),
            sigmoid(text_score - threshold - gap),
            grade_counts,
        )
        for text_score, grade_counts in zip([0, score], counts.values())
    )
    baseline = grid_loglik[score == 0].max()
    assert (
        0.9
        < (sum(map(log_likelihood, *tail_probs, counts.values())) - baseline)
        / (grid_loglik.max() - baseline)
        < 1.001
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    long_text = generate_text(random.Random(3), 80_000)
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, long_text, f"{long_text} drivel"]
    ] * 2
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows), "expected_grade", "fields"),
        model,
        4,
    )
    assert set(bag(scored_df).values()) == {2}
    grades = dict(scored_df.select("text", "expected_grade").collect())
    assert all(1 <= grade <= 4 for grade in grades.values())
    assert (
        grades[None] == grades[""] and grades[f"{long_text} drivel"] < grades[long_text]
    )
    assert score_quality(documents(spark, []), model, 4).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], (None, None)), ([(1, "a", 2)], (2.0, 1.0))]
)
def test_fewer_than_two_grades_produce_null_or_constant_scores(spark, rows, expected):
    model = fit_quality_model(
        table(spark, RATED_SCHEMA, rows), table(spark, RATED_SCHEMA, rows)
    )
    assert (
        score_quality(documents(spark, [(1, "b")]), model, 2).first()[-2:] == expected
    )
