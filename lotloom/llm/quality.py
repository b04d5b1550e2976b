"""Text quality scoring by ordinal regression with a cumulative logit link.

All grades share one score, the sum of the weights of a text's hashed features. Ordered thresholds separate the grades:
the probability of a grade above the j-th is ``sigmoid(score - thresholds[j])``. The features are the distinct words of
the full text, plus binned text statistics: length, repetition, capitals, symbols and line breaks.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit

from lotloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
)
from lotloom.llm.frames import map_texts, uniform, with_struct_fields
from lotloom.llm.shingles import distinct_per_row, hash_shingles, hash_words
from lotloom.storage import materialize

_CHUNK_BYTES = 256 << 10
_HASH_BITS = 20
_EPOCHS = 12
_MIN_STEPS = 1_500
_BATCH_SIZE = 16
_LEARNING_RATE = 1.0


class QualityModel(NamedTuple):
    """Training grades in ascending order, thresholds between adjacent grades, and a weight per hash bucket (4 MB)."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 16_000_000,
    sparsity: float = 4.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> QualityModel:
    """Fit a model on a sample of at most ``max_examples`` rows of ``ratings`` (integer grades, higher is better).

    The data is downsampled further if its total feature count exceeds ``max_features``. A higher ``sparsity``
    requires more evidence before a feature gets a nonzero weight. Ratings with a null id or grade, or with no matching
    document, are ignored; multiple ratings of a document all count. With no usable ratings, the model has no grades.
    """
    valid_ratings = ratings.select(
        col(id_column).alias("id"), col(grade_column).cast("int").alias("grade")
    ).dropna()
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sampled_ratings = (
        valid_ratings.join(texts, "id", "left_semi")
        .orderBy(uniform("id"), "grade")
        .limit(max_examples)
    )
    features = map_texts(
        "text",
        "binary",
        lambda: lambda chunk: to_binary_array(*extract_hashed_features(chunk)),
    )
    sample_key = uniform("id", "text").alias("draw")
    sample = materialize(
        texts.join(broadcast(sampled_ratings), "id").select(
            sample_key, "grade", features.alias("slots")
        )
    )
    n_features = sample.agg(F.sum(length("slots") / 4)).first()[0] or 1
    sample = (
        sample.filter(col("draw") < max_features / n_features)
        .orderBy("draw", "grade")
        .limit(max_examples)
    )

    examples = sample.toArrow()
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(1 << _HASH_BITS, np.float32))
    data, offsets = to_ragged_bytes(examples["slots"])
    return QualityModel(
        grades,
        *_maximise_likelihood(data.view(np.int32), offsets // 4, labels, sparsity),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, text_column: str = "text"
) -> DataFrame:
    """Add each text's ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Null text is scored as empty text. Both columns are null if the model has no grades. They overwrite columns with
    the same names; other columns and duplicate rows are preserved. Empty input gives empty output.
    """
    if not len(model.grades):
        return docs.withColumns(
            dict.fromkeys(
                ["expected_grade", "tail_probability"], lit(None).cast("double")
            )
        )
    predict = partial(_predict, model, min_grade)
    result_type = "expected_grade double, tail_probability double"
    return with_struct_fields(
        docs, map_texts(text_column, result_type, lambda: predict, _CHUNK_BYTES)
    )


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed feature ids as a ragged array. Every text has at least one feature."""
    data, byte_offsets = to_ragged_bytes(texts)
    words, word_offsets = hash_words(texts)
    distinct_words, offsets = distinct_per_row(words, word_offsets)
    shingles, shingle_offsets = hash_shingles(words, word_offsets, 3)
    n_bytes, n_words, n_shingles = (
        np.maximum(np.diff(bounds), 1)
        for bounds in (byte_offsets, word_offsets, shingle_offsets)
    )

    def get_byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets)) / n_bytes

    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ratios = [
        1 - np.diff(distinct_per_row(shingles, shingle_offsets)[1]) / n_shingles,
        get_byte_ratio(is_letter & (data <= ord("Z"))),
        get_byte_ratio(~is_letter & (data > 0x20) & (data < 0x80)),
        get_byte_ratio(data == ord("\n")),
        n_words / n_bytes,
    ]
    bins = np.column_stack([2 * np.log2(n_words), *(10 * np.sqrt(ratios))]).astype(
        np.uint64
    )
    # Bin each statistic at three resolutions so that rare bins share weights with their neighbours.
    bins = np.hstack([bins, (bins + 1) // 2, bins // 4])
    bin_hashes = splitmix64(
        bins + 256 * np.arange(1, bins.shape[1] + 1, dtype=np.uint64)
    )
    features = np.insert(
        distinct_words, np.repeat(offsets[1:], bin_hashes.shape[1]), bin_hashes.ravel()
    )
    return (features >> 64 - _HASH_BITS).astype(np.int32), offsets + bin_hashes.shape[
        1
    ] * np.arange(len(offsets))


def _predict(model: QualityModel, min_grade: int, texts: pa.Array) -> pa.Array:
    feature_ids, offsets = extract_hashed_features(texts)
    scores = np.add.reduceat(model.weights[feature_ids], offsets[:-1], dtype=float)
    prob_at_least = sigmoid(scores[:, None] - np.r_[-np.inf, model.thresholds, np.inf])
    expected_grade = model.grades[0] + (
        prob_at_least[:, 1:-1] * np.diff(model.grades)
    ).sum(axis=1)
    tail_probability = prob_at_least[:, np.searchsorted(model.grades, min_grade)]
    return pa.StructArray.from_arrays(
        [expected_grade, tail_probability], ["expected_grade", "tail_probability"]
    )


def _maximise_likelihood(
    feature_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray, sparsity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by dual averaging with adaptive step sizes over random mini-batches.

    A weight stays zero until its summed gradient exceeds ``sparsity`` standard deviations of noise. To keep the
    thresholds ordered, they are parameterised as the first threshold and the logarithms of the gaps.
    """
    rng = np.random.default_rng(0)
    sizes = np.diff(offsets)
    grad_sums = np.zeros(1 << _HASH_BITS)
    grad_sq_sums = np.ones(1 << _HASH_BITS)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(label_cdf / (1 - label_cdf))
    threshold_params, param_grad_sq_sums = np.r_[
        logits[0], np.log(np.diff(logits))
    ], np.ones(len(logits))

    def get_weights(indices: np.ndarray | slice) -> np.ndarray:
        z_scores = grad_sums[indices] / np.sqrt(grad_sq_sums[indices])
        return _LEARNING_RATE * (np.clip(z_scores, -sparsity, sparsity) - z_scores)

    def get_thresholds() -> np.ndarray:
        return np.cumsum(np.r_[threshold_params[0], np.exp(threshold_params[1:])])

    for _ in range(max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_SIZE)):
        rows = rng.integers(len(labels), size=_BATCH_SIZE)
        batch_features = feature_ids[concat_ranges(offsets[rows], sizes[rows])]
        batch_labels = labels[rows]
        scores = np.add.reduceat(
            get_weights(batch_features), lengths_to_offsets(sizes[rows])[:-1]
        )
        bounds = np.r_[-np.inf, get_thresholds(), np.inf]
        # Gradients of the negative log-likelihood with respect to the thresholds below and above the true label.
        gap_term = 1 / np.expm1(
            np.minimum(bounds[batch_labels + 1] - bounds[batch_labels], 100)
        )
        lower_grad = sigmoid(bounds[batch_labels] - scores) + gap_term
        upper_grad = -sigmoid(scores - bounds[batch_labels + 1]) - gap_term
        score_grad = np.repeat(-lower_grad - upper_grad, sizes[rows])
        np.add.at(grad_sums, batch_features, score_grad)
        np.add.at(grad_sq_sums, batch_features, score_grad**2)

        threshold_grad = np.bincount(
            np.r_[batch_labels, batch_labels + 1],
            np.r_[lower_grad, upper_grad],
            len(bounds),
        )[1:-1]
        param_grad = (
            np.cumsum(threshold_grad[::-1])[::-1]
            * np.r_[1, np.exp(threshold_params[1:])]
        )
        param_grad_sq_sums += param_grad**2
        threshold_params -= _LEARNING_RATE * param_grad / np.sqrt(param_grad_sq_sums)
    return get_thresholds(), get_weights(slice(None)).astype(np.float32)
