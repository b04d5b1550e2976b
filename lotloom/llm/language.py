"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams (lengths one to four) they share, normalized so that a text's
kernel with itself is 1. N-grams are extracted from the full lower-cased text and hashed into a fixed number of
features. A one-vs-rest ridge regression is fitted for each language in the span of a small set of landmark texts
(the Nyström method).
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from lotloom.llm.arrays import to_binary_array, to_ragged_bytes, sliding_machine_words
from lotloom.llm.frames import map_texts, uniform, with_struct_fields
from lotloom.storage import materialize

UNDETERMINED = "und"

_HASH_BITS = 16
_NUM_FEATURES = 1 << _HASH_BITS
# One row per n-gram length: a mask that selects its bytes from a 32-bit word, and an odd multiplier to hash them.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)

_LETTER_PATTERN = r"\p{L}"
_TRAINING_TASKS = 8
_TEXTS_PER_BATCH = 8
_BYTES_PER_BATCH = 1 << 15
# Regression outputs are near 1 for the correct language and near 0 for the rest, so scale them up before the softmax.
_SCORE_SCALE = 10.0


class LanguageModel(NamedTuple):
    """One weight per feature and language: the sum of the landmark presence vectors, weighted by dual coefficients.

    The kernel is an inner product, so scoring with these weights is equivalent to evaluating the kernel against every
    landmark. The weights are sent to each task and take 256 kB per language.
    """

    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 4_000,
    n_landmarks: int = 256,
    ridge: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` rows, sampled roughly equally from each language.

    Rows with a null label or no letters are ignored; if no rows remain, the model has no languages. Ids are only used
    for sampling and may be null or duplicated.
    """
    label = col(label_column).cast("string")
    sample_key = uniform(id_column, text_column)
    examples_df = labelled_df.select(
        label.alias("label"), col(text_column).alias("text"), sample_key.alias("draw")
    )
    valid_df = examples_df.filter(
        col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    sample_df = materialize(_balanced_sample(valid_df, max_examples))
    label_counts = dict(sorted(sample_df.groupBy("label").count().collect()))
    if not label_counts:
        return LanguageModel([], np.zeros((_NUM_FEATURES, 0), np.float32))

    landmarks = _decode_bitmaps(
        sample_df.orderBy("turn", "label").limit(n_landmarks).toArrow()["bitmap"]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    gram, targets = np.hsplit(
        whitening.T @ _normal_equations(sample_df, landmarks, label_counts),
        [len(landmarks)],
    )
    dual_coefficients = whitening @ np.linalg.solve(
        gram @ whitening + ridge * np.eye(len(gram)), targets
    )

    weights = np.zeros((_NUM_FEATURES, len(label_counts)), np.float32)
    for landmark, coefficients in zip(landmarks, dual_coefficients):
        feature_indices = np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))
        weights[feature_indices] += coefficients / np.sqrt(len(feature_indices))
    # Quantize the weights so every partial sum is exact and a text's score does not depend on its position in a batch.
    step = np.exp2(np.ceil(np.log2(np.abs(weights).sum(axis=0).max())) - 23)
    return LanguageModel(list(label_counts), np.round(weights / step) * step)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted independently from each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. A
    text that resembles none of the languages scores about 1 / (number of languages). Ties are broken by language name.
    Existing columns with the same names are replaced; other columns and duplicate rows are preserved. Empty input
    returns an empty result.
    """
    predict = partial(_predict, model)
    prediction = map_texts(
        text_column, "lang_pred string, score double", lambda: predict
    )
    return with_struct_fields(docs_df, prediction)


def presence_bitmaps(texts: pa.Array) -> np.ndarray:
    """Return a bitmap of the hashed n-gram features present in each text, packed into 64-bit words."""
    return _reduce_presence_batches(
        texts, lambda presence: np.packbits(presence > 0, axis=1)
    ).view(np.uint64)


def kernel_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    shared_counts = np.array(
        [
            np.bitwise_count(right & bitmap).sum(axis=1, dtype=np.uint32)
            for bitmap in left
        ]
    )
    return shared_counts / np.sqrt(
        np.outer(*(np.bitwise_count(bitmaps).sum(axis=1) for bitmaps in (left, right)))
    )


def _balanced_sample(df: DataFrame, max_examples: int) -> DataFrame:
    """Return the ``label`` and ``bitmap`` of each sampled row. Ordering by ``turn`` interleaves languages evenly."""
    # The model cannot learn more languages than it has examples; this limit also bounds the broadcast size.
    counts_df = materialize(
        df.groupBy("label").count().orderBy(desc("count"), "label").limit(max_examples)
    )
    approx_rank = col("draw") * col("count")
    selected_df = df.join(broadcast(counts_df), "label").filter(
        approx_rank * counts_df.count() < max_examples
    )

    def to_bitmaps(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            presence_bitmaps(texts).ravel(),
            np.arange(len(texts) + 1) * (_NUM_FEATURES // 64),
        )

    bitmap = map_texts("text", "binary", lambda: to_bitmaps)
    sample_df = selected_df.select(
        approx_rank.alias("turn"), "label", bitmap.alias("bitmap")
    )
    return sample_df.orderBy("turn", "label").limit(max_examples)


def _decode_bitmaps(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_ragged_bytes(column)[0].view(np.uint64).reshape(-1, _NUM_FEATURES // 64)


def _normal_equations(
    sample_df: DataFrame, landmarks: np.ndarray, label_counts: dict[str, int]
) -> np.ndarray:
    """Compute ``K'W[K Y]`` for kernel values ``K``, one-hot labels ``Y`` and class-balancing weights ``W``."""

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.array(list(label_counts.values()))
        total = np.zeros((len(landmarks), len(landmarks) + len(label_counts)))
        for batch in batches:
            kernel = kernel_matrix(_decode_bitmaps(batch["bitmap"]), landmarks)
            class_indices = pc.index_in(
                batch["label"], pa.array(list(label_counts))
            ).to_numpy()
            targets = class_indices[:, None] == np.arange(len(label_counts))
            total += (kernel.T * counts.mean() / counts[class_indices]) @ np.hstack(
                [kernel, targets]
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample_df.repartition(_TRAINING_TASKS)
        .mapInArrow(sum_partition_products, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        len(landmarks), -1
    )


def _reduce_presence_batches(
    texts: pa.Array, reduce_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``reduce_fn`` to the n-gram presence matrix in batches small enough to fit in the CPU cache."""
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    ngrams = sliding_machine_words(data, "<u4")
    results = []
    buffer = np.empty((_TEXTS_PER_BATCH, _NUM_FEATURES), np.float32)
    for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
        bounds = offsets[batch_start : batch_start + _TEXTS_PER_BATCH + 1].tolist()
        presence = buffer[: len(bounds) - 1]
        presence.fill(0)
        for row, start, end in zip(presence, bounds, bounds[1:]):
            for pos in range(start, end, _BYTES_PER_BATCH):
                hashes = (
                    ngrams[pos : min(pos + _BYTES_PER_BATCH, end)].copy() & _NGRAM_MASKS
                ) * _HASH_MULTIPLIERS >> 32 - _HASH_BITS
                for extra_bytes, feature_indices in enumerate(hashes.astype(np.intp)):
                    row[feature_indices[: max(end - pos - extra_bytes, 0)]] = 1
        results.append(reduce_fn(presence))
    return np.concatenate(results)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.array([*model.languages, UNDETERMINED], object)
    label_indices = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    )
    if model.languages and len(valid_rows):
        weights = np.column_stack([model.weights, np.ones(_NUM_FEATURES, np.float32)])
        sums = _reduce_presence_batches(
            texts.take(valid_rows), lambda presence: presence @ weights
        ).astype(float)
        outputs = sums[:, :-1] / np.sqrt(sums[:, -1:])
        label_indices[valid_rows] = outputs.argmax(axis=1)
        scores[valid_rows] = 1 / np.exp(
            _SCORE_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(labels[label_indices], pa.string()), scores], ["lang_pred", "score"]
    )
