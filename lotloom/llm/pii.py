"""Detects and redacts personally identifiable information (PII).

Strict rules match the well-formed cases. High-recall generators propose many more overlapping candidate spans,
boosted trees score each one on its format and context, and a calibrated threshold per PII kind decides which of them
are also redacted. Each text is processed independently, so no shuffle is needed.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct, transform, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from lotloom.llm.arrays import sigmoid
from lotloom.llm.boosting import TreeEnsemble, fit_calibration, fit_boosted_trees
from lotloom.llm.frames import map_texts, uniform, with_struct_fields
from lotloom.llm.pii_spans import (
    KINDS,
    TRIGGER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_spans,
    extract_span_features,
)

_CANDIDATES_PER_BATCH = 2_048
_CALIBRATION_FRACTION = 0.25

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "by_rule": pa.bool_(),
    "chance": pa.float64(),
}
_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(pa.struct(_SPAN_FIELDS)), "redacted": pa.string()}
)


class SpanModel(NamedTuple):
    """A tree ensemble, the linear calibration of its margins, and the probability threshold for redacting each kind."""

    forest: TreeEnsemble
    slope: float
    offset: float
    thresholds: dict[str, float]

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.forest.margins(features) + self.offset)


def fit_span_model(
    labelled_df: DataFrame,
    max_candidates: int = 50_000,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Fit a model on texts with ground-truth ``spans`` (kind, start, end), e.g. from ``generate_synthetic_examples``.

    At most ``max_candidates`` candidate spans are sampled. Candidates from a quarter of the texts are held out to
    calibrate probabilities and tune thresholds, counting each false negative as ``false_negative_cost`` false
    positives. Null texts are ignored and null spans are treated as empty. Raises ``ValueError`` if there are no
    training candidates.
    """

    def featurize_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = (
            {
                "kind": span.kind,
                "features": list(map(float, extract_span_features(row["text"], span))),
                "draw": row["draw"],
            }
            | {"label": span._asdict() in (row["spans"] or [])}
            for batch in batches
            for row in batch.to_pylist()
            for span in find_candidate_spans(row["text"] or "")
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(candidates, _CANDIDATES_PER_BATCH)
        )

    spans = transform(
        "spans", lambda span: struct(*(span[name].alias(name) for name in Span._fields))
    )
    texts_df = labelled_df.select(
        "text", spans.alias("spans"), uniform("text").alias("draw")
    )
    candidates_df = texts_df.mapInArrow(
        featurize_candidates,
        "kind string, features array<double>, draw double, label boolean",
    )
    sample = (
        candidates_df.orderBy(xxhash64("draw", "features"), "label")
        .limit(max_candidates)
        .toArrow()
    )
    held_out = sample["draw"].to_numpy() < _CALIBRATION_FRACTION
    if held_out.all():
        raise ValueError("the labelled texts hold no candidates to learn from")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    labels = sample["label"].to_numpy()
    kinds = sample["kind"].to_numpy()

    ensemble = fit_boosted_trees(features[~held_out], labels[~held_out])
    model = SpanModel(
        ensemble,
        *fit_calibration(ensemble.margins(features[held_out]), labels[held_out]),
        {},
    )
    for kind in KINDS:
        mask = held_out & (kinds == kind)
        model.thresholds[kind] = _min_cost_threshold(
            model.chances(features[mask]), labels[mask], false_negative_cost
        )
    return model


def redact_pii(
    docs_df: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add the PII ``spans`` detected in each full text, and the ``redacted`` text with each span replaced by a tag.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``by_rule`` flag and a probability
    (``chance``). Spans are sorted by start, then kind. Rule matches are always kept, even if they overlap. Overlapping
    model spans are resolved by highest probability, then longest span, then earliest start, but a span that fully
    contains others is also kept.

    A null text has no spans and stays null. Existing columns with the same names are replaced; other columns and
    duplicate rows are preserved. Empty input returns an empty result.
    """

    def create_redactor() -> Callable[[pa.Array], pa.Array]:
        return lambda texts: _redact_chunk(model, texts)

    redaction = map_texts(
        text_column,
        from_arrow_type(_RESULT_TYPE).toDDL(),
        create_redactor,
        chunk_bytes=4 << 20,
    )
    return with_struct_fields(docs_df, redaction).withColumn(
        "redacted", coalesce("redacted", text_column)
    )


def _min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold. Ties go to the one closest to the optimum under perfect calibration."""
    thresholds = np.linspace(0.1, 0.9, 81)
    predictions = probs >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[
            np.lexsort((np.abs(thresholds - 1 / (1 + false_negative_cost)), costs))[0]
        ]
    )


def _redact_chunk(model: SpanModel, texts: pa.Array) -> pa.Array:
    """Return the spans and redacted text for each row. The redacted text is null if there are no spans."""
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, TRIGGER_PATTERN).fill_null(False)
    )
    matched_texts = dict(zip(rows.tolist(), texts.take(rows).to_pylist()))
    accepted_spans = {row: {} for row in matched_texts}
    candidates = (
        (row, span)
        for row, text in matched_texts.items()
        for span in find_candidate_spans(text)
    )
    for batch in batched(candidates, _CANDIDATES_PER_BATCH):
        probs = model.chances(
            np.array(
                [
                    extract_span_features(matched_texts[row], span)
                    for row, span in batch
                ],
                float,
            )
        )
        for (row, span), prob in zip(batch, probs.tolist()):
            if prob >= model.thresholds[span.kind]:
                accepted_spans[row][span] = prob

    results = [([], None)] * len(texts)
    for row, text in matched_texts.items():
        if spans := _resolve_overlaps(text, accepted_spans[row]):
            results[row] = spans, _replace_spans_with_tags(text, spans)
    return pa.array(results, _RESULT_TYPE)


def _resolve_overlaps(text: str, span_probs: dict[Span, float]) -> list[tuple]:
    """Keep all rule spans, plus each model span that adds coverage and has no endpoint inside a selected span."""
    rule_spans = [(*span, True, 1.0) for span in find_rule_spans(text)]
    ranked_spans = sorted(
        span_probs,
        key=lambda span: (-span_probs[span], span.start - span.end, span.start),
    )
    selected_spans = []
    is_covered = bytearray(len(text))
    is_inside = bytearray(len(text) + 1)
    for span in rule_spans + [
        (*span, False, span_probs[span]) for span in ranked_spans
    ]:
        _, start, end, is_rule_match, _ = span
        if is_rule_match or not (
            is_inside[start] or is_inside[end] or all(is_covered[start:end])
        ):
            selected_spans.append(span)
            is_covered[start:end], is_inside[start + 1 : end] = b"\1" * (
                end - start
            ), b"\1" * (end - start - 1)
    return sorted(selected_spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _replace_spans_with_tags(text: str, spans: list[tuple]) -> str:
    parts, last_end = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
            last_end = end
    return "".join([*parts, text[last_end:]])
