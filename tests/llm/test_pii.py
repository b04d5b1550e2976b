"""Tests for PII detection: rules are checked against reference regexes, and the model on held-out sentences.

All names, numbers, addresses and keys in this file are synthetic test data.
"""

import collections
import configparser
import getpass
import heapq
import inspect
import netrc
import random
import re
import secrets
import shelve
import shlex
import time
import tokenize
import weakref
from pydoc_data.topics import topics

import numpy as np
import pytest

from lotloom.llm import pii
from lotloom.llm.arrays import sigmoid
from lotloom.llm.boosting import fit_calibration, fit_boosted_trees
from lotloom.llm.pii import fit_span_model, redact_pii
from lotloom.llm.pii_examples import generate_synthetic_examples
from lotloom.llm.pii_spans import (
    TRIGGER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_spans,
)
from tests.building import bag
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def reference_redact_pii(text):
    def is_card_number(digits):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(doubled[d] for d in digits[-2::-2])) % 10 == 0
        )

    for kind, pattern, part_pattern, is_valid in [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "[0-9]",
            lambda _: True,
        ),
        ("ip", r"[0-9]+(\.[0-9]+){3}", "[0-9]+", lambda octets: max(octets) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", "[0-9]", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            "[0-9]",
            lambda digits: 10 <= len(digits) <= 15,
        ),
    ]:
        for match in re.finditer(pattern, text):
            if is_valid(list(map(int, re.findall(part_pattern, match[0])))):
                yield kind, *match.span()


def test_rules_match_reference_and_trigger_has_no_false_negatives():
    rng, kinds = random.Random(1), set()
    parts = [
        *"@@..  -+()aé01:",
        "a.b",
        "00",
        "255.",
        "256.",
        "1.2.",
        "+1",
        "4242",
        "0000",
    ]
    parts += [" at ", " dot ", "ABCDEFGH"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        spans = list(find_rule_spans(text))
        assert spans == list(reference_redact_pii(text))
        assert re.search(TRIGGER_PATTERN, text) or not (
            spans or list(find_candidate_spans(text))
        )
        kinds |= {span.kind for span in spans}
    assert len(kinds) == 4


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "1.", "+1", "a@", ":", "=.", "(", "A", "a dot ", "a-"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = f"{unit * 100_000} x@y.z [at] 1"
    start_time = time.process_time()
    assert ("email", len(text) - 12, len(text) - 7) in [
        *find_rule_spans(text),
        *find_candidate_spans(text),
    ]
    assert time.process_time() - start_time < 5


def test_trees_learn_feature_interaction_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(3_000, 4)).astype(float)
    labels = (features[:, 0] > 3) != (features[:, 1] > 6)
    assert (
        (
            fit_boosted_trees(features[:2_000], labels[:2_000]).margins(
                features[2_000:]
            )
            > 0
        )
        == labels[2_000:]
    ).all()
    log_odds = rng.normal(0, 2, 20_000)
    outcomes = rng.random(20_000) < sigmoid(log_odds)
    assert fit_calibration(4 * log_odds - 4, outcomes) == pytest.approx(
        (0.25, 1), abs=0.05
    )


def test_recall_and_precision_on_held_out_sentences(spark, model):
    sentences_df = generate_synthetic_examples(spark, 2_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = redact_pii(sentences_df, model).collect()
    expected = {(row.text, *span) for row in rows for span in row.truth}
    detected = {
        (row.text, *span[:3]): span.by_rule for row in rows for span in row.spans
    }
    model_spans = {span for span, by_rule in detected.items() if not by_rule}
    assert len(expected & set(detected)) >= 0.95 * len(expected) and len(
        expected & model_spans
    ) >= 0.95 * len(model_spans)


def test_redacts_pii_and_preserves_similar_non_pii(spark, model):
    expected = {
        "🙂 jo.7@mail.example.com, 192.0.2.1 or +1 (202) 555-0143.": "🙂 [EMAIL], [IP] or [PHONE].",
        "pay 4242 4242 4242 4242 now": "pay [CARD] now",
        "both 4242424242424242 5555555555554444 fail": "both [CARD] [CARD] fail",
        "ring (202) 555-0143 or jo [at] example [dot] com": "ring [PHONE] or [EMAIL]",
        'token = "0a1c4242424242424242d3b40f6d6b3e4bf01abe" of rené.x@example.com': 'token = "[SECRET]" of [EMAIL]',
        "ssn 000-12-3456 and password=0a1b2c3d4e5f60718a": "ssn [NATIONAL_ID] and password=[SECRET]",
    }
    non_pii = [
        "Licensed under version 2.0.",
        "On 2024-01-15 we sold 1 250 000 of them.",
        "order 8123456789 left",
    ]
    expected |= {text: text for text in [*non_pii, "ANENTIONERINGTHBLEAT!! THE!!"]}
    redacted_df = redact_pii(documents(spark, enumerate(expected)), model)
    assert dict(redacted_df.select("text", "redacted").collect()) == expected


def test_preserves_prose_and_code_after_secret_keywords(spark, model):
    non_pii = [
        "The key: understanding matters most.",
        "Primary key: customer_id",
        "key=lambda x: x[0]",
    ]
    non_pii += [
        "token = tokenizer.next_token()",
        "Password: required",
        "secret = os.environ[name]",
    ]
    expected = {text: text for text in non_pii} | {
        "password: sunshine42": "password: [SECRET]"
    }
    redacted_df = redact_pii(documents(spark, enumerate(expected)), model)
    assert dict(redacted_df.select("text", "redacted").collect()) == expected


def test_false_positive_rate_is_low_on_real_prose_and_code(spark, model):
    modules = [
        collections,
        configparser,
        getpass,
        heapq,
        netrc,
        secrets,
        shelve,
        shlex,
        tokenize,
        weakref,
    ]
    texts = [*map(inspect.getsource, modules), *topics.values()]
    rows = redact_pii(documents(spark, enumerate(texts)), model).collect()
    false_positives = [
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if not span.by_rule
    ]
    assert len(false_positives) <= 0.002 * sum(
        1 for text in texts for _ in find_candidate_spans(text)
    ), false_positives


@pytest.mark.parametrize(
    ("offered", "chosen"),
    [
        ({(0, 6): 0.7, (4, 8): 0.9}, [(4, 8)]),
        ({(0, 4): 0.9, (2, 8): 0.9}, [(2, 8)]),
        ({(3, 8): 0.9, (0, 5): 0.9}, [(0, 5)]),
        ({(2, 4): 0.9, (0, 8): 0.6}, [(0, 8), (2, 4)]),
    ],
    ids=["likelier", "longer", "earlier", "enclosing"],
)
def test_overlapping_span_precedence(offered, chosen):
    span_probs = {Span("secret", *bounds): prob for bounds, prob in offered.items()}
    assert [
        span[1:3] for span in pii._resolve_overlaps("abcdefgh", span_probs)
    ] == chosen


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    long_text = generate_text(random.Random(2), 100_000)
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, f"{long_text} jo@example.com"]
    ] * 2
    redacted_df = redact_pii(
        with_conflicting_columns(documents(spark, rows), "spans", "fields"), model
    )
    assert bag(redacted_df, "redacted", "fields") == {
        (text, "mine"): 2 for text in [*EDGE_CASE_TEXTS, f"{long_text} [EMAIL]"]
    }
    assert redact_pii(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="no candidates"):
        fit_span_model(generate_synthetic_examples(spark, 0))
