"""Tests for the corpus pipeline, where each stage runs on the previous stage's output."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotloom.llm.queries import BYTE_VOCABULARY, SEQUENCE_END_ID
from lotloom.llm.tokenizing import resolve_tokenizer_path
from lotloom.storage import materialize
from tests.building import bag, table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    get_token_ids_by_document,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def iter_stage_outputs(spark, docs_df):
    for name, stage in corpus_pipeline.STAGES:
        yield name, (docs_df := materialize(stage(spark, docs_df, "unused")))


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark):
    rng = random.Random(1)
    clean_docs = {
        doc_id: (generate_text(rng, 120, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "fr", "es"] * 8)
    }
    clean_docs |= {
        40: (generate_text(rng, 30_000), "en"),
        None: (generate_text(rng, 50), "en"),
    }
    passage = generate_text(rng, 51)
    unique_texts = [generate_text(rng, 60) for _ in range(3)]
    dirty_docs = {
        100: (None, "en"),
        101: ("", None),
        102: ("日本語の文章です", None),
        103: clean_docs[0],
        104: (replace_random_words(rng, clean_docs[4][0], 1), "en"),
        105: (f"{unique_texts[0]}<{passage}>", "en"),
        106: (f"({passage}){unique_texts[1]}", None),
        107: (passage, "en"),
        # The email address is synthetic test data.
        108: (f"{unique_texts[2]} jo@example.com", "en"),
    }
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, (text, lang) in (clean_docs | dirty_docs).items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, rows[1]]),
        "score",
        "document",
        "kept",
        "spans",
        "key",
    )
    stage_outputs = dict(iter_stage_outputs(spark, docs_df))
    packed_df = stage_outputs.pop("best_fit_packing")

    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs.values())
    ids = [
        {row.doc_id for row in df.collect()} - set(clean_docs)
        for df in stage_outputs.values()
    ]
    assert ids == [
        set(range(103, 109)),
        set(range(105, 109)),
        {105, 106, 108},
        {105, 106, 108},
    ]
    expected = clean_docs | {
        105: (f"{unique_texts[0]}<>", "en"),
        106: (f"(){unique_texts[1]}", "en"),
        108: (f"{unique_texts[2]} [EMAIL]", "en"),
    }
    expected_rows = {
        (doc_id, text, lang, None, len(text), *["mine"] * 5): 1
        for doc_id, (text, lang) in expected.items()
    }
    assert bag(stage_outputs["pii"]) == expected_rows
    tokenizer, ids = Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_VOCABULARY))
    ), get_token_ids_by_document(packed_df.collect())
    assert {token_ids[-1] for token_ids in ids.values()} == {SEQUENCE_END_ID}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1]) for doc_id, token_ids in ids.items()
    } == {doc_id: row[0] for doc_id, row in expected.items()}


@pytest.mark.parametrize(("at", "n_kept"), list(enumerate([2, 3, 5, 5, 5])))
def test_each_stage_handles_null_empty_and_duplicate_rows_in_isolation(
    spark, at, n_kept
):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(), (), (1, ""), (2, "unlabelled"), (2, "unlabelled")]
    )
    rows = corpus_pipeline.STAGES[at][1](spark, docs_df, "unused").collect()
    assert sum(len(row.doc_ids) if "doc_ids" in row else 1 for row in rows) == n_kept


def test_keeps_texts_with_letters_when_language_column_is_missing(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "123"), (3, None)])
    assert bag(corpus_pipeline.keep_known_languages(spark, docs_df, "unused")) == {
        (1, "some words"): 1
    }


def test_empty_input_produces_no_sequences(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
