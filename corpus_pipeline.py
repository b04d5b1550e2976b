"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and empty input produces empty output. Null and duplicate ids are
allowed, and no stage truncates long texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from lotloom.llm.frames import materialize_result
from lotloom.llm.jaccard_join import drop_near_duplicates
from lotloom.llm.language import fit_language_model, identify_languages
from lotloom.llm.packing import pack_sequences
from lotloom.llm.pii import fit_span_model, redact_pii
from lotloom.llm.pii_examples import generate_synthetic_examples
from lotloom.llm.queries import (
    MIN_PASSAGE_BYTES,
    SEQUENCE_TOKENS,
    prepare_session,
    read_corpus_table,
    build_training_pieces,
)
from lotloom.llm.suffix_dedup import remove_duplicate_substrings
from lotloom.storage import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match one of the corpus's labelled languages.

    A missing ``lang`` is filled with the predicted language. If no document is labelled or the column is absent, no
    model can be trained, so every document that contains a letter is kept.
    """
    prepare_session(spark)
    if "lang" not in docs.columns or not (model := fit_language_model(docs)).languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_wrap_documents(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unwrap_documents(identified_df, lang=coalesce("document.lang", "lang_pred"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact or near duplicates."""
    return drop_near_duplicates(docs, percent=80, width=5)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages. Documents that become empty are dropped; already empty ones are kept."""
    prepare_session(spark)
    deduped_df = remove_duplicate_substrings(
        _wrap_documents(docs), MIN_PASSAGE_BYTES, whole_characters=True
    )
    remaining_df = deduped_df.filter((length("kept") > 0) | (size("removed") == 0))
    return _unwrap_with_text(
        remaining_df, when(col("text").isNotNull(), col("kept").cast("string"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. No documents are dropped."""
    prepare_session(spark)
    redacted_df = redact_pii(
        _wrap_documents(docs), fit_span_model(generate_synthetic_examples(spark))
    )
    return _unwrap_with_text(redacted_df, col("redacted"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and documents. Null text yields only the end token."""
    prepare_session(spark)
    return pack_sequences(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing the output of each stage."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs

    return materialize_result(spark, run_stages)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select an operator's input columns and nest the original row in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit(None)).alias("document")
    )


def _unwrap_documents(wrapped_df: DataFrame, **overrides: Column) -> DataFrame:
    original_columns = {
        name: col("document")[name]
        for name in wrapped_df.schema["document"].dataType.names
    }
    updated_columns = original_columns | {"text": col("text")} | overrides
    return wrapped_df.select(
        *(updated_columns[name].alias(name) for name in original_columns)
    )


def _unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    return _unwrap_documents(
        wrapped_df,
        text=text,
        n_chars=coalesce(length(text).cast("bigint"), "document.n_chars"),
    )
