"""Queries that run the corpus operators with production settings, each on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from lotloom.llm.byte_pairs import encode_bpe, load_ranks
from lotloom.llm.clustering import cluster_embeddings
from lotloom.llm.frames import materialize_result
from lotloom.llm.jaccard_join import jaccard_components
from lotloom.llm.language import fit_language_model, identify_languages
from lotloom.llm.multi_index import nearest_neighbours
from lotloom.llm.packing import tokenize_and_split, pack_pieces
from lotloom.llm.pii import fit_span_model, redact_pii
from lotloom.llm.pii_examples import generate_synthetic_examples
from lotloom.llm.pii_spans import RULE_KINDS
from lotloom.llm.quality import fit_quality_model, score_quality
from lotloom.llm.sentence_pieces import encode_texts, load_vocabulary
from lotloom.llm.suffix_dedup import remove_duplicate_substrings
from lotloom.llm.tokenizing import resolve_tokenizer_path
from lotloom.llm.vectors import (
    quantize_vector,
    is_valid_vector,
    get_distinct_dimensions,
)
from lotloom.llm.whitening import exact_deviation, fit_whitening, identity_error, whiten
from lotloom.operators.bags import union_by_name, union_all
from lotloom.session import SMALL_ARROW_BATCH_CONF
from lotloom.sources.tables import create_empty_df, table_path
from lotloom.storage import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
RANKED_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MIN_REPEAT_BYTES = 400
# 50 words at 5 bytes each, so a duplicate passage of more than 50 words is counted even if its words are short.
MIN_PASSAGE_BYTES = 250
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2

TOXIC, JUNK, CLEAN = range(3)

_WHITENED_SCHEMA = """
    vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double,
    identity_error double, exact_deviation decimal(38,0)"""


def prepare_session(spark: SparkSession) -> None:
    """Configure small Arrow batches on a session not created by ``build_session``, unless a size is already set."""
    for name, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least ``MIN_REPEAT_BYTES``; return each document's text and removal stats.

    The digest covers the remaining bytes. In ``text``, a character split by a removal becomes U+FFFD. A passage of over
    50 words can be too short to remove, so ``n_passage_bytes`` counts duplicates of at least ``MIN_PASSAGE_BYTES``.
    Every long duplicate consists of these shorter ones, so the second pass only searches documents that have them.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    n_removed = n_bytes - length("kept")

    def count_passage_bytes() -> DataFrame:
        return remove_duplicate_substrings(docs, MIN_PASSAGE_BYTES).select(
            *docs.columns, n_removed.alias("n_passage_bytes")
        )

    docs_with_counts = materialize_result(spark, count_passage_bytes)
    is_candidate = col("n_passage_bytes") >= MIN_REPEAT_BYTES
    unchanged_docs = docs_with_counts.filter(~is_candidate).withColumn(
        "kept", coalesce("text", lit("")).cast("binary")
    )
    return union_by_name(
        remove_duplicate_substrings(
            docs_with_counts.filter(is_candidate), MIN_REPEAT_BYTES
        ),
        unchanged_docs,
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        zeroifnull(array_size("removed")).cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_passage_bytes",
        (col("n_passage_bytes") > 0).alias("has_repeated_passage"),
        (n_removed / greatest(n_bytes, lit(1))).alias("removed_share"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and the number of documents directly similar to it."""
    components = jaccard_components(
        read_corpus_table(spark, data_dir), percent=80, width=5
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split the token ids into pieces that fit the training sequence length."""
    return tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_VOCABULARY), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum in place of its ids."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def multi_index_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and redacted text, plus counts and a digest of its rule-based spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    redacted_docs = redact_pii(
        read_corpus_table(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return redacted_docs.select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
        col("redacted").alias("text"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging held-out documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def label_grade() -> Column:
    """Map a row of ``labels`` to an ordinal grade (toxic < junk < clean), or null if the grade is unknown."""
    is_toxic = col("toxic") == 1
    is_good = col("quality") == 1
    return when(is_toxic, TOXIC).when(~is_good, JUNK).when(is_good & ~is_toxic, CLEAN)


def ordinal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected ``label_grade`` and probability of being clean; set ``keep`` at 0.5 or above."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_quality_model(
        docs, labels.filter(~is_held_out()).withColumn("grade", label_grade())
    )
    return score_quality(docs.select("doc_id", "text"), model, min_grade=CLEAN).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        (col("tail_probability") >= 0.5).alias("keep"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(PIECE_VOCABULARY))
    encoded = encode_texts(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        vocabulary,
        verify=True,
    )
    return encoded.select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "round_trip",
    )


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    vocabulary = load_ranks(resolve_tokenizer_path(RANKED_VOCABULARY))
    return encode_bpe(
        read_corpus_table(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _hash_int_array("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of eight clusters, and report per-cluster and total inertia."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    assignments, clusters = cluster_embeddings(
        embeddings, k=8, dimension=64, rounds=10, seed=3, scale=1024
    )
    inertia = (
        lit(clusters.agg(F.sum("cluster_inertia")).first()[0])
        .cast("bigint")
        .alias("inertia")
    )
    digest = _hash_int_array("centroid").alias("centroid_sha256")
    cluster_stats = clusters.select("cluster", "cluster_inertia", inertia, digest)
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened values on the top eight principal components, with whitening quality metrics.

    Embeddings are quantized to fixed point with a large offset. ``deviation`` is a vector's exact squared distance from
    the mean, times ``n`` squared. It is null on 64-bit overflow, in which case only ``exact_deviation`` holds the
    value. A separate model is fitted for each embedding dimension.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    vectors = embeddings.select(
        "vec_id",
        quantize_vector("embedding", scale=1024, offset=100_000).alias("embedding"),
    )
    vectors_by_dim = (
        vectors.filter(size("embedding") == dim)
        for dim in get_distinct_dimensions(embeddings, "embedding")
    )
    return union_all(
        create_empty_df(spark, _WHITENED_SCHEMA),
        *map(_whitening_report, vectors_by_dim),
    )


def _whitening_report(vectors: DataFrame) -> DataFrame:
    model = fit_whitening(vectors, n_components=8)
    if not len(model.components):
        return create_empty_df(vectors.sparkSession, _WHITENED_SCHEMA)
    n = lit(model.moments.count).cast("bigint")
    deviation = exact_deviation("embedding", model.moments).alias("exact_deviation")
    whitened = materialize(
        whiten(vectors, model).select("vec_id", deviation, "whitened")
    )
    return whitened.select("vec_id", "exact_deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        col("exact_deviation").try_cast("bigint").alias("deviation"),
        col("col").alias("whitened"),
        lit(model.explained)[col("pos")].alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
        "exact_deviation",
    )


def _hash_int_array(column: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), ","), 256)
