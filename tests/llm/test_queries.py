"""Tests comparing each corpus query's columns with Python references on a small synthetic dataset with edge cases."""

import math
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from lotloom.llm import queries
from lotloom.llm.byte_pairs import load_ranks
from lotloom.llm.pii_spans import RULE_KINDS
from lotloom.llm.tokenizing import resolve_tokenizer_path
from lotloom.sources.tables import table_path
from tests.building import bag, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    replace_random_words,
    embeddings,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_clustering import reference_kmeans
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.llm.test_multi_index import reference_top_k
from tests.llm.test_pii import reference_redact_pii

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def _make_documents():
    rng = random.Random(1)
    labeled = [
        (generate_text(rng, rng.randint(40, 120), lang), lang)
        for lang in list(SYLLABLES) * 12
    ]
    passage = generate_text(rng, 90, "fr")
    long_text = generate_text(rng, 1_500)
    # The addresses and numbers are synthetic test data.
    pii_text = "é jo@example.com 192.0.2.1 300.1.1.1, 4242 4242 4242 4242 +1 (202) 555-0143 or (202) 555-0144"
    unlabeled = [
        long_text,
        replace_random_words(rng, long_text, 3),
        f"{passage}à one",
        f"two {passage}â",
        passage[:280],
        pii_text,
    ]
    unlabeled += EDGE_CASE_TEXTS
    return [
        (doc_id, *row)
        for doc_id, row in enumerate([*labeled, *((text, None) for text in unlabeled)])
    ]


DOCS = _make_documents()
TEXTS = {doc_id: text or "" for doc_id, text, _ in DOCS}
VECTORS = np.random.default_rng(1).normal(0, 0.125, (120, 64)).astype(np.float32)
EDGE_CASE_VECTORS = [None, [None] * 64, [math.nan] * 64, [0.5] * 63 + [math.inf]]


def write_input_tables(spark, data_dir, docs, vectors):
    conflicting_cols = [
        "ids",
        "kept",
        "spans",
        "score",
        "whitened",
        "deviation",
        "cluster",
        "pos",
    ]
    labels = [(doc_id, int(lang is not None), 0) for doc_id, _, lang in docs]
    with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, docs), *conflicting_cols
    ).write.parquet(table_path(data_dir, "documents"))
    with_conflicting_columns(
        embeddings(spark, enumerate(vectors)), *conflicting_cols
    ).write.parquet(table_path(data_dir, "embeddings"))
    table(spark, LABEL_SCHEMA, labels).write.parquet(table_path(data_dir, "labels"))
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        DOCS,
        [*VECTORS.tolist(), *EDGE_CASE_VECTORS],
    )


def digest(value):
    return sha256(
        value if isinstance(value, bytes) else ",".join(map(str, value)).encode()
    ).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_suffix_array_dedup(spark, folder):
    encoded = [text.encode() for text in TEXTS.values()]
    expected = Counter()

    def iter_duplicate_masks(width):
        window_counts = Counter(
            data[i : i + width]
            for data in encoded
            for i in range(len(data) - width + 1)
        )
        for data in encoded:
            is_duplicate = np.zeros(len(data), bool)
            for i in range(len(data) - width + 1):
                is_duplicate[i : i + width] |= window_counts[data[i : i + width]] > 1
            yield is_duplicate

    for doc_id, data, is_removed, in_passage in zip(
        TEXTS, encoded, iter_duplicate_masks(400), iter_duplicate_masks(250)
    ):
        deduped = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        n_spans = (np.diff(is_removed, prepend=0) == 1).sum()
        extra_fields = (
            in_passage.sum(),
            in_passage.any(),
            is_removed.sum() / max(len(data), 1),
            deduped.decode(errors="replace"),
        )
        expected[
            doc_id, len(data), is_removed.sum(), n_spans, digest(deduped), *extra_fields
        ] += 1
    rows = queries.suffix_array_dedup(spark, folder).collect()
    assert Counter(map(tuple, rows)) == expected
    assert any("\ufffd" in row.text for row in rows) and any(
        row.n_passage_bytes > row.n_removed == 0 for row in rows
    )


def test_multi_index_neighbours(spark, folder):
    rows = (
        queries.multi_index_neighbours(spark, folder)
        .orderBy("query_id", "rank")
        .collect()
    )
    scores = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in reference_top_k(VECTORS, range(120), 120)
    }
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 120, 20) for rank in range(1, 21)
    ]
    assert all(row.score == scores[row.query_id, row.vec_id][1] for row in rows)
    assert np.mean([scores[row.query_id, row.vec_id][0] <= 20 for row in rows]) >= 0.9


def test_detect_pii_spans(spark, folder):
    rows = queries.detect_pii_spans(spark, folder).collect()
    assert (
        sorted(row.doc_id for row in rows) == list(TEXTS)
        and max(row.n_spans for row in rows) == 5
    )
    for row in rows:
        spans = sorted(
            reference_redact_pii(TEXTS[row.doc_id]),
            key=lambda span: (span[1], RULE_KINDS.index(span[0])),
        )
        span_strings, counts = [":".join(map(str, span)) for span in spans], Counter(
            span[0] for span in spans
        )
        assert row[1:6] == (
            *(counts[kind] for kind in RULE_KINDS),
            digest(span_strings),
        )
        assert set(span_strings) <= set(row.spans.split(",")) and (
            (row.text or "") == TEXTS[row.doc_id]
        ) == (not row.n_spans)


def test_ngram_jaccard_join(spark, folder):
    assert bag(queries.ngram_jaccard_join(spark, folder)) == reference_jaccard_join(
        list(TEXTS.items())
    )


def test_language_id(spark, folder):
    for row, (doc_id, text, lang) in zip(
        sorted(queries.language_id(spark, folder).collect()), DOCS, strict=True
    ):
        allowed_langs = (
            {lang}
            if lang
            else set(SYLLABLES) if any(map(str.isalpha, text or "")) else {"und"}
        )
        assert (row.doc_id, row.held_out) == (doc_id, is_held_out(doc_id))
        assert row.lang_pred in allowed_langs and 0 <= row.score <= 1


def test_best_fit_packing(spark, folder):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    )
    expected = Counter()
    for doc_id, text in TEXTS.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    rows = queries.best_fit_packing(spark, folder).orderBy("offset").collect()
    seq_lengths = defaultdict(int)
    assert Counter(row[:5] for row in rows) == expected
    for row in rows:
        assert row.offset == seq_lengths[row.sequence_id] <= 1024 - row.length
        seq_lengths[row.sequence_id] += row.length


def test_ordinal_quality(spark, folder):
    rows = sorted(queries.ordinal_quality(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in TEXTS
    ]
    assert all(
        row.expected_grade == pytest.approx(queries.JUNK + row.tail_probability)
        for row in rows
    )
    assert all(row.keep for row, (_, _, lang) in zip(rows, DOCS) if lang) and not all(
        row.keep for row in rows
    )


def test_sentence_piece_ids(spark, folder):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_VOCABULARY))
    )
    for row, (_, text, _) in zip(
        sorted(queries.sentence_piece_ids(spark, folder).collect()), DOCS, strict=True
    ):
        assert row[1:] == (
            (None, None, None)
            if text is None
            else (len(ids := processor.encode(text)), ids, True)
        )


def test_byte_pair_ids(spark, folder):
    ranks, pattern = load_ranks(resolve_tokenizer_path(queries.RANKED_VOCABULARY))
    encode = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    expected = [
        (doc_id, len(encode(text)), digest(encode(text)), digest(text.encode()))
        for doc_id, text in TEXTS.items()
    ]
    assert bag(queries.byte_pair_ids(spark, folder)) == Counter(expected)


def test_centroid_clusters(spark, folder):
    (members, centroids), inertias = (
        reference_kmeans(list(enumerate(VECTORS)), k=8, rounds=10, seed=3),
        Counter(),
    )
    for _, cluster, distance in members:
        inertias[cluster] += distance
    expected = [
        (*member, inertias[member[1]], inertias.total(), digest(centroids[member[1]]))
        for member in members
    ]
    assert bag(queries.centroid_clusters(spark, folder)) == Counter(expected)


def test_whitened_embeddings(spark, folder):
    points = np.floor(1024 * VECTORS.astype(float)).astype(np.int64) + 100_000
    eigenvalues, eigenvectors = (
        part[..., :-9:-1] for part in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    deviations = np.square(120 * points - points.sum(axis=0)).sum(axis=1)
    rows = sorted(queries.whitened_embeddings(spark, folder).collect())
    assert [row[:4] for row in rows] == [
        (i, n, 120, deviations[i]) for i in range(120) for n in range(1, 9)
    ]
    assert all(row.exact_deviation == row.deviation for row in rows)

    whitened, explained, errors = np.array([row[4:7] for row in rows]).T.reshape(
        3, 120, 8
    )
    expected = (points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    assert whitened == pytest.approx(
        expected * np.sign((expected * whitened).sum(axis=0)), abs=1e-9
    )
    assert explained == pytest.approx(
        np.tile(eigenvalues / points.var(axis=0).sum(), (120, 1)), rel=1e-12
    )
    assert errors.min() == errors.max() < 1e-12


def test_exact_deviation_handles_int64_overflow(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, [], [[0.0], [2.0**30]])
    assert bag(
        queries.whitened_embeddings(spark, data_dir), "deviation", "exact_deviation"
    ) == {(None, 2**80): 2}


def test_embeddings_of_different_dimensions_are_whitened_separately(spark, tmp_path):
    data_dir = write_input_tables(
        spark, tmp_path, [], [[0.0], [1.0], [], [0.0, 1.0], [0.0, 1.0], [0.0, 2.0]]
    )
    rows = bag(queries.whitened_embeddings(spark, data_dir), "vec_id", "component", "n")
    assert rows == Counter([(0, 1, 2), (1, 1, 2), (3, 1, 3), (4, 1, 3), (5, 1, 3)])


@pytest.mark.parametrize(
    ("query", "schema"),
    [
        (
            queries.byte_pair_ids,
            "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
        ),
        (
            queries.centroid_clusters,
            "vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,centroid_sha256:string",
        ),
        (
            queries.whitened_embeddings,
            "vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,"
            "identity_error:double,exact_deviation:decimal(38,0)",
        ),
    ],
)
def test_empty_and_populated_inputs_produce_same_schema(
    spark, folder, tmp_path, query, schema
):
    empty_df = query(spark, write_input_tables(spark, tmp_path, [], []))
    assert (
        empty_df.schema.simpleString()
        == query(spark, folder).schema.simpleString()
        == f"struct<{schema}>"
    )
    assert empty_df.collect() == []
