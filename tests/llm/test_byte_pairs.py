"""Test tree-reduced byte-pair encoding against a reference implementation and tiktoken."""

import random
from itertools import pairwise, product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lotloom.llm.byte_pairs import RankedVocabulary, decode_bpe, encode_bpe, load_ranks
from lotloom.llm.merge_tree import MergeTree
from lotloom.llm.queries import RANKED_VOCABULARY
from lotloom.llm.tokenizing import resolve_tokenizer_path
from tests.building import bag, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
SHORT_TOKENS = [
    bytes(letters)
    for length in range(2, 6)
    for letters in product(b"ab", repeat=length)
]

strings = st.text("ab", max_size=40).map(str.encode)


@pytest.fixture(scope="module")
def vocabulary():
    return load_ranks(resolve_tokenizer_path(RANKED_VOCABULARY))


def build_token_ranks(tokens):
    return {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}


def reference_bpe_merge(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts)


def assert_matches_library_encoding(spark, texts, vocabulary):
    reference_encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    result = decode_bpe(
        encode_bpe(documents(spark, enumerate(texts)), vocabulary), vocabulary
    ).toArrow()
    assert sorted(result["doc_id"].to_pylist()) == list(range(len(texts)))
    for row in result.to_pylist():
        text = row["text"] or ""
        assert (row["ids"], row["decoded"]) == (
            reference_encoder.encode_ordinary(text),
            text.encode(),
        ), text[:200]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(SHORT_TOKENS), unique=True), strings, strings, strings)
def test_encodings_form_a_monoid_under_any_ranks(tokens, first, second, third):
    tree = MergeTree(build_token_ranks(tokens))
    a, b, c = map(tree.encode, (first, second, third))
    expected = reference_bpe_merge(first + second + third, build_token_ranks(tokens))
    assert (
        tree.join(tree.join(a, b), c)
        == tree.join(a, tree.join(b, c))
        == tree.merge(first + second + third)
        == expected
    )
    assert tree.join(a, ()) == tree.join((), a) == a


def test_merge_window_is_limited_to_affected_boundary_region(monkeypatch):
    tree = MergeTree(build_token_ranks([b"aa"]))
    window_sizes = []
    original_window = tree._window
    monkeypatch.setattr(
        tree,
        "_window",
        lambda data: window_sizes.append(len(data)) or original_window(data),
    )
    left = (b"b",) * 1_000 + (b"a",)
    right = (b"aa",) * 20 + (b"b",) * 1_000
    assert (
        tree.join(left, right)
        == (b"b",) * 1_000 + (b"aa",) * 20 + (b"a",) + (b"b",) * 1_000
    )
    assert 41 <= max(window_sizes) <= 82


@pytest.mark.parametrize("name", [RANKED_VOCABULARY, "byte_bpe_50k.tiktoken"])
def test_prose_and_edge_case_texts_match_tiktoken(spark, name):
    rng = random.Random(1)
    parts = [
        *"  \n\n\t\r.,'é7!aЖ\u0663",
        *"\x85\xa0\u1680\u2003\u2028\u205f\u3000\x1c\u0301",
    ]
    parts += ["'s", "'LL", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [generate_text(rng, 300, lang) for lang in SYLLABLES]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4_000)]
    assert_matches_library_encoding(
        spark, texts, load_ranks(resolve_tokenizer_path(name))
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    code_points = [
        code_point
        for code_point in range(0x80, 0x34000, 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    custom_vocabulary = RankedVocabulary(
        build_token_ranks(
            bytes([prefix, lead_byte])
            for prefix in b"a1"
            for lead_byte in range(0xC2, 0xF5)
        )
    )
    assert_matches_library_encoding(
        spark,
        [
            "".join(
                f" a{chr(code_point)} 1{chr(code_point)}" for code_point in code_points
            )
        ],
        custom_vocabulary,
    )


def test_handles_very_long_texts_and_regex_matches(spark, vocabulary):
    rng = random.Random(2)
    long_matches = [
        generate_text(rng, 8_000).replace(" ", ""),
        "a" * 30_001,
        " " * 9_999,
        "=-" * 7_001,
        "日本語" * 5_000,
    ]
    assert_matches_library_encoding(
        spark, [generate_text(rng, 300_000), *long_matches], vocabulary
    )


def test_handles_custom_pattern_and_token_unreachable_by_merges(spark):
    custom_vocabulary = RankedVocabulary(
        build_token_ranks([b"a b", b"b ", b"b a"]), pattern=r"[\p{L} ]+|[^\p{L} ]"
    )
    assert_matches_library_encoding(spark, ["a b", "a b a b,a b"], custom_vocabulary)


def test_invalid_utf8_round_trips_unchanged(spark, vocabulary):
    invalid_df = table(spark, "raw binary", [(b"ab\xff\xc3 cd\xe2\x82",)]).selectExpr(
        "raw", "string(raw) AS text"
    )
    row = (
        encode_bpe(invalid_df, vocabulary, round_trip=True)
        .select("raw", "decoded")
        .first()
    )
    assert row.decoded == row.raw


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[97, 256, 98], [], [0xC3], None, [97, None], [97, -1], [97, 98, 257]]
    df = table(spark, "at int, ids array<bigint>", enumerate(id_lists))
    decoded_df = decode_bpe(df, RankedVocabulary(build_token_ranks([b"xy"])))
    assert [row.decoded for row in decoded_df.orderBy("at").collect()] == [
        b"axyb",
        b"",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, vocabulary):
    def round_trip(rows):
        docs_df = with_conflicting_columns(
            documents(spark, rows), "ids", "decoded", "fields"
        )
        return bag(
            decode_bpe(encode_bpe(docs_df, vocabulary), vocabulary),
            "doc_id",
            "decoded",
            "fields",
        )

    assert round_trip([(None, "a b"), (None, "a b"), (1, None)]) == {
        (None, b"a b", "mine"): 2,
        (1, b"", "mine"): 1,
    }
    assert not round_trip([])


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (path := tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        load_ranks(path)
