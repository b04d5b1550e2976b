"""Tests comparing suffix-array deduplication with a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotloom.llm.arrays import lengths_to_offsets
from lotloom.llm.suffix_dedup import remove_duplicate_substrings
from lotloom.llm.suffix_sort import compute_lcp_array, multikey_quicksort
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def reference_suffix_dedup(texts, min_length):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_reference_dedup(spark, rows, min_length, **options):
    result = remove_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    expected = reference_suffix_dedup([text for _, text in rows], min_length)
    assert Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.removed)), row.kept)
        for row in result
    ) == Counter((*row, *output) for row, output in zip(rows, expected))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes), max_size=40
    )
)
def test_sorts_strings_bytewise_and_computes_lcp_array(strings):
    strings = [b"\x01" * 12 * (len(string) % 2) + string for string in strings]
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets(list(map(len, strings)))
    order = multikey_quicksort(data, offsets[:-1], np.diff(offsets))
    sorted_strings = [strings[index] for index in order]
    assert sorted_strings == sorted(strings)
    lcp_array = compute_lcp_array(data, offsets[order], np.diff(offsets)[order])
    for left, right, lcp in zip(sorted_strings, sorted_strings[1:], lcp_array[1:]):
        assert left[:lcp] == right[:lcp] and (
            lcp == len(left) or left[lcp] != right[lcp]
        )


def test_removes_duplicates_at_min_length_and_keeps_shorter_ones(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 200)[:400]
    short_text = generate_text(rng, 200)[:399]
    docs_df = documents(
        spark,
        [
            (1, f"<{long_text}>"),
            (2, f"({long_text})"),
            (3, f"<{short_text}>"),
            (4, f"({short_text})"),
        ],
    )
    deduped = dict(
        remove_duplicate_substrings(docs_df).select("doc_id", "kept").collect()
    )
    assert deduped == {
        1: b"<>",
        2: b"()",
        3: f"<{short_text}>".encode(),
        4: f"({short_text})".encode(),
    }


@pytest.mark.parametrize("bucket_bytes", [16 << 20, 8_000])
def test_handles_duplicates_shared_passages_and_edge_cases(spark, bucket_bytes):
    rng = random.Random(2)
    passage = generate_text(rng, 90, "fr")
    original = generate_text(rng, 260)
    line = generate_text(rng, 9)
    texts = [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 40 - n)}"
        for n in range(40)
    ]
    texts += [replace_random_words(rng, original, n % 5) for n in range(60)] + [
        generate_text(rng, 150) for _ in range(10)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{line}\n" * 20,
        "b" * 400,
        "c" * 401,
        passage[:300],
        passage[300:],
    ]
    duplicate_text = generate_text(rng, 100)
    rows = [
        *enumerate(texts),
        (None, generate_text(rng, 100)),
        (None, passage),
        (0, generate_text(rng, 100)),
        *[(7, duplicate_text)] * 2,
    ]
    assert_matches_reference_dedup(spark, rows, 400, bucket_bytes=bucket_bytes)


@pytest.mark.parametrize("length", [1, 14])
def test_handles_binary_alphabet_duplicates_across_bucket_boundaries(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("a\x00", k=rng.randrange(150))))
        for doc_id in range(60)
    ]
    assert_matches_reference_dedup(spark, rows, length, bucket_bytes=300)


def test_finds_duplicates_throughout_long_text(spark):
    text = generate_text(random.Random(3), 40_000)
    assert_matches_reference_dedup(
        spark,
        [(1, text), (2, text[65_300:65_800]), (3, text[-400:]), (4, "ab" * 100_000)],
        400,
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs_df = documents(spark, [(1, "xé shared words è!"), (2, "yĩ shared words é?")])
    rows = (
        remove_duplicate_substrings(docs_df, 10, whole_characters=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in rows] == ["x!", "y?"]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "abcabc")]),
        "repeats",
        "fields",
        "bytes",
        "start",
        "key",
        "kept",
    )
    (row,) = remove_duplicate_substrings(docs_df, 3).collect()
    assert (row.repeats, row.fields, row.bytes, row.start, row.key, row.kept) == (
        *["mine"] * 5,
        b"",
    )
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
