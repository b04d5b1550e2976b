"""Tests for tokenizer parity with the tokenizers library and for sequence packing invariants."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lotloom.llm import bin_search
from lotloom.llm.bin_search import best_fit_decreasing, fewest_bins, improve_by_swaps
from lotloom.llm.packing import tokenize_and_split, pack_pieces, pack_sequences
from lotloom.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.building import bag, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_token_ids_by_document,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    parts = [*"  \n\n\t\r.,'é7!a", *"\x85\xa0\u1680\u2003\u2028\u205f\u3000\x1c"]
    parts += ["'s", "the", "日本", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4_000)
    ]
    ids, offsets = TextEncoder(resolve_tokenizer_path(name).read_text("utf-8")).encode(
        pa.array(texts)
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert (
            token_ids.tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    greedy_bins = best_fit_decreasing(lengths, 10)
    assert len(greedy_bins) == 3
    assert sorted(map(sorted, improve_by_swaps(greedy_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=30))
def test_full_search_preserves_lengths_and_reaches_local_optimum(lengths):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bin_search, "fewest_bins", lambda *_: 0)
        bins = improve_by_swaps([[length] for length in lengths], 50)
    assert Counter(length for bin_lengths in bins for length in bin_lengths) == Counter(
        lengths
    )
    assert max(map(sum, bins)) <= 50 and len(bins) >= fewest_bins(lengths, 50)
    for target, source in permutations(bins, 2):
        for n_out, n_in in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            deltas = {
                sum(a) - sum(b)
                for a in combinations(source, n_in)
                for b in combinations(target, n_out)
            }
            assert not any(
                delta > 0 and sum(source) < sum(target) + delta <= 50
                for delta in deltas
            )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(60)) for _ in range(300)]
        + [generate_text(rng, 20_000), " a" * 63]
    )
    pieces_df = tokenize_and_split(
        documents(spark, enumerate(texts)),
        resolve_tokenizer_path(VOCABULARY_FILE),
        end_id=2,
        capacity=64,
    )
    sequences = pack_sequences(pieces_df, 64, pool_tokens=500 * 64).collect()
    ids_by_doc = get_token_ids_by_document(sequences)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(VOCABULARY_FILE)))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 2]
        for doc_id, text in enumerate(texts)
    }
    sizes = {row.sequence_id: len(row.ids) for row in sequences}.values()
    assert max(sizes) <= 64 and sum(sizes) == sum(
        map(len, ids_by_doc.values())
    ) > 0.99 * 64 * len(sizes)

    seq_lengths = Counter()
    for row in pack_pieces(pieces_df, 64, pool_pieces=500).orderBy("offset").collect():
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        assert (
            row.offset == seq_lengths[row.sequence_id]
            and (row.piece == 0 or row.length == 64)
            and row.length > 0
        )
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 64 and seq_lengths.total() == sum(
        sizes
    ) > 0.99 * 64 * len(seq_lengths)


def test_small_inputs_pack_within_one_bin_of_optimal():
    def compute_optimal_bin_count(lengths):
        best = [(1, 0)]
        for mask in range(1, 1 << len(lengths)):
            prev_states = (
                (*best[mask ^ 1 << i], length)
                for i, length in enumerate(lengths)
                if mask >> i & 1
            )
            best.append(
                min(
                    (n, load + size) if load + size <= 50 else (n + 1, size)
                    for n, load, size in prev_states
                )
            )
        return best[-1][0]

    rng = random.Random(3)
    swap_gaps = Counter()
    greedy_gaps = Counter()
    for _ in range(300):
        lengths = sorted((rng.randint(8, 30) for _ in range(10)), reverse=True)
        optimal_count = compute_optimal_bin_count(lengths)
        greedy_bins = best_fit_decreasing(lengths, 50)
        greedy_gaps[len(greedy_bins) - optimal_count] += 1
        swap_gaps[len(improve_by_swaps(greedy_bins, 50)) - optimal_count] += 1
    assert (
        set(swap_gaps) <= {0, 1}
        and swap_gaps[1] <= 6
        and swap_gaps[1] < greedy_gaps[1] / 2
    )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    def tokenize_and_pack(rows):
        docs_df = with_conflicting_columns(documents(spark, rows), "ids", "length")
        pieces_df = tokenize_and_split(
            docs_df, resolve_tokenizer_path(VOCABULARY_FILE), end_id=2
        )
        return pack_pieces(with_conflicting_columns(pieces_df, "pool", "offset"))

    packed_df = tokenize_and_pack([(None, "a"), (1, "b"), (1, "b")])
    assert bag(packed_df, "doc_id", "length", "pool") == {
        (None, 2, "mine"): 1,
        (1, 2, "mine"): 2,
    }
    assert bag(packed_df, "sequence_id", "offset") == Counter([(0, 0), (0, 2), (0, 4)])
    assert tokenize_and_pack([]).collect() == []


def test_duplicate_rows_are_distributed_across_pools(spark):
    pieces_df = table(
        spark, "doc_id bigint, piece int, length bigint", [(7, 0, 8)] * 400
    )
    pool_sizes = bag(
        pack_pieces(
            with_conflicting_columns(pieces_df, "_metadata"), 8, pool_pieces=100
        ).selectExpr("sequence_id % 4")
    )
    assert len(pool_sizes) == 4 and max(pool_sizes.values()) < 200


def test_null_length_counts_as_zero_and_oversized_length_raises(spark):
    pieces_df = table(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(1, 0, None), (2, 0, 8), (3, 0, 0)],
    )
    assert bag(pack_pieces(pieces_df, 8), "doc_id", "sequence_id", "offset") == Counter(
        [(2, 0, 0), (1, 0, 8), (3, 0, 8)]
    )
    with pytest.raises(PythonException, match="from 0 to 7"):
        pack_pieces(pieces_df, 7).collect()
