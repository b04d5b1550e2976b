"""Tests for encoding and decoding parity with the SentencePiece library."""

import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lotloom.llm import sentence_pieces
from lotloom.llm.sentence_pieces import (
    PieceCodec,
    decode_ids,
    encode_texts,
    load_vocabulary,
    build_suffix_array,
)
from lotloom.llm.tokenizing import resolve_tokenizer_path
from tests.building import bag, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


def write_unigram_model(path, scores, keeps_spaces=True):
    """Write a unigram model with byte fallback and the given pieces in protobuf wire format, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", unknown_type),
        *(encode_piece(f"<0x{value:02X}>", byte_type) for value in range(256)),
    ]
    pieces += [encode_piece(text, normal_type, score) for text, score in scores.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    normalizer_spec = bytes([4 << 3, not keeps_spaces])
    path.write_bytes(
        b"".join(
            [
                *pieces,
                encode_field(2, unigram_with_byte_fallback),
                encode_field(3, normalizer_spec),
            ]
        )
    )
    return path


def test_suffixes_are_sorted_to_the_given_depth():
    symbols = np.random.default_rng(0).integers(1, 3, 500)
    prefixes = [symbols[i : i + 16].tolist() for i in build_suffix_array(symbols, 16)]
    assert prefixes == sorted(symbols[i : i + 16].tolist() for i in range(500))


@pytest.mark.parametrize("window", [1 << 19, 9_973])
def test_encoding_matches_sentencepiece(monkeypatch, vocabulary, library, window):
    monkeypatch.setattr(sentence_pieces, "_WINDOW", window)
    rng = random.Random(1)
    pieces = list(vocabulary.pieces)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(2_000)]
    texts += [
        "".join(rng.choices("   ▁\n\t\x00ae.-=é🜁<s>", k=rng.randrange(30)))
        for _ in range(2_000)
    ]
    texts += [symbol * count for symbol in " -=a" for count in range(70)]
    assert PieceCodec(vocabulary).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("window", [1 << 19, 997])
def test_unigram_segmentation_matches_sentencepiece(monkeypatch, tmp_path, window):
    monkeypatch.setattr(sentence_pieces, "_WINDOW", window)
    rng = random.Random(4)
    # Synthetic model: its scores sum without rounding error, and many segmentations tie.
    pieces = [
        *"▁abé",
        *("".join(rng.choices("▁abcé", k=rng.randint(2, 5))) for _ in range(150)),
    ]
    path = write_unigram_model(
        tmp_path / "unigram.model", {piece: -rng.randint(2, 24) / 2 for piece in pieces}
    )
    texts = [
        "".join(rng.choices("  aabbcéz🜁", k=length))
        for length in [*range(40)] * 50 + [20_000]
    ]
    codec = PieceCodec(load_vocabulary(path))
    ids = codec.encode(pa.array([*texts, None]))
    assert ids.to_pylist() == [
        *SentencePieceProcessor(model_file=str(path)).encode(texts),
        None,
    ]
    assert codec.decode(ids).to_pylist() == [*texts, None]


def test_rejects_model_with_text_normalisation(tmp_path):
    with pytest.raises(ValueError, match="without normalisation"):
        load_vocabulary(
            write_unigram_model(
                tmp_path / "trimming.model", {"▁": -1.0, "st": -2.0}, keeps_spaces=False
            )
        )


def test_decoding_matches_sentencepiece(vocabulary, library):
    rng = random.Random(2)
    space_id = vocabulary.pieces[" "]
    candidate_ids = [
        0,
        1,
        2,
        space_id,
        *vocabulary.byte_ids[30:34],
        *rng.sample(range(259, 32_000), 20),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(2_000)]
    assert PieceCodec(vocabulary).decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) or "" for ids in sequences
    ]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        generate_text(random.Random(3), 100_000, "fr"),
        "one",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "fields", "decoded"
    )
    rows = decode_ids(
        encode_texts(docs_df, vocabulary, verify=True), vocabulary
    ).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        ids = None if row.text is None else library.encode(row.text)
        decoded = row.text and row.text.replace("▁", " ")
        round_trip = None if row.text is None else decoded == row.text
        assert (row.ids, row.decoded, row.round_trip, row.fields) == (
            ids,
            decoded,
            round_trip,
            "mine",
        )


def test_decoding_handles_invalid_ids_and_empty_input(spark, vocabulary):
    ids_df = table(
        spark,
        "ids array<int>",
        [([None],), ([-1],), ([32_000],), ([vocabulary.byte_ids[0xC3]],)],
    )
    assert bag(decode_ids(ids_df, vocabulary), "decoded") == {(" ⁇ ",): 3, ("�",): 1}
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
