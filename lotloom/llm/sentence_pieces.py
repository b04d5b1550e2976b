"""SentencePiece encoding and decoding, using a suffix array to match pieces.

Each task concatenates its uncached words and builds a suffix array over the result. A binary search for each
vocabulary piece gives the range of its occurrences. These form the edges of a lattice, which are sorted by position
and relaxed from left to right. For a unigram model, this is a Viterbi search for the highest-scoring path.

A BPE model does not choose the highest-scoring path. Its result is the unique path on which every pair of adjacent
pieces is reproduced when its characters are merged from scratch. An edge therefore relaxes its end position when it is
a valid transition from the piece that ends at its start. The resulting ids match the SentencePiece library's.
"""

from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lotloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from lotloom.llm.frames import map_batches, map_texts, with_struct_fields
from lotloom.llm.tokenizing import ID_TYPE, WordCache

SPACE_MARKER = "▁"

# Two ranks and a position must fit in one 64-bit sort key.
_RANK_BITS = 21
_WINDOW = 1 << 19
# A unigram model scores an out-of-vocabulary character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Word separator: a lone surrogate, which never occurs in valid text.
_WORD_END = "\ud800"
_PROBE_TEXT = "  The ﬁrst Ｗords\tof 2024,\n unbelievably  straightforward 日本語 🜁 "


class Vocabulary(NamedTuple):
    """``pieces`` maps each text piece, with plain spaces, to its id. ``spellings`` holds each id's decoded bytes."""

    pieces: dict[str, int]
    scores: list[float]
    spellings: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_unigram: bool


def load_vocabulary(model_path: str | Path) -> Vocabulary:
    """Load a BPE or unigram model with byte fallback and no normalisation. Raise ``ValueError`` for other models."""
    model = SentencePieceProcessor(model_file=str(model_path))
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    pieces, token_bytes = {}, []
    for piece_id in range(len(model)):
        if model.is_byte(piece_id):
            token_bytes.append(bytes([byte_ids.index(piece_id)]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            token_bytes.append(model.decode([piece_id]).encode())
        else:
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            pieces[piece] = piece_id
            token_bytes.append(piece.encode())
    scores = model.get_score(list(range(len(model))))
    vocabulary = Vocabulary(
        pieces, scores, token_bytes, byte_ids, model.unk_id(), _is_unigram(model)
    )
    if PieceCodec(vocabulary).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        model.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{model_path} is not a BPE or unigram model with byte fallback and without normalisation"
        )
    return vocabulary


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    verify: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add each full text's token ``ids``. With ``verify``, also add ``round_trip``: whether they decode to that text.

    The round trip fails only for text containing ``SPACE_MARKER``, which decodes to a space. Null text gives nulls, and
    empty text gives no ids. The new columns overwrite any with the same names; other columns and duplicate rows are
    preserved. Empty input gives empty output.
    """

    def create_encoder() -> Callable[[pa.Array], pa.Array]:
        codec = PieceCodec(vocabulary)

        def encode(texts: pa.Array) -> pa.Array:
            fields = {"ids": codec.encode(texts)}
            if verify:
                fields["round_trip"] = pc.equal(codec.decode(fields["ids"]), texts)
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        return encode

    result_type = "ids array<int>" + ", round_trip boolean" * verify
    return with_struct_fields(
        docs, map_texts(text_column, result_type, create_encoder, chunk_bytes=4 << 20)
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of ids into a ``decoded`` text column, overwriting any column with that name.

    A null list gives null. Control ids decode to an empty string, null or out-of-range ids decode to the unknown
    piece, and invalid UTF-8 bytes become U+FFFD.
    """
    decoded = map_batches(ids_column, "string", lambda: PieceCodec(vocabulary).decode)
    return df.withColumn("decoded", decoded)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` symbols. All ``symbols`` must be positive."""
    positions = np.arange(len(symbols))
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-prefix_length] = ranks[prefix_length:]
        keys = np.sort((ranks << _RANK_BITS | next_ranks) << _RANK_BITS | positions)
        suffix_array = keys & (1 << _RANK_BITS) - 1
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys >> _RANK_BITS, prepend=0) > 0)


class _TransitionCache(dict):
    """Lazy cache of whether one piece can follow another, keyed by ``left id * stride + right id``."""

    def __init__(self, vocabulary: Vocabulary, stride: int) -> None:
        self._stride = stride
        self._texts = {piece_id: piece for piece, piece_id in vocabulary.pieces.items()}
        self._scores = {
            piece: vocabulary.scores[piece_id]
            for piece, piece_id in vocabulary.pieces.items()
        }

    def __missing__(self, pair_key: int) -> bool:
        if len(self) > 500_000:
            self.clear()
        pieces = [
            self._texts[piece_id]
            for piece_id in divmod(pair_key, self._stride)
            if piece_id in self._texts
        ]
        parts = list("".join(pieces))
        while scores := [
            self._scores.get(left + right, -np.inf)
            for left, right in zip(parts, parts[1:])
        ]:
            if (best_score := max(scores)) == -np.inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        self[pair_key] = parts == pieces
        return self[pair_key]


class PieceCodec:
    """Encodes and decodes Arrow columns within one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self._cache = vocabulary, WordCache(self._encode_words)
        self._spellings = pa.array(vocabulary.spellings, pa.large_binary())
        # Reserve a sentinel id for any single out-of-vocabulary (OOV) character.
        self._stray = len(vocabulary.spellings)
        self._may_follow = _TransitionCache(vocabulary, self._stray + 1)

        self._ids = np.array(list(vocabulary.pieces.values()))
        sizes = np.array(list(map(len, vocabulary.pieces)))
        self._lengths = np.ones(self._stray + 1, np.int64)
        self._depth = int(sizes.max())
        self._lengths[self._ids] = sizes
        # Suffixes that start with a piece sort between that piece padded with 0 bits and padded with 1 bits.
        bounds = np.zeros((2, len(sizes), self._depth), ">u4")
        bounds[1] = 0xFFFFFFFF
        bounds[
            :,
            offsets_to_row_indices(lengths_to_offsets(sizes)),
            concat_ranges(0, sizes),
        ] = _to_symbols("".join(vocabulary.pieces))
        self._lowest, self._highest = bounds.view(f"S{4 * self._depth}")[..., 0]

        # It is safe to split between two bytes that are never adjacent within a piece.
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, vocabulary.pieces)), np.uint8
        )
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[piece_bytes[:-1], piece_bytes[1:]] = self._is_cut[:, 0x80:0xC0] = (
            False
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_ragged_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = self._is_cut.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        ids, offsets = self._cache.encode(data, offsets, is_boundary)
        return to_list_array(ids.view(np.int32), offsets, is_null=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < self._stray), ids, self._vocabulary.unknown_id
        )
        data, token_offsets = to_ragged_bytes(self._spellings.take(ids))
        offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        # Encoding prepends a space. Strip it when the text starts with a regular piece.
        first_ids = np.append(ids, -1)[
            np.searchsorted(token_offsets, offsets[:-1], "right") - 1
        ]
        prefixes = np.where(np.isin(first_ids, self._ids), " ", "")
        raw_texts = to_binary_array(data, offsets).to_pylist()
        texts = pa.array(
            (
                raw.decode(errors="replace").removeprefix(prefix)
                for raw, prefix in zip(raw_texts, prefixes)
            ),
            "str",
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _edges(self, text: str) -> Iterator[tuple[list[int], list[int]]]:
        """Yield the end positions and ids of all piece matches, window by window, sorted by end, then longest first."""
        for window_start in range(0, len(text), _WINDOW):
            overlap_start = max(0, window_start - self._depth)
            symbols = _to_symbols(text[overlap_start : window_start + _WINDOW])
            suffix_array = build_suffix_array(symbols, self._depth)
            padded = np.append(symbols, np.zeros(self._depth, np.uint32)).astype(">u4")
            suffixes = np.ndarray(
                len(symbols), self._lowest.dtype, padded, strides=(4,)
            )[suffix_array]
            lower_bounds = np.searchsorted(suffixes, self._lowest)
            counts = np.searchsorted(suffixes, self._highest, "right") - lower_bounds

            starts = suffix_array[concat_ranges(lower_bounds, counts)]
            ids = np.repeat(self._ids, counts)
            oov_starts = np.delete(
                np.arange(len(symbols)), starts[self._lengths[ids] == 1]
            )
            starts = np.append(starts, oov_starts)
            ids = np.append(ids, np.full(len(oov_starts), self._stray))
            keys = np.sort(
                ((starts + self._lengths[ids]) << _RANK_BITS | starts) << _RANK_BITS
                | ids
            )
            keys = keys[keys >> 2 * _RANK_BITS > window_start - overlap_start]
            for batch in np.array_split(keys, len(keys) // 65_536 + 1):
                yield (overlap_start + (batch >> 2 * _RANK_BITS)).tolist(), (
                    batch & (1 << _RANK_BITS) - 1
                ).tolist()

    def _relax_by_score(self, text: str) -> list[int]:
        """Return the last piece id on the Viterbi path to each position, breaking ties by longest piece.

        Scores reset at each word boundary. The SentencePiece library accumulates them over the whole text in single
        precision, so it may choose a different path when scores differ by less than its rounding error.
        """
        lengths = self._lengths.tolist()
        scores = self._vocabulary.scores
        scores = [*scores, float(np.take(scores, self._ids).min()) - _UNKNOWN_PENALTY]
        backpointers, best_scores = [self._stray], [0.0]
        for ends, piece_ids in self._edges(text):
            for end, piece_id in zip(ends, piece_ids):
                score = best_scores[end - lengths[piece_id]] + scores[piece_id]
                if end == len(best_scores):
                    backpointers.append(piece_id)
                    best_scores.append(0.0 if text[end - 1] == _WORD_END else score)
                elif score > best_scores[end]:
                    backpointers[end], best_scores[end] = piece_id, score
        return backpointers

    def _relax_by_succession(self, text: str) -> list[int]:
        """Return the last piece id in the BPE encoding of each prefix of ``text``."""
        lengths = self._lengths.tolist()
        transitions = self._may_follow
        oov_id = self._stray
        backpointers = [oov_id]
        position = 0
        stride = oov_id + 1
        for ends, piece_ids in self._edges(text):
            for end, piece_id in zip(ends, piece_ids):
                if (
                    end > position
                    and transitions[
                        backpointers[end - lengths[piece_id]] * stride + piece_id
                    ]
                ):
                    backpointers.append(piece_id)
                    position = end
        return backpointers

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        text = _WORD_END.join(map(bytes.decode, words))
        lengths = self._lengths.tolist()
        oov_id = self._stray
        backpointers = (
            self._relax_by_score(text)
            if self._vocabulary.is_unigram
            else self._relax_by_succession(text)
        )
        reversed_ids, word_ends, position = [], [0], len(text)
        while position:
            piece_id = backpointers[position]
            position -= lengths[piece_id]
            if piece_id != oov_id:
                reversed_ids.append(piece_id)
            elif text[position] == _WORD_END:
                word_ends.append(len(reversed_ids))
            else:
                reversed_ids += [
                    self._vocabulary.byte_ids[byte]
                    for byte in reversed(text[position].encode())
                ]
        offsets = len(reversed_ids) - np.array([*word_ends, len(reversed_ids)])[::-1]
        return (
            to_binary_array(np.array(reversed_ids, ID_TYPE)[::-1], offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids(_PROBE_TEXT, 2))
    except RuntimeError:
        return False


def _to_symbols(text: str) -> np.ndarray:
    """Return each code point plus one, reserving zero as the end-of-text sentinel."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") + 1
