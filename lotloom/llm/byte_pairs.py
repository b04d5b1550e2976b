"""Byte-level BPE encoding and decoding by tree reduction, for vocabularies in the ``.tiktoken`` rank format.

Tokens never span matches of the split pattern, so the encodings of adjacent matches are simply concatenated. Within a
match, ``merge_tree`` merges the encodings of progressively larger halves. Texts are processed independently, so there
is no shuffle, and each task encodes a distinct word only once. Only the vocabulary is broadcast.
"""

import base64
import sys
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from lotloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_row_slices,
)
from lotloom.llm.frames import map_batches, map_texts, with_struct_fields
from lotloom.llm.merge_tree import MergeTree, tree_concat
from lotloom.llm.tokenizing import (
    ID_TYPE,
    SPLIT_PATTERN,
    WordCache,
    find_word_boundaries,
)

_IDS_PER_BATCH = 1 << 18
_SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


class RankedVocabulary(NamedTuple):
    """Token ranks, which also serve as ids, and the pre-tokenization pattern whose matches are encoded separately."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_ranks(path: str | Path, pattern: str = SPLIT_PATTERN) -> RankedVocabulary:
    """Read a file with one base64-encoded token and its rank per line. Every byte value must have a token."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not ranks.keys() >= _SINGLE_BYTE_RANKS.keys():
        raise ValueError(
            f"{path} lacks a token for some bytes, so it cannot encode every text"
        )
    return RankedVocabulary(ranks, pattern)


def encode_bpe(
    docs: DataFrame,
    vocabulary: RankedVocabulary,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's token ``ids``, without truncation. With ``round_trip``, also add the ``decoded`` bytes.

    Special tokens are encoded as ordinary text, and merges of equal rank are applied left to right. Null or empty text
    yields no ids, and invalid UTF-8 bytes are encoded like punctuation. Output columns overwrite existing columns of
    the same name; other columns and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, _pin_unicode_classes(vocabulary.pattern))
    )
    is_default_pattern = vocabulary.pattern == SPLIT_PATTERN

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        ranks, pattern = broadcast_vocab.value
        word_cache = WordCache(_make_word_encoder(ranks, pattern))
        decode = _make_decoder(ranks)

        def encode(texts: pa.Array) -> pa.Array:
            data, offsets = to_ragged_bytes(texts)
            ids, id_offsets = word_cache.encode(
                data, offsets, find_word_boundaries(data) & is_default_pattern
            )
            fields = {"ids": to_list_array(ids.view(np.int32), id_offsets)}
            if round_trip:
                fields["decoded"] = decode(fields["ids"])
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        return encode

    result_type = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_struct_fields(docs, map_texts(text_column, result_type, make_encoder))


def decode_bpe(
    df: DataFrame, vocabulary: RankedVocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a binary ``decoded`` column. A partial text may not be valid UTF-8.

    An empty list decodes to empty bytes. A null list, or one containing a null or unknown id, decodes to null. Any
    existing ``decoded`` column is overwritten; other columns and duplicate rows are preserved. Empty input returns an
    empty DataFrame.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    return df.withColumn(
        "decoded",
        map_batches(ids_column, "binary", lambda: _make_decoder(broadcast_ranks.value)),
    )


def _make_word_encoder(
    ranks: dict[bytes, int], pattern: str
) -> Callable[[list[bytes]], list[bytes]]:
    tree = MergeTree(ranks)
    find_matches = regex.compile(pattern, regex.VERSION1).finditer

    def encode_words(words: list[bytes]) -> list[bytes]:
        ids, offsets = [], [0]
        for word in words:
            for match in find_matches(word.decode(errors="surrogateescape")):
                data = match[0].encode(errors="surrogateescape")
                # A match already in the vocabulary is emitted as one token, even if no merge sequence produces it.
                ids += map(ranks.get, [data] if data in ranks else tree.encode(data))
            offsets.append(len(ids))
        return (
            to_binary_array(np.array(ids, ID_TYPE), np.array(offsets))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    return encode_words


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        return pc.if_else(
            id_lists.is_valid(), tree_concat(token_bytes, _list_offsets(id_lists)), None
        )

    def decode_in_chunks(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode(id_lists[row_slice])
                for row_slice in iter_row_slices(
                    _list_offsets(id_lists), _IDS_PER_BATCH
                )
            ]
        )

    return decode_in_chunks


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _pin_unicode_classes(pattern: str) -> str:
    """Expand the Unicode classes in ``pattern`` to tiktoken's ranges, since newer Unicode versions add letters."""
    return regex.sub(
        r"\\p\{\w+\}", lambda match: _expand_unicode_class(match[0]), pattern
    )


@cache
def _expand_unicode_class(unicode_class: str) -> str:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    class_filter = tiktoken.Encoding(
        "sieve",
        pat_str=unicode_class,
        mergeable_ranks=_SINGLE_BYTE_RANKS,
        special_tokens={},
    )
    code_points = np.frombuffer(
        bytes(class_filter.encode_ordinary(characters)).decode().encode("utf-32-le"),
        "<u4",
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"
