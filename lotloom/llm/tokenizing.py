"""Text tokenization with a per-task cache that avoids re-encoding repeated words."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from lotloom.llm.arrays import to_binary_array, to_ragged_bytes

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_BYTES = 16 << 20

# Pre-tokenization regex for byte-level BPE.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_BREAK = 2**32 - 2
# Above the Cyrillic block, libraries built on different Unicode versions may disagree on which code points are letters.
_UNUSUAL_BYTES = rb"[\x00\xd4-\xff]"
_LONG_WORD_BYTES = 200

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Operators read the file on the driver and broadcast it, so executors do not need a local copy.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Per-word token id cache for pre-split text, cleared when full. Tokens must not span word boundaries."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._known = {}
        self._size = 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ragged bytes as ragged token ids. ``is_boundary`` marks the word starts in ``data[1:]``."""
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = is_boundary
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        dict_array = to_binary_array(data, starts).dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()

        if len(self._known) > _MAX_CACHED_WORDS or self._size > _MAX_CACHED_BYTES:
            self._known, self._size = {}, 0
        if cache_misses := [word for word in words if word not in self._known]:
            self._known.update(
                zip(cache_misses, self._encode_words(cache_misses), strict=True)
            )
            self._size += sum(map(len, cache_misses))
        ids, id_offsets = to_ragged_bytes(
            pa.array(list(map(self._known.get, words)), pa.large_binary()).take(
                dict_array.indices
            )
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(starts, offsets)] // ID_TYPE.itemsize,
        )


class TextEncoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens, truncating or padding.

    With ``plain_specials``, special-token strings are encoded as plain text. Byte-level BPE with the standard split
    pattern is encoded word by word. Other tokenizers fall back to encoding whole texts, which is several times slower.
    """

    def __init__(self, definition: str, plain_specials: bool = False) -> None:
        self._definition = definition
        self._plain_specials = plain_specials
        self._library = None
        config = json.loads(definition)
        self._cache = (
            WordCache(self._encode_words) if _is_plain_byte_bpe(config) else None
        )
        if self._cache:
            self._merger = _merger(config["model"]["vocab"])
            added_token_patterns = (
                re.escape(token["content"].encode()) for token in config["added_tokens"]
            )
            self._is_unusual = re.compile(
                b"|".join([_UNUSUAL_BYTES, *added_token_patterns])
            ).search

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array. Nulls are treated as empty strings."""
        if self._cache:
            data, offsets = to_ragged_bytes(texts)
            return self._cache.encode(data, offsets, find_word_boundaries(data))
        ids, offsets = to_ragged_bytes(
            pa.array(
                map(self._by_library, texts.fill_null("").to_pylist()),
                pa.large_binary(),
            )
        )
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in a single ``tiktoken`` call, falling back to ``tokenizers`` for long or unusual words."""
        fallback_words = {
            word
            for word in words
            if len(word) > _LONG_WORD_BYTES or self._is_unusual(word)
        }
        joined = b"\0".join(
            [b"" if word in fallback_words else word for word in words]
            if fallback_words
            else words
        )
        ids = self._merger.encode_to_numpy(
            joined.decode(), allowed_special="all", disallowed_special=()
        )
        break_indices = np.flatnonzero(ids == _WORD_BREAK)
        offsets = np.r_[
            0,
            break_indices - np.arange(len(break_indices)),
            len(ids) - len(break_indices),
        ]
        encoded_words = to_binary_array(
            np.delete(ids, break_indices), offsets
        ).to_numpy(zero_copy_only=False)
        return [
            word_ids or self._by_library(word.decode())
            for word, word_ids in zip(words, encoded_words)
        ]

    def _by_library(self, text: str) -> bytes:
        if self._library is None:
            self._library = Tokenizer.from_str(self._definition)
            self._library.no_truncation()
            self._library.no_padding()
            self._library.encode_special_tokens = self._plain_specials
        (encoding,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that no token can span a boundary from ``find_word_boundaries`` and that token ids follow merge order."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and config["normalizer"] is None
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and not any(
            find_word_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in added_tokens
        )
        and (
            np.diff(
                [
                    model["vocab"]["".join(merge).replace(" ", "")]
                    for merge in model["merges"]
                ]
            )
            > 0
        ).all()
    )


def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """Build a ``tiktoken`` encoder from a byte-level vocabulary (space and non-printable bytes start at U+0100)."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "words",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={"\0": _WORD_BREAK},
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed pre-tokenizer splits: space or newline after non-whitespace, period or comma after a letter."""
    previous, current = data[:-1], data[1:]
    may_be_space = previous <= 0x20
    for byte in _WIDE_SPACE_BYTES:
        may_be_space[1:] |= data[:-2] == byte
    is_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    return ((current == 0x20) | (current == 0x0A)) & ~may_be_space | (
        (current == ord(".")) | (current == ord(","))
    ) & is_letter
