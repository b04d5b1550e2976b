"""Tests comparing the block-wise separator scan with a reference that splits each file in a single pass."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lotloom.llm.token_files import count_tokens, write_token_files
from lotloom.llm.tokenizing import resolve_tokenizer_path
from tests.building import bag, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SEPARATOR = 257


def reference_document_spans(path, tokens):
    ends = [i for i, token in enumerate(tokens) if token == SEPARATOR]
    if tokens and tokens[-1] != SEPARATOR:
        ends.append(len(tokens))
    starts = [0, *(end + 1 for end in ends)]
    return [
        (path, i, start, end - start, end < len(tokens))
        for i, (start, end) in enumerate(zip(starts, ends))
    ]


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 10_000)]
)
def test_merges_document_spans_across_blocks(spark, tmp_path, token_type, block_tokens):
    # Adjacent tokens 256 and 1 contain the separator's byte pattern at an unaligned offset.
    random_tokens = random.Random(1).choices([SEPARATOR, 256, 1, 9], k=300)
    contents = [
        random_tokens,
        [],
        [SEPARATOR] * 3,
        [5] * 50,
        [5] * 6 + [SEPARATOR] + [5] * 200 + [SEPARATOR],
    ]
    files = {str(tmp_path / f"{i} ü.bin"): tokens for i, tokens in enumerate(contents)}
    for path, tokens in files.items():
        np.array(tokens, token_type).tofile(path)
    paths_df = with_conflicting_columns(
        table(spark, "path string", [(path,) for path in [*files, *files, None]]),
        "first",
        "ordinal",
    )
    expected = Counter(
        row
        for path, tokens in files.items()
        for row in reference_document_spans(path, tokens)
    )
    assert bag(count_tokens(paths_df, SEPARATOR, token_type, block_tokens)) == expected


def test_written_token_counts_match_tokenizer(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a<|endoftext|>b",
                generate_text(random.Random(2), 30_000),
            ]
        )
    ]
    rows += [(None, "x"), (3, "one"), (3, "one")]
    manifest_df = write_token_files(
        with_conflicting_columns(documents(spark, rows), "path"),
        str(tmp_path),
        tokenizer_path,
        50256,
    )
    counts_df = count_tokens(manifest_df, 50256, block_tokens=1_000).join(
        manifest_df, ["path", "ordinal"]
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    assert bag(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )


def test_empty_input_produces_no_files_or_counts(spark, tmp_path):
    manifest_df = write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        50256,
    )
    assert count_tokens(manifest_df, 50256).collect() == list(tmp_path.iterdir()) == []


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    # The file is intentionally truncated for this test.
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="ends within a token"):
        count_tokens(
            table(spark, "path string", [(str(tmp_path / "cut.bin"),)]), SEPARATOR
        )
