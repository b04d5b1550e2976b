"""Packs tokenized documents into fixed-length training sequences, reducing padding and avoiding unnecessary splits."""

import math
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from lotloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    iter_row_slices,
)
from lotloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from lotloom.llm.frames import group_round_robin, unique_column_name
from lotloom.llm.tokenizing import ID_TYPE, TextEncoder
from lotloom.storage import materialize

SEQUENCE_SCHEMA = """
    sequence_id bigint, ids array<int>, doc_ids array<bigint>, pieces array<int>, offsets array<bigint>"""

_CHUNK_BYTES = 8 << 20


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32). Every piece
    after a document's first has exactly ``capacity`` tokens. A null or empty text produces only ``end_id``. Each row
    is a separate document, even if its id is null or duplicated. Other columns are ignored. Empty input returns an
    empty result.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in iter_row_slices(
                to_ragged_bytes(batch["text"])[1], _CHUNK_BYTES
            ):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts_df = docs_df.select(
        col(id_column).cast("bigint").alias("doc_id"), col(text_column).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 1024,
    keys: Sequence[str] = ("doc_id", "piece"),
    pool_pieces: int = 32_768,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, with at most ``capacity`` tokens per sequence.

    Rows are materialized and then hash-partitioned into pools of about ``pool_pieces``. Each pool is a representative
    sample of the lengths, even if many ``keys`` are null or duplicated, and is packed with best-fit decreasing followed
    by local search. Rows of equal length are placed in ``keys`` order, so task retries are deterministic.

    A null ``length`` is treated as 0, and one outside 0 to ``capacity`` raises an error. The two new columns replace
    existing columns with the same names; other columns are preserved. Empty input returns an empty result.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    schema = StructType(
        [
            *pieces_df.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return _pack_pools(
        pieces_df,
        capacity,
        keys,
        pool_pieces,
        lambda placed: placed,
        schema.toNullable(),
    )


def pack_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pool_tokens: int = 8 << 20
) -> DataFrame:
    """Pack the output of ``tokenize_and_split`` into training sequences, using the same algorithm as ``pack_pieces``.

    Each row has a ``sequence_id`` and its token ``ids``. The parallel arrays ``doc_ids``, ``pieces`` and ``offsets``
    give each piece's document id, piece index and start offset. Token ids go through a single shuffle, into pools of at
    most about ``pool_tokens``. Other columns are ignored. Empty input returns an empty result.
    """
    projected_df = pieces_df.select("doc_id", "piece", "length", "ids")
    pool_pieces = max(1, pool_tokens // capacity)
    return _pack_pools(
        projected_df,
        capacity,
        ["doc_id", "piece", "ids"],
        pool_pieces,
        _build_sequences,
        SEQUENCE_SCHEMA,
    )


def _pack_pools(
    pieces_df: DataFrame,
    capacity: int,
    keys: Sequence[str],
    pool_pieces: int,
    finalize_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    materialized_df = materialize(pieces_df)
    n_pools = max(1, math.ceil(materialized_df.count() / pool_pieces))
    pool_column = unique_column_name(materialized_df, "pool")

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), *((key, "ascending") for key in keys)]
        )
        bin_ids, offsets = _assign_bins(
            table["length"].fill_null(0).to_pylist(), capacity
        )
        with_sequence_ids = table.append_column(
            "sequence_id", [bin_ids * n_pools + table[pool_column][0].as_py()]
        )
        return finalize_fn(
            with_sequence_ids.drop_columns(pool_column).append_column(
                "offset", [offsets]
            )
        )

    row_hash = xxhash64(*keys, materialized_df.metadataColumn("_metadata")["row_index"])
    pooled_df = materialized_df.withColumn(
        pool_column, pmod(row_hash, lit(n_pools)).cast("int")
    )
    return group_round_robin(pooled_df, pool_column, n_pools).applyInArrow(
        pack_pool, schema
    )


def _build_sequences(placed: pa.Table) -> pa.Table:
    (placed,) = (
        placed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    row_offsets, (token_bytes, byte_offsets) = run_offsets(
        placed["sequence_id"].to_numpy()
    ), to_ragged_bytes(placed["ids"])
    columns = {
        "sequence_id": placed["sequence_id"].take(row_offsets[:-1]),
        "ids": to_list_array(
            token_bytes.view("<i4"), byte_offsets[row_offsets] // ID_TYPE.itemsize
        ),
    }
    return pa.table(
        columns
        | {
            f"{name}s": to_list_array(placed[name], row_offsets)
            for name in ("doc_id", "piece", "offset")
        }
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_idx = concat_ranges(0, piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
    }
    return pa.record_batch(
        columns | {"ids": to_binary_array(token_ids, lengths_to_offsets(ends - starts))}
    )


def _assign_bins(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and offset within that bin. ``lengths`` must be sorted in descending order."""
    if lengths[0] > capacity or min(lengths) < 0:
        raise ValueError(f"a piece's length must be from 0 to {capacity}")
    bins = improve_by_swaps(best_fit_decreasing(lengths, capacity), capacity)
    packed_lengths = np.concatenate(bins)
    bin_offsets = lengths_to_offsets(list(map(len, bins)))
    bin_ids = offsets_to_row_indices(bin_offsets)
    token_offsets = lengths_to_offsets(packed_lengths)[:-1]
    order = np.argsort(-packed_lengths, kind="stable")
    return bin_ids[order], (token_offsets - token_offsets[bin_offsets[bin_ids]])[order]
