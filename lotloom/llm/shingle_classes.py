"""Computes corpus-wide shingle frequencies to find near-duplicate candidates and group equivalent documents.

A shingle that occurs in only one document cannot contribute to an intersection, so a document with too many of those
has no near duplicate. Documents with the same shingle count and the same shared shingles match the same other
documents, and form one equivalence *class*. This collapses exact duplicates and templates filled with unique values.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from lotloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    lengths_to_offsets,
    run_offsets,
    iter_text_chunks,
)
from lotloom.llm.frames import group_round_robin
from lotloom.llm.shingles import distinct_per_row, hash_shingles, hash_words

_CHUNK_BYTES = 256 << 10

_PROFILE_SCHEMA = (
    "doc_id bigint, key struct<number: bigint, checksum: bigint>, repeats bigint, n_shingles bigint, n_shared bigint, "
    "class binary, shared binary, prefix array<bigint>"
)


def profile_documents(
    texts: DataFrame, percent: int, shingle_size: int, block_bytes: int
) -> DataFrame:
    """Return each document's shingle count and, if it could reach ``percent`` similarity with another, its class.

    ``texts`` has ``doc_id``, its ``row_key`` as ``key``, and ``text``. Each output row represents ``repeats`` identical
    rows. At least one row per class carries the ``shared`` shingles, rarest first, and their ``prefix`` for prefix
    filtering: enough leading shingles that any two similar documents have one in common.

    Each block of documents sends its distinct shingles to their shards and receives their frequency levels. To limit
    skew, a shingle is shuffled at most once per block, and a duplicated row at most twice per Arrow batch.
    """
    n_blocks = max(
        1,
        math.ceil(
            (texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0) / block_bytes
        ),
    )
    collapsed = texts.mapInArrow(
        _collapse_duplicates, f"{texts.schema.toDDL()}, repeats bigint"
    )
    block_id = pmod("key.checksum", lit(n_blocks)).cast("int")
    blocks = group_round_robin(
        collapsed.withColumn("block", block_id), "block", n_blocks
    )

    def count_shingles(docs: pa.Table) -> pa.Table:
        return _shard_shingle_counts(
            _build_shingle_sets(docs, shingle_size)[0],
            docs["block"][0].as_py(),
            n_blocks,
        )

    def build_profiles(docs: pa.Table, block_levels: pa.Table) -> pa.Table:
        return _profile_block(
            docs,
            to_ragged_bytes(block_levels.sort_by("shard")["levels"])[0],
            percent,
            shingle_size,
        )

    partial_counts = blocks.applyInArrow(
        count_shingles, "shard int, block int, tags binary, counts binary"
    )
    shards = group_round_robin(partial_counts, "shard", n_blocks)
    levels = shards.applyInArrow(
        _compute_frequency_levels, "shard int, block int, levels binary"
    )
    return blocks.cogroup(group_round_robin(levels, "block", n_blocks)).applyInArrow(
        build_profiles, _PROFILE_SCHEMA
    )


def _collapse_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each key's first row per batch, plus one for all its duplicates so their shingles still count as shared."""
    for batch in batches:
        keys = np.column_stack(batch["key"].flatten())
        _, first_rows, counts = np.unique(
            keys, axis=0, return_index=True, return_counts=True
        )
        repeats = np.append(np.ones_like(counts), counts[counts > 1] - 1)
        yield batch.take(np.append(first_rows, first_rows[counts > 1])).append_column(
            "repeats", pa.array(repeats)
        )


def _build_shingle_sets(
    docs: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    chunks = (
        chunk
        for texts in docs["text"].chunks
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
    )
    shingles, offsets = zip(
        *(
            distinct_per_row(*hash_shingles(*hash_words(chunk), shingle_size))
            for chunk in chunks
        )
    )
    return np.concatenate(shingles), lengths_to_offsets(
        np.concatenate([np.diff(part) for part in offsets])
    )


def _shard_shingle_counts(
    shingles: np.ndarray, block_id: int, n_shards: int
) -> pa.Table:
    """Return a block's distinct shingles in ascending order, with their counts, as one row per shard.

    The high 32 bits of a hash select the shard and only the low 32 bits are shuffled. A rare collision inflates the
    frequency of two shingles equally for every document, which adds a little work but does not affect the result.
    """
    shingles = np.sort(shingles)
    runs = run_offsets(shingles)
    distinct = shingles[runs[:-1]]
    counts = np.minimum(np.diff(runs), 255).astype(np.uint8)
    shards = ((distinct >> 32) * n_shards >> 32).astype(np.int32)
    offsets = run_offsets(shards)
    payload = {
        "tags": to_binary_array(distinct.astype(np.uint32), offsets),
        "counts": to_binary_array(counts, offsets),
    }
    return pa.table(
        {
            "shard": shards[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id, np.int32),
        }
        | payload
    )


def _compute_frequency_levels(reports: pa.Table) -> pa.Table:
    """Sum the partial counts and return each block's frequency levels: a log-scaled byte per shingle, 0 if unique."""
    counts, offsets = to_ragged_bytes(reports["counts"])
    tags = to_ragged_bytes(reports["tags"])[0].view(np.uint32)
    indexed_tags = np.sort(
        tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    )
    order = indexed_tags.astype(np.uint32)
    runs = run_offsets(indexed_tags >> 32)
    totals = np.add.reduceat(counts[order], runs[:-1], dtype=np.float32)
    levels = np.empty(len(tags), np.uint8)
    levels[order] = np.repeat(
        np.minimum(8 * np.log2(totals), 255).astype(np.uint8), np.diff(runs)
    )
    return reports.select(["shard", "block"]).append_column(
        "levels", to_binary_array(levels, offsets)
    )


def _profile_block(
    docs: pa.Table, distinct_levels: np.ndarray, percent: int, shingle_size: int
) -> pa.Table:
    """Build a block's document profiles. Only the block's first document of each class carries the class's shingles."""
    shingles, offsets = _build_shingle_sets(docs, shingle_size)
    order = np.argsort(shingles)
    levels = np.empty(len(shingles), np.uint8)
    levels[order] = np.repeat(distinct_levels, np.diff(run_offsets(shingles[order])))
    sizes = np.diff(offsets)
    n_shared = np.diff(np.searchsorted(np.flatnonzero(levels), offsets))
    overlap_slack = n_shared - (percent * sizes + 99) // 100

    classes, shared_sets, prefixes = ([None] * len(sizes) for _ in range(3))
    seen = set()
    for row in np.flatnonzero((overlap_slack >= 0) & (sizes > 0)):
        row_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = shingles[row_slice][
            np.argsort(levels[row_slice], kind="stable")[-n_shared[row] :]
        ].view(np.int64)
        classes[row] = xxhash.xxh3_128_digest(rarest_first, seed=int(sizes[row]))
        if classes[row] not in seen:
            seen.add(classes[row])
            shared_sets[row], prefixes[row] = (
                rarest_first.tobytes(),
                rarest_first[: overlap_slack[row] + 1],
            )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "key": docs["key"].cast(
                pa.struct({"number": pa.int64(), "checksum": pa.int64()})
            ),
            "repeats": docs["repeats"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "class": pa.array(classes, pa.binary()),
            "shared": pa.array(shared_sets, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
