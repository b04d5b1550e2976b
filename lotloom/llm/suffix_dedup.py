"""Exact substring deduplication: removes every repeated passage in a corpus using a distributed suffix sort.

Sorting every suffix would shuffle hundreds of times the corpus size, so the suffix array is sparse. Each window of
``min_bytes`` bytes selects a content-defined *anchor* (its minimizer), so equal windows select the same offset.
Adjacent windows usually share an anchor and are shuffled together as its *context*. The contexts total about three
times the corpus size.

Splitters sampled from the suffixes' leading bytes range-partition them into evenly sized buckets. Each bucket is sorted
with multikey quicksort and compared byte for byte, so matches never rely on a hash. A run of suffixes with the same
prefix can span any number of buckets, so even a passage that makes up a third of the corpus causes no skew.

Runs that touch a bucket boundary are then compared across it: their distinct contexts go through another pass with
longer prefixes. There are few of them, so the second pass nearly always fits in one bucket and is the last.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lotloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_machine_words,
)
from lotloom.llm.frames import (
    group_round_robin,
    row_key,
    materialize_result,
    uniform,
    unique_column_name,
    with_struct_fields,
)
from lotloom.llm.suffix_sort import compute_match_extents
from lotloom.operators.bags import union_all
from lotloom.storage import materialize

_INITIAL_PREFIX_BYTES = 32
_SAMPLES_PER_BUCKET = 32
# Caps the broadcast size. The cap is reached at 1.6 million buckets, beyond which the buckets grow instead.
_MAX_SPLITTER_BYTES = 64 << 20

_SCAN_BYTES = 64 << 10
_CHUNK_BYTES = 4 << 20

_LOCATION_DTYPE = np.dtype([("number", "i8"), ("checksum", "i8"), ("start", "i4")])
_CONTEXT_DTYPE = np.dtype([("length", "i4"), ("anchor", "i4"), ("copies", "i4")])
_SUFFIX_BATCH_SCHEMA = "bucket int, contexts binary, shapes binary, places binary"
_MATCH_SCHEMA = "number bigint, checksum bigint, start int, end int, bytes binary"
_REMOVAL_RESULT_TYPE = (
    "struct<removed: array<struct<start: int, end: int>>, kept: binary>"
)

# A document key (number, checksum), a byte offset into its text, and the bytes starting at that offset.
Segment = tuple[int, int, int, bytes]


class _Windows(NamedTuple):
    """Sliding windows of ``length`` bytes, each containing at least ``leading`` bytes of its anchor's suffix."""

    length: int
    leading: int

    @property
    def choices(self) -> int:
        return self.length - self.leading + 1

    def narrowed(self) -> "_Windows":
        return _Windows(self.length, self.length - (self.choices - 1) // 4)


class _SuffixBatch(NamedTuple):
    """Distinct contexts with their metadata (``shapes``), range keys and locations (``places``, grouped by context)."""

    contexts: list[bytes]
    shapes: np.ndarray
    keys: np.ndarray
    places: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    bucket_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed``, the maximal removed spans as byte offsets, and ``kept``, the remaining bytes. These replace
    columns of the same names; all others pass through. Every occurrence is removed, including the first. Occurrences
    may be in the same document and may overlap, but a match never crosses a document boundary. With
    ``whole_characters``, spans are extended to character boundaries so that ``kept`` is valid UTF-8.

    Null text is treated as empty. Each row is a separate document, even if its id is null or duplicated, so duplicate
    rows match each other. Very long texts are processed in full, with their suffixes spread over the buckets as usual.
    Empty input gives empty output. ``bucket_bytes`` sizes the sort tasks and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    key = row_key(id_column, text_column)
    data = coalesce(col(text_column), lit("")).cast("binary")
    texts = docs.select(key.alias("key"), data.alias("bytes")).select(
        "key.*", lit(0).alias("start"), "bytes"
    )
    spans = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_spans(texts, min_bytes, bucket_bytes)
    )

    temp_column = unique_column_name(docs, "repeats")
    matches = col(temp_column)
    matches_df = spans.select(struct("*").alias(temp_column))
    joined = docs.join(
        matches_df,
        (key["number"] == matches["number"]) & (key["checksum"] == matches["checksum"]),
        "left",
    )

    @arrow_udf(_REMOVAL_RESULT_TYPE)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            _remove_spans(text, row_spans, whole_characters)
            for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return pa.array(
            rows, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
        )

    # Texts without duplicates stay in the JVM. Marking the UDF nondeterministic stops a later filter from rerunning it.
    result = with_struct_fields(
        joined,
        remove_spans_udf.asNondeterministic()(
            when(matches.isNotNull(), data), matches["spans"]
        ),
    )
    return result.withColumn("kept", coalesce("kept", data)).drop(temp_column)


def _find_duplicate_spans(
    segments: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the key of each document with duplicate substrings, and possibly overlapping ``spans`` that cover them."""
    windows = _Windows(min_bytes, min(_INITIAL_PREFIX_BYTES, (min_bytes + 1) // 2))
    spans_by_pass = []
    while True:
        splitter_keys = _sample_splitters(
            segments, windows, max(bucket_bytes, 16 * min_bytes)
        )
        splitters = segments.sparkSession.sparkContext.broadcast(splitter_keys)
        suffix_batches = segments.mapInArrow(
            partial(_partition_suffixes, windows, splitters), _SUFFIX_BATCH_SCHEMA
        )
        find_duplicates = partial(_find_bucket_duplicates, windows, splitters)
        buckets = group_round_robin(suffix_batches, "bucket", len(splitter_keys) + 1)
        matches = materialize(
            buckets.applyInArrow(lambda bucket: find_duplicates(bucket), _MATCH_SCHEMA)
        )
        spans_by_pass.append(matches.filter(col("bytes").isNull()))
        if not len(splitter_keys):
            spans = collect_set(array("start", "end")).alias("spans")
            return union_all(*spans_by_pass).groupBy("number", "checksum").agg(spans)
        segments = matches.filter(col("bytes").isNotNull()).drop("end")
        windows = windows.narrowed()


def _sample_splitters(
    segments: DataFrame, windows: _Windows, bucket_bytes: int
) -> np.ndarray:
    """Return sorted range keys that partition the suffixes into buckets. Windows are sampled uniformly."""
    key_dtype = np.dtype(f"S{windows.leading + 8}")
    n_windows = greatest(F.length("bytes") - windows.length + 1, lit(0))
    total_windows = segments.agg(F.sum(n_windows)).first()[0] or 0
    windows_per_context = (windows.choices + 1) / 2
    context_bytes = (
        total_windows / windows_per_context * (windows.length + windows_per_context - 1)
    )
    n_buckets = min(
        math.ceil(context_bytes / bucket_bytes),
        _MAX_SPLITTER_BYTES // key_dtype.itemsize,
    )
    if n_buckets <= 1:
        return np.zeros(0, key_dtype)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled_windows = (
            (number, checksum, start + offset, data[offset : offset + windows.length])
            for number, checksum, start, data, n_samples in _rows(batches)
            for offset in np.random.default_rng([abs(checksum), start]).integers(
                len(data) - windows.length + 1, size=n_samples
            )
        )
        for chunk in _chunk_segments(sampled_windows, _SCAN_BYTES):
            keys = _extract_anchored_suffixes(chunk, windows).keys
            yield pa.record_batch(
                {"key": to_binary_array(keys, np.arange(len(keys) + 1))}
            )

    n_samples = floor(
        n_windows * (n_buckets * _SAMPLES_PER_BUCKET / total_windows)
        + uniform("checksum", "start")
    )
    sample = materialize(
        segments.withColumn("draws", n_samples)
        .filter("draws > 0")
        .mapInArrow(sample_keys, "key binary")
    )
    is_splitter = (
        monotonically_increasing_id() % _SAMPLES_PER_BUCKET == _SAMPLES_PER_BUCKET // 2
    )
    splitter_keys = sample.orderBy("key").filter(is_splitter).toArrow()["key"]
    return np.sort(to_ragged_bytes(splitter_keys)[0].view(key_dtype))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _chunk_segments(
    segments: Iterable[Segment], target_bytes: int
) -> Iterator[list[Segment]]:
    chunk, size = [], 0
    for segment in segments:
        chunk.append(segment)
        size += len(segment[-1])
        if size >= target_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _find_minimizers(data: np.ndarray, windows: _Windows) -> np.ndarray:
    """Return each sliding window's minimizer: the leftmost candidate position with the lowest byte n-gram hash."""
    ngrams = sliding_machine_words(data)[:-1] << 8 * max(0, 8 - windows.leading)
    minima = (ngrams + 1) * 0x9E3779B97F4A7C15 >> 32 << 32 | np.arange(
        len(data), dtype=np.uint64
    )
    covered = 1
    while covered < windows.choices:
        step = min(covered, windows.choices - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _extract_anchored_suffixes(chunk: list[Segment], windows: _Windows) -> _SuffixBatch:
    """Split segments at least one window long into deduplicated contexts, keeping the location of every occurrence."""
    id_by_context: dict[bytes, int] = {}
    context_ids, anchors, locations = [], [], []
    for group in _chunk_segments(chunk, _SCAN_BYTES):
        text, offsets = b"".join(data for *_, data in group), lengths_to_offsets(
            [len(data) for *_, data in group]
        )
        minimizers = _find_minimizers(np.frombuffer(text, np.uint8), windows)
        stops = offsets[1:] - windows.length + 1
        splits = np.unique(np.concatenate([run_offsets(minimizers), offsets, stops]))
        segment_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < stops[segment_idx]
        segment_idx = segment_idx[in_bounds]
        starts = splits[:-1][in_bounds]
        ends = splits[1:][in_bounds] + windows.length - 1
        bounds = zip(starts.tolist(), ends.tolist())
        context_ids.append(
            np.array(
                [
                    id_by_context.setdefault(text[start:end], len(id_by_context))
                    for start, end in bounds
                ],
                "i4",
            )
        )
        anchors.append((minimizers[starts] - starts).astype("i4"))
        locations.append(
            np.array([row[:3] for row in group], _LOCATION_DTYPE)[segment_idx]
        )
        locations[-1]["start"] += starts - offsets[segment_idx]

    context_ids, anchors, locations, contexts = *map(
        np.concatenate, (context_ids, anchors, locations)
    ), list(id_by_context)
    order = np.argsort(context_ids, kind="stable")
    counts = np.bincount(context_ids)
    first = order[lengths_to_offsets(counts)[:-1]]
    metadata = np.rec.fromarrays(
        [list(map(len, contexts)), anchors[first], counts], dtype=_CONTEXT_DTYPE
    ).view(np.ndarray)
    prefixes = b"".join(
        text[anchor : anchor + windows.leading]
        for text, anchor in zip(contexts, anchors[first].tolist())
    )
    # A range key is the suffix's leading bytes salted with a location hash, so equal prefixes can span buckets.
    salts = splitmix64(
        (locations["checksum"][first] + locations["start"][first]).view(np.uint64)
    )
    keys = np.hstack(
        [
            np.frombuffer(prefixes, np.uint8).reshape(len(first), -1),
            salts.view(np.uint8).reshape(-1, 8),
        ]
    )
    return _SuffixBatch(
        contexts,
        metadata,
        keys.view(f"S{windows.leading + 8}").ravel(),
        locations[order],
    )


def _partition_suffixes(
    windows: _Windows, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition the suffixes of each text chunk, emitting one row of compressed suffixes per bucket."""
    compressor = zstandard.ZstdCompressor(level=1)
    scan_segments = (
        (
            number,
            checksum,
            start + offset,
            data[offset : offset + _SCAN_BYTES + windows.length - 1],
        )
        for number, checksum, start, data in _rows(batches)
        for offset in range(0, len(data) - windows.length + 1, _SCAN_BYTES)
    )
    for chunk in _chunk_segments(scan_segments, _CHUNK_BYTES):
        contexts, metadata, keys, locations = _extract_anchored_suffixes(chunk, windows)
        buckets = np.searchsorted(splitters.value, keys).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        bucket_offsets, counts = run_offsets(buckets[order]), metadata["copies"][order]
        payloads = (
            b"".join(map(contexts.__getitem__, part.tolist()))
            for part in np.split(order, bucket_offsets[1:-1])
        )
        locations = locations[
            concat_ranges(lengths_to_offsets(metadata["copies"])[order], counts)
        ]
        yield pa.record_batch(
            {
                "bucket": buckets[order[bucket_offsets[:-1]]],
                "contexts": pa.array(map(compressor.compress, payloads), pa.binary()),
                "shapes": to_binary_array(metadata[order], bucket_offsets),
                "places": to_binary_array(
                    locations, lengths_to_offsets(counts)[bucket_offsets]
                ),
            }
        )


def _find_bucket_duplicates(
    windows: _Windows, splitters: Broadcast, parcels: pa.Table
) -> pa.Table:
    """Return one bucket's duplicate spans, plus the ``bytes`` of contexts whose run may cross a bucket boundary."""
    text = b"".join(
        map(zstandard.ZstdDecompressor().decompress, parcels["contexts"].to_pylist())
    )
    data = np.frombuffer(text, np.uint8)
    metadata = to_ragged_bytes(parcels["shapes"])[0].view(_CONTEXT_DTYPE)
    locations = to_ragged_bytes(parcels["places"])[0].view(_LOCATION_DTYPE)
    offsets = lengths_to_offsets(metadata["length"])
    bytes_before = metadata["anchor"]
    counts = metadata["copies"]
    anchors = offsets[:-1] + bytes_before
    bytes_after = metadata["length"] - bytes_before

    backward, forward = compute_match_extents(
        data, anchors, bytes_before, bytes_after, windows.leading, windows.length
    )
    starts = np.repeat(np.where(counts > 1, 0, bytes_before - backward), counts)
    ends = np.repeat(
        np.where(counts > 1, metadata["length"], bytes_before + forward), counts
    )
    has_match = starts < ends
    spans = _findings(
        locations[has_match],
        starts[has_match],
        ends[has_match],
        pa.nulls(has_match.sum(), pa.binary()),
    )

    bucket = parcels["bucket"][0].as_py()
    prefix_dtype = f"S{windows.leading}"
    prefixes = np.ndarray(
        len(data) - windows.leading + 1, prefix_dtype, data, strides=(1,)
    )[anchors]
    boundary_indices = np.flatnonzero(
        np.isin(
            prefixes,
            splitters.value[max(bucket - 1, 0) : bucket + 1].astype(prefix_dtype),
        )
    )
    boundary_contexts = {
        text[offsets[index] : offsets[index + 1]]: index for index in boundary_indices
    }
    first_locations = locations[
        lengths_to_offsets(counts)[list(boundary_contexts.values())]
    ]
    return pa.concat_tables(
        [
            spans,
            _findings(
                first_locations, 0, 0, pa.array(list(boundary_contexts), pa.binary())
            ),
        ]
    )


def _findings(
    locations: np.ndarray,
    starts: np.ndarray | int,
    ends: np.ndarray | int,
    data: pa.Array,
) -> pa.Table:
    start, end = (
        (locations["start"] + offset).astype(np.int32) for offset in (starts, ends)
    )
    key = {
        name: np.ascontiguousarray(locations[name]) for name in ("number", "checksum")
    }
    return pa.table(key | {"start": start, "end": end, "bytes": data})


def _remove_spans(
    text: bytes | None, spans: list[list[int]] | None, whole_characters: bool
) -> tuple[list, bytes | None]:
    """Merge overlapping or adjacent ``spans``, and return them along with the remaining bytes of ``text``."""
    if text is None:
        return [], None
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    offsets = [0, *(offset for span in merged for offset in span), len(text)]
    return merged, b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
