"""Exact Jaccard similarity self-join on documents' word shingles, using signature trees.

A single tree over the whole corpus would saturate its upper bitmaps and prune nothing. Instead, the corpus is first
blocked into neighbourhoods that together cover every similar pair, and trees are built and traversed within each.

1. Candidate documents are grouped into equivalence *classes* (``shingle_classes``).
2. Classes whose prefixes share a shingle are assigned to the *neighbourhood* of the lowest-ranked one, its ``host``.
3. In a large neighbourhood, the triangle inequality guarantees that classes near the centroid all match each other.
   Edges within this *core* are counted without pairwise comparison, so a huge group of near-duplicates has linear cost.
4. Each neighbourhood is split into slices small enough to fit in a task and to spread a skewed neighbourhood across
   all tasks. Each pair of slices, unless both are in the core, is compared by dual-tree traversal. This returns edge
   counts per class and a spanning forest, never the pairs. Sets are delta-encoded against the centroid, if there is
   one, before being shuffled to their slices.
5. The forests are merged into connected components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lotloom.llm.arrays import to_ragged_bytes
from lotloom.llm.frames import (
    row_key,
    shuffle_tasks,
    materialize_result,
    uniform,
    unique_column_name,
    with_struct_fields,
)
from lotloom.llm.shingle_classes import profile_documents
from lotloom.llm.signature_tree import Nodes, build_overlap_bitmaps, find_similar_pairs
from lotloom.operators.graph import connected_components, label_local_components
from lotloom.operators.joins import join_lookup
from lotloom.storage import materialize

# A set with more shingles than this occupies multiple slots in a slice.
_SHINGLES_PER_PLACE = 512
# Below this many sets, comparing them is faster than distributing them across more tasks.
_MIN_SETS_FOR_CENTROID = 32
_SAMPLES_PER_CENTROID = 32
_SHINGLE_BYTES = 8


def jaccard_components(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    block_bytes: int = 8 << 20,
    slice_sets: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the document's
    connected component), ``n_links``, ``is_first`` (whether the document is its component's representative) and its
    ``row_key`` as ``key``. Other columns are ignored. Shingles are compared by 64-bit hashes.

    A text shorter than ``width`` words is a single shingle. A null text, or one with no words, has no shingles and
    matches nothing. Each row is a document, so duplicate rows link to each other. Null ids sort last: ``component_id``
    is null only if every id in the component is. Long texts are not truncated and use more of a slice's capacity.
    Empty input returns an empty DataFrame. ``block_bytes`` and ``slice_sets`` affect task size, not the result.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width positive")
    key = row_key(id_column, text_column).alias("key")
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        key,
        col(text_column).alias("text"),
    )

    def build() -> DataFrame:
        profiles = materialize(profile_documents(texts, percent, width, block_bytes))
        classes = _aggregate_classes(profiles)
        class_hosts = materialize(_assign_neighbourhoods(profiles))
        members = materialize(
            _encode_members(
                class_hosts,
                classes,
                _compute_centroids(class_hosts, classes, slice_sets),
                percent,
            )
        )
        cores = members.filter("in_core").select("class", "host", "copies")
        edges = _compared_links(
            _seats(class_hosts, cores, slice_sets), members, percent
        ).unionByName(_build_core_edges(cores))
        return _assign_components(profiles, materialize(edges), percent)

    return materialize_result(docs.sparkSession, build)


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``jaccard_components``, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    components = jaccard_components(
        docs, percent, width, id_column=id_column, text_column=text_column
    )
    # Join on the key's fields: a struct join key would be cast, causing a second shuffle of the texts.
    join_keys = {
        unique_column_name(docs, field): row_key(id_column, text_column)[field]
        for field in ("number", "checksum")
    }
    representatives = (
        components.filter("is_first").select("key.*").toDF(*join_keys).distinct()
    )
    return (
        docs.withColumns(join_keys)
        .dropDuplicates(list(join_keys))
        .join(representatives, list(join_keys))
        .drop(*join_keys)
    )


def _aggregate_classes(profiles: DataFrame) -> DataFrame:
    grouped = profiles.filter(col("class").isNotNull()).groupBy("class")
    aggregated = grouped.agg(
        F.sum("repeats"), F.max("n_shingles"), first("shared", ignorenulls=True)
    )
    return aggregated.toDF("class", "copies", "size", "shared")


def _assign_neighbourhoods(profiles: DataFrame) -> DataFrame:
    """Return each class's neighbourhood ids as ``hosts``.

    A neighbourhood is merged into another if that one is the first neighbourhood of most of its classes.
    """
    rank = xxhash64("class")
    postings = profiles.select("class", "n_shared", explode("prefix").alias("shingle"))
    hosts = (
        postings.groupBy("shingle")
        .agg(F.min(rank).alias("host"), F.max(rank).alias("last"))
        .filter("host < last")
    )

    def collect_hosts(memberships: DataFrame, host_column: str) -> DataFrame:
        return memberships.groupBy("class", "n_shared").agg(
            collect_set(host_column).alias("hosts")
        )

    class_hosts = materialize(collect_hosts(postings.join(hosts, "shingle"), "host"))
    memberships = class_hosts.select(
        "class",
        "n_shared",
        array_min("hosts").alias("first"),
        explode("hosts").alias("host"),
    )
    most_common = F.max(struct("count", "first"))
    merged_host = when(
        2 * most_common["count"] > F.sum("count"), most_common["first"]
    ).otherwise(col("host"))
    host_mapping = (
        memberships.groupBy("host", "first")
        .count()
        .groupBy("host")
        .agg(merged_host.alias("home"))
    )
    return collect_hosts(join_lookup(memberships, host_mapping, ["host"]), "home")


def _compute_centroids(
    guests: DataFrame, classes: DataFrame, slice_sets: int
) -> DataFrame:
    """Compute a centroid (``centre``) for each neighbourhood that is first for more than ``slice_sets`` classes.

    A centroid contains the shingles found in a majority of sampled members. Any set gives correct results, but a
    representative one reduces the work.
    """
    first_hosts = guests.select("class", array_min("hosts").alias("host"))
    large_neighbourhoods = (
        first_hosts.groupBy("host").count().filter(col("count") > slice_sets)
    )
    members = join_lookup(first_hosts, large_neighbourhoods, ["host"], "inner")

    def select_majority_shingles(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            to_ragged_bytes(sample["shared"])[0].view(np.int64), return_counts=True
        )
        return pa.table(
            {
                "host": sample["host"][:1],
                "centre": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    sample = members.filter(
        uniform("class") * col("count") < _SAMPLES_PER_CENTROID
    ).join(classes, "class")
    return materialize(
        sample.groupBy("host").applyInArrow(
            select_majority_shingles, "host bigint, centre binary"
        )
    )


def _encode_members(
    guests: DataFrame, classes: DataFrame, centroids: DataFrame, percent: int
) -> DataFrame:
    """Delta-encode each class against the centroid of each of its neighbourhoods.

    ``central`` is a bitmap over the centroid's shingles, and ``rest`` holds the remaining shingles. ``in_core`` is true
    only in the class's first neighbourhood, and only if it is within half the distance threshold of that centroid.
    """

    @arrow_udf("central binary, rest binary")
    def delta_encode(shingle_sets: pa.Array, centroids: pa.Array) -> pa.Array:
        deltas = []
        for pair in zip(shingle_sets.to_pylist(), centroids.to_pylist()):
            shingles, centroid = (np.frombuffer(buffer, np.int64) for buffer in pair)
            deltas.append(
                (
                    np.packbits(np.isin(centroid, shingles)).tobytes(),
                    shingles[~np.isin(shingles, centroid)].tobytes(),
                )
            )
        return pa.array(
            deltas, pa.struct({"central": pa.binary(), "rest": pa.binary()})
        )

    memberships = (
        guests.join(classes, "class")
        .withColumn("host", explode("hosts"))
        .join(centroids, "host", "left")
    )
    centroid = coalesce("centre", lit(b""))
    overlap = (length("shared") - length("rest")) / _SHINGLE_BYTES
    is_close = 200 * overlap >= (100 + percent) * (
        col("size") + length(centroid) / _SHINGLE_BYTES - overlap
    )
    in_core = (is_close & (col("host") == array_min("hosts"))).alias("in_core")
    encoded = with_struct_fields(memberships, delta_encode("shared", centroid))
    return encoded.select("host", "class", "copies", "size", "central", "rest", in_core)


def _build_core_edges(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("host").agg(
        F.min("class").alias("root"), F.sum("copies").alias("total")
    )
    n_links = col("total") - col("copies")
    return join_lookup(cores, totals, ["host"]).select(
        "class", "root", n_links.alias("n_links")
    )


def _seats(guests: DataFrame, cores: DataFrame, slice_sets: int) -> DataFrame:
    """Assign each class to every slice pair in which it is compared, and list its ``earlier`` neighbourhoods."""
    memberships = guests.withColumn("host", explode("hosts")).join(
        cores, ["class", "host"], "left"
    )
    in_core = col("copies").isNotNull()
    rank = xxhash64("class")
    n_slots = least(ceil(col("n_shared") / _SHINGLES_PER_PLACE), lit(slice_sets))
    balanced_size = _balanced_slice_size(memberships, in_core)

    def count_slices(condition: Column) -> Column:
        return ceil(
            greatest(
                F.sum(n_slots * condition.cast("int")) / slice_sets,
                count_if(condition) / balanced_size,
            )
        )

    slice_counts = memberships.groupBy("host").agg(
        count_slices(~in_core).alias("outer"), count_slices(in_core).alias("inner")
    )
    with_slice_counts = join_lookup(memberships, slice_counts, ["host"])

    # Core slices are numbered after the non-core slices and are paired only with those.
    slice_id = when(in_core, col("outer") + pmod(rank, "inner")).otherwise(
        pmod(rank, "outer")
    )
    n_pairs = col("outer") + when(in_core, 0).otherwise(col("inner"))
    sliced = with_slice_counts.filter("outer > 0").withColumn("slice", slice_id)
    return sliced.withColumn("other", explode(sequence(lit(0), n_pairs - 1))).select(
        "host",
        least("slice", "other").alias("left"),
        greatest("slice", "other").alias("right"),
        "slice",
        "class",
        F.filter("hosts", lambda host: host < col("host")).alias("earlier"),
    )


def _balanced_slice_size(memberships: DataFrame, in_core: Column) -> float:
    """Return the number of sets per slice at which a slice pair holds one task's share of all comparisons."""
    sizes = memberships.groupBy("host").agg(
        count_if(~in_core).alias("outer"), count_if(in_core).alias("inner")
    )
    comparisons = (
        sizes.agg(F.sum(col("outer") * (col("outer") / 2 + col("inner")))).first()[0]
        or 0
    )
    return max(
        _MIN_SETS_FOR_CENTROID,
        math.sqrt(comparisons / shuffle_tasks(memberships.sparkSession)),
    )


def _compared_links(seats: DataFrame, visitors: DataFrame, percent: int) -> DataFrame:
    """Compare each slice pair, returning each class's ``n_links`` to other documents and local component ``root``."""
    cell_keys = ["host", "left", "right"]
    joined = seats.join(visitors, ["class", "host"])
    members = joined.select(
        *cell_keys, "slice", "class", "earlier", "copies", "size", "central", "rest"
    )
    find_partition_edges = partial(_find_edges, percent)
    partitioned = members.repartition(*cell_keys).sortWithinPartitions(*cell_keys)
    return partitioned.mapInArrow(
        find_partition_edges, "class binary, root binary, n_links bigint"
    )


def _find_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    edges = (
        edge
        for _, cell in groupby(rows, itemgetter(0, 1, 2))
        for edge in _find_cell_edges(list(cell), percent)
    )
    for batch in batched(edges, 10_000):
        yield pa.record_batch(
            list(map(list, zip(*batch))), names=["class", "root", "n_links"]
        )


def _find_cell_edges(
    members: list[tuple], percent: int
) -> Iterator[tuple[bytes, bytes, int]]:
    """Yield ``(class, root, n_links)`` for each matched class in one cell (a slice pair).

    Two classes may share several neighbourhoods, so their edge is counted only in the first.
    """
    (
        _,
        left_slices,
        right_slices,
        slices,
        classes,
        earlier_hosts,
        copies,
        sizes,
        centroid_bitmaps,
        residuals,
    ) = zip(*members)
    left = np.flatnonzero(np.equal(slices, left_slices))
    right = np.flatnonzero(np.equal(slices, right_slices))
    if not (len(left) and len(right)):
        return
    token_bitmaps = build_overlap_bitmaps(
        list(map(_build_token_set, centroid_bitmaps, residuals))
    )
    host_bitmaps = build_overlap_bitmaps(
        [np.array(hosts, np.int64) for hosts in earlier_hosts]
    )
    sources, targets = find_similar_pairs(
        Nodes(token_bitmaps, host_bitmaps, np.array(sizes), np.array(sizes)),
        left,
        right,
        percent,
    )
    n_links = np.bincount(
        np.append(sources, targets), np.take(copies, np.append(targets, sources))
    )
    roots = label_local_components(len(members), sources, targets)
    for member in np.flatnonzero(n_links):
        yield classes[member], classes[roots[member]], int(n_links[member])


def _build_token_set(central: bytes, rest: bytes) -> np.ndarray:
    """Build a token set from its delta encoding.

    All sets in a cell share one centroid, so a shingle's index in the centroid can replace its hash.
    """
    return np.append(
        np.flatnonzero(np.unpackbits(np.frombuffer(central, np.uint8))),
        np.frombuffer(rest, np.int64),
    )


def _assign_components(
    profiles: DataFrame, edges: DataFrame, percent: int
) -> DataFrame:
    forest = (
        edges.filter(col("class") != col("root"))
        .select("class", "root")
        .toDF("source", "target")
    )
    components = connected_components(forest).withColumnRenamed("node", "class")
    cross_class_counts = edges.groupBy("class").agg(F.sum("n_links").alias("outward"))

    # The intersection of two documents in the same class is exactly the class's shared shingles.
    meets_threshold = 100 * col("n_shared") >= percent * (
        2 * col("n_shingles") - col("n_shared")
    )
    candidates = profiles.filter(col("class").isNotNull())
    classes = candidates.groupBy("class").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first"),
        when(bool_and(meets_threshold), F.sum("repeats") - 1)
        .otherwise(0)
        .alias("inward"),
    )
    linked_classes = materialize(
        classes.join(cross_class_counts, "class", "left")
        .join(components, "class", "left")
        .withColumn("n_links", col("inward") + zeroifnull("outward"))
        .filter("n_links > 0")
        .select(
            "class",
            "first",
            "n_links",
            coalesce("component", "class").alias("component"),
        )
    )
    representatives = linked_classes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    labelled = candidates.join(
        join_lookup(linked_classes.drop("first"), representatives, ["component"]),
        "class",
        "left",
    )
    all_docs = labelled.unionByName(
        profiles.filter(col("class").isNull()), allowMissingColumns=True
    )
    return all_docs.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        (coalesce("first.key", "key") == col("key")).alias("is_first"),
        "key",
    )
