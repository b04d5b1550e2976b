"""Change data capture (CDC): apply, acknowledge and derive change logs.

A change log has a unique ``seq``, an ``op`` and the columns of the row image. An update is logged as two rows:
``UPDATE-DEL`` with the before image and ``UPDATE-INS`` with the after image. ``BASE`` rows are the initial snapshot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from lotloom.operators.bags import split_by_tag, union_all
from lotloom.operators.joins import anti_join
from lotloom.operators.picking import deduplicate_keep_last

BASE = "BASE"
INSERT = "INSERT"
DELETE = "DELETE"
UPDATE_BEFORE = "UPDATE-DEL"
UPDATE_AFTER = "UPDATE-INS"

CHANGE_OPS = (INSERT, DELETE, UPDATE_BEFORE, UPDATE_AFTER)
UPSERT_OPS = (BASE, INSERT, UPDATE_AFTER)
DELETE_OPS = (DELETE, UPDATE_BEFORE)
KNOWN_OPS = UPSERT_OPS + DELETE_OPS


def has_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df``, replacing all target rows for each matching key. Key comparison is null-safe."""
    return anti_join(target_df, updates_df, keys, nulls_match=True).unionByName(
        updates_df
    )


def split_into_phases(changes_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a batch into before images, upserts (after images and inserts) and deletes. Unknown ops are dropped."""
    by_op = split_by_tag(changes_df, "op", CHANGE_OPS)
    return (
        by_op[UPDATE_BEFORE],
        union_all(by_op[UPDATE_AFTER], by_op[INSERT]),
        by_op[DELETE],
    )


def resolve_upserts(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row to upsert for each key: its latest insert or, if there is none, its latest after image."""
    return deduplicate_keep_last(
        changes_df.filter(has_op(INSERT, UPDATE_AFTER)), keys, [has_op(INSERT), "seq"]
    )


def compute_net_changes(
    changes_df: DataFrame, keys: Sequence[str], delete_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the net effect of ``apply_cdc_batch``: the distinct keys to delete and the log rows to insert."""
    deletes_df = changes_df.filter(has_op(*DELETE_OPS)).select(*delete_keys).distinct()
    return deletes_df, anti_join(
        resolve_upserts(changes_df, keys),
        changes_df.filter(has_op(DELETE)),
        delete_keys,
    )


def apply_cdc_batch(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    delete_keys: Sequence[str],
    to_target_schema: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a CDC batch in three phases: remove updated keys, insert the new row images, remove deleted keys.

    Log order is ignored across phases: a delete takes precedence over a later insert, and an insert for an existing
    key adds a second row. If ``delete_keys`` is a subset of ``keys``, a delete removes all rows with that partial key.
    ``to_target_schema`` maps log rows to the schema of ``target_df``.
    """
    deletes_df, inserts_df = compute_net_changes(changes_df, keys, delete_keys)
    return anti_join(target_df, deletes_df, delete_keys).unionByName(
        to_target_schema(inserts_df)
    )


def get_latest_changes(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, ignoring unknown ops.

    Deletes are kept as tombstones so that a late-arriving older image cannot restore a deleted key.
    """
    return deduplicate_keep_last(log_df.filter(has_op(*KNOWN_OPS)), keys, ["seq"])


def replay_change_log(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay the log in ``seq`` order and return the current rows, at most one per key."""
    return get_latest_changes(log_df, keys).filter(has_op(*UPSERT_OPS))


def remove_applied_changes(log_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Drop log rows whose ``seq`` is in ``applied_df``. Unprocessed rows are kept, even those with a lower ``seq``."""
    return log_df.join(applied_df.select("seq"), "seq", "left_anti").select(
        *log_df.columns
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the change rows (``keys``, ``op``, ``compare_columns``) that transform ``old_df`` into ``new_df``.

    Keys must be non-null and unique within each snapshot. Other columns are ignored.
    """
    before, after = col("_before"), col("_after")
    joined_df = old_df.select(*keys, struct(*compare_columns).alias("_before")).join(
        new_df.select(*keys, struct(*compare_columns).alias("_after")),
        list(keys),
        "full",
    )

    def build_change(op: str, image: Column) -> Column:
        return struct(lit(op).alias("op"), image.alias("_image"))

    changes = (
        when(before.isNull(), array(build_change(INSERT, after)))
        .when(after.isNull(), array(build_change(DELETE, before)))
        .when(
            before != after,
            array(
                build_change(UPDATE_BEFORE, before), build_change(UPDATE_AFTER, after)
            ),
        )
    )
    return joined_df.select(*keys, inline(changes)).select(*keys, "op", "_image.*")
