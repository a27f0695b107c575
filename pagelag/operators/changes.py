"""Diff two snapshots of a table and apply the resulting changesets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED_COLUMN = "_deleted"


def compare_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with the key, ``old`` and ``new`` structs, and ``action``.

    Each struct holds the non-key columns of ``old`` and is null if the key is missing from that snapshot. Keys are
    unique within each snapshot, so the join is not skewed.
    """
    values = F.struct(*(column for column in old.columns if column not in key))
    joined = old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), list(key), "full"
    )
    return joined.withColumn("action", _classify_change(F.col("old"), F.col("new")))


def build_changeset(comparison: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the upserts and deletes that turn the old snapshot in ``comparison`` into the new one."""
    changed = comparison.filter(F.col("action") != "keep")
    return changed.select(
        *key, "new.*", (F.col("action") == "delete").alias(DELETED_COLUMN)
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` (one row per key) into ``table``, deleting where ``_deleted`` is true and upserting otherwise."""
    changed_keys = changes.select(
        *(F.col(column).alias(f"_changed_{column}") for column in key)
    )
    join_conditions = [
        F.col(column).eqNullSafe(F.col(f"_changed_{column}")) for column in key
    ]
    unchanged = table.join(changed_keys, join_conditions, "left_anti")
    return unchanged.unionByName(
        changes.filter(~F.col(DELETED_COLUMN)).select(*table.columns)
    )


def symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one snapshot, with ``change`` set to ``added`` or ``removed``.

    A single shuffle with partial aggregation deduplicates the rows and finds both additions and removals.
    """
    tagged = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    presence = tagged.groupBy(*old.columns).agg(
        F.min("_is_new").alias("_only_new"), F.max("_is_new").alias("_new")
    )
    changed = presence.filter(F.col("_only_new") == F.col("_new"))
    return changed.select(
        *old.columns,
        F.when(F.col("_new"), "added").otherwise("removed").alias("change"),
    )


def _classify_change(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old == new, "keep")
        .otherwise("update")
    )
