"""Net changes between two snapshots of a keyed table.

A diff has the table's columns plus an ``op`` column, and at most one row per key: ``I`` or ``U``
with the new values, or ``D`` with nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import DELETE, INSERT, OP, UPDATE
from erstwhile.functions.logic import structs_differ, first_matching_label


def diff_states(
    old: DataFrame, new: DataFrame, key: Sequence[str], include_deletes: bool = True
) -> DataFrame:
    """Return the minimal changes that turn ``old`` into ``new``, comparing the columns of ``new``.

    If ``include_deletes`` is false, keys missing from ``new`` are ignored.
    """
    values = F.struct(*[name for name in new.columns if name not in key])
    before, after = F.col("_before"), F.col("_after")
    joined = new.select(*key, values.alias("_after")).join(
        old.select(*key, values.alias("_before")),
        list(key),
        "full" if include_deletes else "left",
    )
    is_changed = structs_differ(before, after, joined.schema["_after"].dataType)
    op = first_matching_label(
        {INSERT: before.isNull(), DELETE: after.isNull(), UPDATE: is_changed}
    )
    return joined.select(*key, op.alias(OP), "_after.*").filter(F.col(OP).isNotNull())


def apply_diff(snapshot: DataFrame, diff: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply the inserts, updates and deletes in ``diff`` to ``snapshot``."""
    unchanged = snapshot.join(diff.select(*key), list(key), "left_anti").select(
        *snapshot.columns
    )
    return unchanged.union(diff.filter(F.col(OP) != DELETE).select(*snapshot.columns))
