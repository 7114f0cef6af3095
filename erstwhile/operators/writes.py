"""Versioned inserts, updates and deletes.

Each operation returns a new table. All rows in a write share the timestamp ``at``, which defaults
to the current time. Closing a row appends it to history with that end timestamp. Existing history
is never rewritten, and if current rows use ``buckets``, only the affected buckets are rewritten.

Out-of-order writes are rejected: a write cannot close a row before its start or insert a key
before its history ends. Closing a row at its own start timestamp produces no history version.

As in SQL, a null condition matches nothing, and all assignments are evaluated against the old row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import DELETE, INSERT, OP, VALID_FROM, VALID_TO
from erstwhile.errors import ConsistencyError, SchemaError
from erstwhile.functions.logic import holds
from erstwhile.functions.time import Instant, is_closed
from erstwhile.operators.buckets import (
    prune_buckets_by_keys,
    prune_buckets_by_condition,
    restore_pruned_buckets,
)
from erstwhile.operators.constraints import enforce_constraints, require_primary_key
from erstwhile.operators.diffs import diff_states
from erstwhile.operators.identities import advance_identity
from erstwhile.operators.ordering import OrderedRows, total
from erstwhile.operators.rows import collect_examples
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable


def without_write_guard(table: VersionedTable) -> VersionedTable:
    """Disable out-of-order checks, so writes close matching rows regardless of their start time.

    Use this to load data whose periods are validated afterwards. Applies until the next save.
    """
    return replace(table, guarded=False)


def insert(
    table: VersionedTable,
    df: DataFrame,
    at: Instant | None = None,
    check_keys: bool = True,
) -> VersionedTable:
    """Insert rows containing the table's key and data columns.

    Disable ``check_keys`` if the keys are known to be new and unique.
    """
    table.require_versioning("insert", on=True)
    if check_keys:
        existing_df = prune_buckets_by_keys(table, df)[0].current
        all_keys_df = existing_df.select(*table.key).union(df.select(*table.key))
        require_primary_key(all_keys_df, table.key)
    write_ts = table.spec.stamp(at)
    return _prepare_for_insert(table, df, write_ts).append_current(
        _open_versions(table, df, write_ts)
    )


def insert_with_identity(
    table: VersionedTable, df: DataFrame, order_by: str, at: Instant | None = None
) -> tuple[VersionedTable, DataFrame]:
    """Insert rows with generated ids; return the table and the rows with id and period columns.

    Ids are assigned without gaps, ordered by the unique column ``order_by``. They continue from
    the table's identity high-water mark, so an id is never reused.
    """
    table.require_versioning("insert", on=True)
    table = advance_identity(table)
    identity = table.spec.identity
    if identity is None:
        raise SchemaError("the table has no identity column")
    last_id = identity.seed - identity.step if identity.last is None else identity.last
    write_ts = table.spec.stamp(at)
    numbered_df = checkpoint(
        OrderedRows.of(df, [], [order_by]).through(_number=total(F.lit(1))).rows
    )
    inserted_df = numbered_df.withColumns(
        {
            identity.column: F.col("_number") * identity.step + last_id,
            VALID_FROM: write_ts,
            VALID_TO: table.spec.open_end,
        }
    ).drop("_number")
    table = table.with_spec(
        identity=replace(identity, last=last_id + numbered_df.count() * identity.step)
    )
    if identity.column in table.key:
        return (
            table.append_current(_open_versions(table, inserted_df, write_ts)),
            inserted_df,
        )
    return insert(table, inserted_df, write_ts), inserted_df


def update_where(
    table: VersionedTable,
    assignments: Mapping[str, Any],
    condition: Column,
    at: Instant | None = None,
) -> VersionedTable:
    """Close the matching rows and open new versions, even if no value changes.

    ``assignments`` maps data columns to expressions or literals.
    """
    table, pruned_buckets = prune_buckets_by_condition(table, condition)
    current_df = table.with_computed(table.current)
    return restore_pruned_buckets(
        _apply_assignments(table, current_df, assignments, holds(condition), at),
        pruned_buckets,
    )


def update_all(
    table: VersionedTable, assignments: Mapping[str, Any], at: Instant | None = None
) -> VersionedTable:
    """Update all current rows, creating a new version of each."""
    return update_where(table, assignments, F.lit(True), at)


def update_from(
    table: VersionedTable,
    source_df: DataFrame,
    columns: Sequence[str],
    at: Instant | None = None,
    check_keys: bool = True,
) -> VersionedTable:
    """Update ``columns`` from the source row with the same key; unmatched rows are unchanged.

    Duplicate source keys are ambiguous and are rejected. Disable ``check_keys`` if the source
    keys are known to be unique.
    """
    if check_keys:
        require_primary_key(source_df.dropna(subset=table.key), table.key)
    table, pruned_buckets = prune_buckets_by_keys(table, source_df)
    updates_df = source_df.select(*table.key, F.struct(*columns).alias("_source"))
    joined_df = table.current.join(updates_df, table.key, "left")
    assignments = {name: F.col("_source")[name] for name in columns}
    return restore_pruned_buckets(
        _apply_assignments(
            table, joined_df, assignments, F.col("_source").isNotNull(), at
        ),
        pruned_buckets,
    )


def delete_where(
    table: VersionedTable, condition: Column, at: Instant | None = None
) -> VersionedTable:
    """Close the matching rows without opening new versions."""
    table.require_versioning("delete", on=True)
    table, pruned_buckets = prune_buckets_by_condition(table, condition)
    current_df = table.with_computed(table.current)
    is_match = holds(condition)
    closed_df = _close_versions(
        table, current_df.filter(is_match), table.spec.stamp(at)
    )
    return restore_pruned_buckets(
        table.with_current(current_df.filter(~is_match)).append_history(closed_df),
        pruned_buckets,
    )


def delete_all(table: VersionedTable, at: Instant | None = None) -> VersionedTable:
    """Delete all current rows, retaining their versions in history."""
    return delete_where(table, F.lit(True), at)


def write_diff(
    table: VersionedTable, diff_df: DataFrame, at: Instant | None = None
) -> VersionedTable:
    """Apply the inserts, updates and deletes of a diff (see ``diffs``) as a single write."""
    table.require_versioning("write", on=True)
    write_ts = table.spec.stamp(at)
    table = _prepare_for_insert(table, diff_df.filter(F.col(OP) == INSERT), write_ts)
    changed_keys_df = diff_df.select(*table.key)
    table, pruned_buckets = prune_buckets_by_keys(table, changed_keys_df)
    closed_df = _close_versions(
        table, table.current.join(changed_keys_df, table.key, "left_semi"), write_ts
    )
    unchanged_df = table.current.join(changed_keys_df, table.key, "left_anti")
    opened_df = _open_versions(table, diff_df.filter(F.col(OP) != DELETE), write_ts)
    updated_table = (
        table.with_current(unchanged_df)
        .append_current(opened_df)
        .append_history(closed_df)
    )
    return restore_pruned_buckets(updated_table, pruned_buckets)


def merge(
    table: VersionedTable,
    source_df: DataFrame,
    at: Instant | None = None,
    deletes: bool = False,
) -> tuple[VersionedTable, DataFrame]:
    """Upsert a source with unique keys; return the table and the diff that was written.

    Only changed rows get a new version, so the merge is idempotent. With ``deletes``, rows
    missing from the source are deleted.
    """
    conformed_df = table.conformed(source_df).select(*table.key, *table.data_columns)
    target_table = table if deletes else prune_buckets_by_keys(table, conformed_df)[0]
    diff_df = checkpoint(
        diff_states(target_table.current, conformed_df, table.key, deletes)
    )
    return write_diff(table, diff_df, at), diff_df


def _apply_assignments(
    table: VersionedTable,
    df: DataFrame,
    assignments: Mapping[str, Any],
    is_match: Column,
    at: Instant | None,
) -> VersionedTable:
    table.require_versioning("update", on=True)
    _require_assignable(table, assignments)
    write_ts = table.spec.stamp(at)
    values = {
        name: enforce_constraints(
            table.spec, name, F.lit(value).cast(table.schema[name].dataType)
        )
        for name, value in assignments.items()
    } | {VALID_FROM: write_ts, VALID_TO: table.spec.open_end}
    current_df = df.withColumns(
        {
            name: F.when(is_match, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
    return table.with_current(current_df).append_history(
        _close_versions(table, df.filter(is_match), write_ts)
    )


def _require_assignable(table: VersionedTable, columns: Iterable[str]) -> None:
    if invalid_columns := [name for name in columns if name not in table.data_columns]:
        raise SchemaError(
            f"cannot assign {invalid_columns}: key, period, computed and unknown columns take no values"
        )


def _open_versions(table: VersionedTable, df: DataFrame, write_ts: Column) -> DataFrame:
    df = table.conformed(df)
    values = {
        name: enforce_constraints(table.spec, name, F.col(name))
        for name in (*table.key, *table.data_columns)
    }
    return df.withColumns(
        values | {VALID_FROM: write_ts, VALID_TO: table.spec.open_end}
    )


def _close_versions(
    table: VersionedTable, df: DataFrame, write_ts: Column
) -> DataFrame:
    """Close the rows in ``df``. As in ``enforce_constraints``, the check is lazy and fails on save."""
    if not table.guarded:
        return df.withColumn(VALID_TO, write_ts)
    out_of_order_error = F.raise_error(
        "a write cannot precede the start of a row that it closes"
    )
    valid_to = F.when(F.col(VALID_FROM) > write_ts, out_of_order_error).otherwise(
        write_ts
    )
    return df.filter(F.col(VALID_FROM) != write_ts).withColumn(VALID_TO, valid_to)


def _prepare_for_insert(
    table: VersionedTable, df: DataFrame, write_ts: Column
) -> VersionedTable:
    """Check that no new key has history after ``write_ts``, then advance the identity."""
    if table.guarded and not table.history_data.is_blank:
        later_history_df = table.history_data.ending_within(write_ts, None)
        later_history_df = later_history_df.filter(
            (F.col(VALID_TO) > write_ts) & is_closed(VALID_TO)
        ).select(*table.key)
        if conflicts := collect_examples(
            later_history_df.distinct().join(df, table.key, "left_semi")
        ):
            raise ConsistencyError(
                f"an insert cannot precede the history of {conflicts[0].asDict()}"
            )
    return advance_identity(table, df)
