"""Validate change data capture (CDC) feeds, apply them as versions, and build snapshots from them.

A change has its table's key and data columns, holding the full after-image of the row, plus
``op``, ``changed_at`` (event time), ``change_seq`` (arrival sequence number) and, where arrival
time matters, ``received_at``. Rows with the same ``change_seq`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.columns import (
    CHANGE_SEQ,
    CHANGED_AT,
    DELETE,
    INSERT,
    OP,
    PERIOD,
    REASON,
    RECEIVED_AT,
    VALID_FROM,
    VALID_TO,
    WRITES,
)
from erstwhile.functions.logic import first_matching_label, holds
from erstwhile.functions.time import Instant, instant, is_closed, truncate
from erstwhile.operators.buckets import prune_buckets_by_keys, restore_pruned_buckets
from erstwhile.operators.constraints import (
    NO_KEY,
    has_null_key,
    get_valid_rows,
    refused,
    value_violation_reason,
)
from erstwhile.operators.identities import advance_identity
from erstwhile.operators.joins import MAX_BROADCAST_KEYS
from erstwhile.operators.ordering import OrderedRows, running_max, running_min
from erstwhile.operators.rows import distinct_rows, latest_per_key, union_all
from erstwhile.operators.sieves import BloomFilter
from erstwhile.sources.workspace import checkpoint
from erstwhile.spec import TableSpec
from erstwhile.table import VersionedTable

BAD_OP = "bad_op"
LATE = "late"
OVERTAKEN = "overtaken"


def unusable(key: Sequence[str]) -> Column:
    """Return ``no_key`` or ``bad_op`` for a malformed change, otherwise null."""
    return first_matching_label(
        {NO_KEY: has_null_key(key), BAD_OP: ~holds(F.col(OP).isin(*WRITES))}
    )


def invalid(spec: TableSpec) -> Column:
    """Return why a change is malformed or an upsert violates a column constraint, or null."""
    return F.coalesce(
        unusable(spec.key), F.when(F.col(OP) != DELETE, value_violation_reason(spec))
    )


def filter_valid_changes(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return changes with a non-null key and a known ``op``, without deduplicating."""
    return feed.filter(~has_null_key(key) & F.col(OP).isin(*WRITES))


def deletions(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a tombstone (key and ``changed_at``) for each delete."""
    return changes.filter(F.col(OP) == DELETE).select(*key, CHANGED_AT)


def get_last_history_writes(table: VersionedTable) -> DataFrame:
    """Return each key and the ``changed_at`` of its latest write recorded in history."""
    closed = table.history.filter(is_closed(VALID_TO))
    return closed.groupBy(*table.key).agg(F.max(VALID_TO).alias(CHANGED_AT))


def apply_changes(
    table: VersionedTable,
    changes: DataFrame,
    tombstones: DataFrame | None = None,
    in_arrival_order: bool = False,
    as_given: bool = False,
    never_late: bool = False,
) -> tuple[VersionedTable, DataFrame]:
    """Apply any number of changes in a single shuffle, regardless of input row order.

    Among changes with the same key and timestamp, the last to arrive wins, so no zero-duration
    version is created.

    Returns the table and the deduplicated changes with their rejection ``reason``, if any: a
    reason already set on the input, one reported by ``invalid``, or ``late`` if the change
    predates the latest write to its key, since a key's timestamps must not decrease.

    Args:
        tombstones: The table's ``deletions``, if the caller tracks them. They avoid a history scan
            for the latest write to each deleted key, and also cover deletes of nonexistent rows.
        in_arrival_order: Evaluate changes as if processed one at a time, so a change is also late
            if an earlier arrival has a later timestamp. This makes the result independent of
            batch boundaries.
        as_given: Ignore the table's column constraints and precision. By default, constraints
            are enforced and timestamps are truncated to the table's precision.
        never_late: The caller guarantees that no change predates a delete of its key, as in a log.
            Skips scanning history and ``tombstones`` and, if there are few changes, excludes
            unaffected current rows from the shuffle.
    """
    table.require_versioning("apply changes", on=True)
    existing_reason = F.col(REASON) if REASON in changes.columns else F.lit(None)
    violation = unusable(table.key) if as_given else invalid(table.spec)
    changes = table.conformed(changes).withColumn(
        REASON, F.coalesce(existing_reason, violation)
    )
    if not as_given:
        changes = changes.withColumn(
            CHANGED_AT, truncate(CHANGED_AT, table.spec.precision)
        )
    table, pruned_buckets = prune_buckets_by_keys(table, get_valid_rows(changes))
    if never_late:
        key_states, unaffected = _current_key_states(table, get_valid_rows(changes))
    else:
        key_states = _key_states(
            table, get_last_history_writes(table) if tombstones is None else tombstones
        )
        unaffected = None
    apply_order = F.col(CHANGE_SEQ) if in_arrival_order else F.lit(0)
    timeline = checkpoint(_build_timeline(key_states, changes, table.key, apply_order))

    new_version = F.struct(
        *[f"_change.{name}" for name in table.data_columns],
        F.col(CHANGED_AT).alias(VALID_FROM),
        table.spec.open_end.alias(VALID_TO),
    )
    is_valid_upsert = F.col(REASON).isNull() & (F.col("_change")[OP] != DELETE)
    versions = (
        timeline.withColumn(
            "_version", F.when(is_valid_upsert, new_version).otherwise(F.col("_live"))
        )
        .filter(F.col("_version").isNotNull())
        .select(*table.key, "_next_write", "_version.*")
    )
    if unaffected is not None:
        versions = union_all([versions, unaffected])
    next_write = F.col("_next_write")
    closed = versions.filter(next_write > F.col(VALID_FROM)).withColumn(
        VALID_TO, next_write
    )
    table = advance_identity(table, versions)
    table = table.with_current(versions.filter(next_write.isNull())).append_history(
        closed
    )
    evaluated = timeline.filter(F.col("_change").isNotNull()).select("*", "_change.*")
    outcomes = evaluated.select(*changes.columns).union(distinct_rows(refused(changes)))
    return restore_pruned_buckets(table, pruned_buckets), outcomes


def apply_batch(
    table: VersionedTable,
    changes: DataFrame,
    tombstones: DataFrame,
    row_count: int,
    as_given: bool = False,
    buckets: set[int] | None = None,
) -> tuple[VersionedTable, DataFrame]:
    """Run ``apply_changes`` in arrival order on a batch of at most ``row_count`` rows.

    The keys of a small batch are broadcast to exclude unaffected keys from the window.
    Pass the affected ``buckets`` if they are known.
    """
    if row_count > MAX_BROADCAST_KEYS:
        return apply_changes(table, changes, tombstones, True, as_given)
    table, pruned_buckets = prune_buckets_by_keys(
        advance_identity(table), changes, buckets
    )
    batch_keys = F.broadcast(changes.select(*table.key))
    affected = table.with_current(
        table.current.join(batch_keys, table.key, "left_semi")
    )
    tombstones = tombstones.join(batch_keys, table.key, "left_semi")
    updated, outcomes = apply_changes(affected, changes, tombstones, True, as_given)
    unaffected = table.current.join(batch_keys, table.key, "left_anti")
    return (
        restore_pruned_buckets(updated.append_current(unaffected), pruned_buckets),
        outcomes,
    )


def state_as_of(changes: DataFrame, spec: TableSpec, at: Instant) -> DataFrame:
    """Return each existing key's latest valid change as of ``at``, with its validity period.

    Uses a single aggregation and builds no versions.
    """
    has_occurred = F.col(CHANGED_AT) <= instant(at)
    change = F.struct(*[name for name in changes.columns if name not in spec.key])
    last_change = F.max_by(
        change, F.when(has_occurred, F.struct(CHANGED_AT, CHANGE_SEQ))
    )
    next_changed_at = F.min(F.when(~has_occurred, F.col(CHANGED_AT)))
    return (
        changes.groupBy(*spec.key)
        .agg(
            last_change.alias("_last"),
            F.coalesce(next_changed_at, spec.open_end).alias(VALID_TO),
        )
        .select(
            *spec.key, "_last.*", F.col("_last")[CHANGED_AT].alias(VALID_FROM), VALID_TO
        )
        .filter(F.col(OP) != DELETE)
    )


def build_received_snapshots(
    initial_df: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    timestamps: Iterable[datetime],
) -> dict[datetime, DataFrame]:
    """Return a snapshot of the unversioned table ``initial_df`` at each timestamp.

    Each snapshot applies the valid changes received before its timestamp. The feed is read once
    and reduced to the latest change per key between consecutive timestamps, so the window has at
    most one row per key and timestamp.
    """
    timestamps = sorted(set(timestamps))
    first_snapshot = sum(
        (F.col(RECEIVED_AT) >= instant(at)).cast("int") for at in timestamps
    )
    received = changes.filter(F.col(RECEIVED_AT) < instant(timestamps[-1]))
    writes = union_all(
        [
            initial_df.withColumns({OP: F.lit(INSERT), "_since": F.lit(0)}),
            received.select(
                *initial_df.columns, OP, CHANGE_SEQ, first_snapshot.alias("_since")
            ),
        ]
    )
    window = Window.partitionBy(*key).orderBy(F.desc(CHANGE_SEQ))
    superseded_in = F.min("_since").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshot_rows = checkpoint(
        latest_per_key(writes, [*key, "_since"], [CHANGE_SEQ])
        .withColumn("_until", F.coalesce(superseded_in, F.lit(len(timestamps))))
        .filter((F.col(OP) != DELETE) & (F.col("_since") < F.col("_until")))
    )
    return {
        at: snapshot_rows.filter((F.col("_since") <= i) & (F.col("_until") > i)).select(
            *initial_df.columns
        )
        for i, at in enumerate(timestamps)
    }


def flag_out_of_order_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate changes and set ``overtaken`` on those that would overwrite a newer change.

    A change is flagged if it was received after one with the same key and a higher ``change_seq``.
    """
    dedup_agg = F.any_value(F.struct(*changes.columns))
    arrivals = OrderedRows.grouped(
        changes, key, [RECEIVED_AT, CHANGE_SEQ], _change=dedup_agg
    )
    with_max_seq = arrivals.before(_newest=running_max(CHANGE_SEQ)).rows
    return with_max_seq.select(
        "_change.*", holds(F.col("_newest") > F.col(CHANGE_SEQ)).alias(OVERTAKEN)
    )


def _get_live_rows(table: VersionedTable) -> DataFrame:
    current_row = F.struct(*table.data_columns, *PERIOD).alias("_live")
    return table.current.select(
        *table.key, F.col(VALID_FROM).alias(CHANGED_AT), current_row
    )


def _current_key_states(
    table: VersionedTable, changes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``_key_states`` from current rows only, plus any rows excluded as unaffected.

    Rows are aggregated only if there are duplicate keys.
    """
    rows_per_key = table.current.groupBy(*table.key).agg(F.count("*").alias("_rows"))
    key_count, row_count = rows_per_key.agg(
        F.count("*"), F.zeroifnull(F.sum("_rows"))
    ).first()
    if key_count < row_count:
        return _key_states(table), None
    if changes.count() >= key_count:
        return _get_live_rows(table), None
    candidates, unaffected = BloomFilter.of(changes, F.xxhash64(*table.key)).split(
        table.current
    )
    return _get_live_rows(table.with_current(candidates)), unaffected


def _key_states(table: VersionedTable, *tombstones: DataFrame) -> DataFrame:
    """Return one row per key with its latest ``changed_at`` and current row (``_live``), if any."""
    return (
        union_all([_get_live_rows(table), *tombstones])
        .groupBy(*table.key)
        .agg(
            F.max(CHANGED_AT).alias(CHANGED_AT),
            F.any_value("_live", True).alias("_live"),
        )
    )


def _build_timeline(
    key_states: DataFrame, changes: DataFrame, key: list[str], apply_order: Column
) -> DataFrame:
    """Union key states and deduplicated changes, adding ``_next_write`` and a ``reason`` if late.

    Writes are applied in ``apply_order``; the existing state has a null order and comes first.
    For each change, find the first row to be applied among those later in event time. If that row
    is applied before the change, the change is late. Otherwise it is the next accepted write.
    """
    order_by = [CHANGED_AT, CHANGE_SEQ]
    payload = F.struct(
        *[name for name in changes.columns if name not in (*key, *order_by, REASON)]
    )
    writes = get_valid_rows(changes).select(*key, *order_by, payload.alias("_change"))
    dedup_aggs = {name: F.any_value(name) for name in ("_change", "_live")}
    sort_key = F.struct(
        F.when(F.col(CHANGE_SEQ).isNotNull(), apply_order).alias("turn"), CHANGED_AT
    )
    return (
        OrderedRows.grouped(
            union_all([key_states, writes]),
            key,
            order_by,
            measure=changes,
            **dedup_aggs,
        )
        .after(_next=running_min(sort_key))
        .rows.withColumn(REASON, F.when(F.col("_next") < sort_key, LATE))
        .withColumn("_next_write", F.col("_next")[CHANGED_AT])
        .drop("_next")
    )
