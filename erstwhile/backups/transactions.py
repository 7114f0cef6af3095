"""Build the transaction log of a versioned table and resolve which changes can be applied.

The log records each change at its event time and each commit at its commit time, so a transaction
may span backups or never end. A change is ready once it has committed and no earlier change to its
key is still uncommitted. All other changes are pending: a committed change must wait for an earlier
uncommitted one, which would otherwise be inserted in the middle of the key's history.

Open transactions are identified from IDs and timestamps alone, and full change rows are then
filtered without a shuffle. Records are therefore scanned several times and should be cheap to read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import (
    CHANGE_SEQ,
    CHANGED_AT,
    COMMIT,
    IS_CURRENT,
    OP,
    PERIOD,
    RECEIVED_AT,
    TXN_ID,
    VALID_FROM,
    VALID_TO,
)
from erstwhile.errors import BackupError
from erstwhile.functions.logic import holds
from erstwhile.functions.time import instant, is_closed
from erstwhile.operators.feed import apply_changes
from erstwhile.operators.joins import sparse_join, splittable_join
from erstwhile.operators.rows import distinct_rows, collect_examples, union_all
from erstwhile.operators.sieves import BloomFilter
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable

IS_COMMITTED = "is_committed"
COMMITTED_AT = "committed_at"
CHANGE_COUNT = "change_count"

_TRANSACTION_COL = "_transaction"
_BARRIER_COL = "_barrier"


class ResolvedChanges(NamedTuple):
    """The changes that are ``ready`` to be applied, and those still ``pending``."""

    ready: DataFrame
    pending: DataFrame


def transaction_log(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Build a log of deduplicated, valid changes newer than their key's watermark, plus commits.

    A key's watermark is its latest period bound in the table. A transaction commits once its last
    change has been made and received; a change without a ``txn_id`` is its own transaction. Each
    commit record has the commit time in ``changed_at`` and the number of changes in ``change_count``.

    Only potentially duplicate or stale changes are shuffled as full rows. The rest are not
    materialized: the result reads them from the feed, which should be persisted and must not change.
    """
    bounds = [F.when(is_closed(bound), F.col(bound)) for bound in PERIOD]
    watermarks = (
        table.versions()
        .groupBy(*table.key)
        .agg(F.max(F.greatest(*bounds)).alias("_known"))
    )
    watermarks = checkpoint(watermarks)
    is_stale = holds(F.col(CHANGED_AT) <= F.col("_known"))
    possibly_stale = changes.filter(
        F.col(CHANGED_AT) <= watermarks.agg(F.max("_known")).scalar()
    )
    stale_candidates = splittable_join(
        possibly_stale.select(*table.key, CHANGED_AT, CHANGE_SEQ), watermarks, table.key
    )
    duplicates = changes.groupBy(CHANGE_SEQ).count().filter(F.col("count") > 1)
    suspect_seqs = union_all(
        df.select(CHANGE_SEQ) for df in (stale_candidates.filter(is_stale), duplicates)
    )
    suspect_changes, clean_changes = BloomFilter.of(
        suspect_seqs, F.xxhash64(CHANGE_SEQ)
    ).split(changes)
    deduplicated = splittable_join(
        distinct_rows(suspect_changes), watermarks, table.key, "left"
    )
    new_changes = checkpoint(deduplicated.filter(~is_stale).drop("_known")).unionByName(
        clean_changes
    )

    committed_at = F.max(F.greatest(CHANGED_AT, RECEIVED_AT)).alias(CHANGED_AT)
    commits = new_changes.groupBy(_transaction()).agg(
        committed_at, F.count("*").alias(CHANGE_COUNT)
    )
    commits = commits.select(
        f"{_TRANSACTION_COL}.*", CHANGED_AT, CHANGE_COUNT, F.lit(COMMIT).alias(OP)
    )
    return union_all([new_changes, checkpoint(commits)])


def get_commit_records(records: DataFrame) -> DataFrame:
    """Return ``txn_id``, ``committed_at`` and ``change_count`` for each committed transaction."""
    commits = records.filter(F.col(OP) == COMMIT)
    return commits.select(TXN_ID, F.col(CHANGED_AT).alias(COMMITTED_AT), CHANGE_COUNT)


def get_committed_state(
    table: VersionedTable,
    records: DataFrame,
    at: datetime,
    pending: DataFrame | None = None,
) -> VersionedTable:
    """Return the table with all transactions committed before ``at`` applied.

    If ``records`` start partway through the log, pass the changes ``pending`` at that position.
    """
    changes, _ = _with_commit_status(
        pending, records.filter(F.col(CHANGED_AT) < instant(at))
    )
    return roll_forward(table, changes.filter(IS_COMMITTED))


def resolve_pending_changes(
    pending: DataFrame | None, records: DataFrame, key_cols: Sequence[str]
) -> ResolvedChanges:
    """Split the previously ``pending`` changes and subsequent ``records`` into ready and pending.

    Raises ``BackupError`` if a committed transaction has a missing or duplicate change.
    """
    changes, mismatched_txns = _with_commit_status(pending, records)
    if examples := collect_examples(mismatched_txns):
        raise BackupError(
            f"the backups do not hold all of transaction {examples[0][0].asDict()}"
        )
    barriers = (
        changes.filter(~F.col(IS_COMMITTED)).groupBy(*key_cols).agg(_min_changed_at())
    )
    changes = sparse_join(changes, checkpoint(barriers), key_cols)
    is_blocked = holds(F.col(CHANGED_AT) >= F.col(_BARRIER_COL))
    return ResolvedChanges(
        *(
            changes.filter(condition).drop(_BARRIER_COL)
            for condition in (~is_blocked, is_blocked)
        )
    )


def roll_forward(table: VersionedTable, changes: DataFrame) -> VersionedTable:
    """Apply logged changes. They never arrive late, so history is not scanned for deleted keys."""
    unused_cols = [
        c for c in (TXN_ID, RECEIVED_AT, IS_COMMITTED) if c not in table.schema.names
    ]
    return apply_changes(
        table, changes.drop(*unused_cols), as_given=True, never_late=True
    )[0]


def undo_pending_changes(table: VersionedTable, pending: DataFrame) -> VersionedTable:
    """Revert the committed changes that are still ``pending``, so they can be reapplied later.

    For each affected key, drop the versions starting at or after its first pending change and
    reopen the version closed since then. Versions of other keys are unchanged.
    """
    barriers = pending.groupBy(*table.key).agg(
        _min_changed_at(), F.bool_or(IS_COMMITTED).alias("_any")
    )
    barriers = checkpoint(barriers.filter("_any").drop("_any"))
    if barriers.isEmpty():
        return table

    def is_at_or_after_barrier(bound: str) -> Column:
        return holds(is_closed(bound) & (F.col(bound) >= F.col(_BARRIER_COL)))

    versions = sparse_join(table.versions(), barriers, table.key)
    should_reopen = is_at_or_after_barrier(VALID_TO)
    versions = versions.filter(~is_at_or_after_barrier(VALID_FROM)).withColumns(
        {
            VALID_TO: F.when(should_reopen, table.spec.open_end).otherwise(
                F.col(VALID_TO)
            ),
            IS_CURRENT: F.col(IS_CURRENT) | should_reopen,
        }
    )
    table = table.with_versions(versions)
    return table.with_current(checkpoint(table.current))


def get_open_transactions(pending: DataFrame) -> DataFrame:
    """Return the uncommitted transactions with their number of ``changes``."""
    change_counts = pending.filter(~F.col(IS_COMMITTED)).groupBy(_transaction()).count()
    return change_counts.select(
        f"{_TRANSACTION_COL}.*", F.col("count").alias("changes")
    )


def _with_commit_status(
    pending: DataFrame | None, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pending and newly logged changes with an updated ``is_committed`` flag.

    Also return the committed transactions whose number of changes does not match ``change_count``.
    """
    is_commit = F.col(OP) == COMMIT
    changes = (
        records.filter(~is_commit)
        .drop(CHANGE_COUNT)
        .withColumn(IS_COMMITTED, F.lit(False))
    )
    if pending is not None:
        changes = changes.unionByName(pending)
    commits = records.filter(is_commit).select(_transaction(), CHANGE_COUNT)
    entries = union_all([commits, changes.select(_transaction(), IS_COMMITTED)])
    entries = entries.select(f"{_TRANSACTION_COL}.*", CHANGE_COUNT, IS_COMMITTED)
    commit_count = F.count_if(F.col(IS_COMMITTED).isNull())
    txn_status = entries.groupBy(TXN_ID, CHANGE_SEQ).agg(
        ((commit_count == 0) & ~F.bool_and(IS_COMMITTED)).alias("_open"),
        (F.max(CHANGE_COUNT) != F.count(IS_COMMITTED) * commit_count).alias("_torn"),
    )
    flagged_txns = checkpoint(
        txn_status.filter("_open or _torn").select(_transaction(), "_open", "_torn")
    )
    open_txns = flagged_txns.filter("_open").drop("_torn")
    joined = sparse_join(
        changes.select("*", _transaction()), open_txns, [_TRANSACTION_COL]
    )
    joined = joined.withColumn(
        IS_COMMITTED, F.col(IS_COMMITTED) | F.col("_open").isNull()
    )
    return joined.drop(_TRANSACTION_COL, "_open"), flagged_txns.filter("_torn").select(
        _TRANSACTION_COL
    )


def _min_changed_at() -> Column:
    return F.min(CHANGED_AT).alias(_BARRIER_COL)


def _transaction() -> Column:
    autocommit_seq = F.when(F.col(TXN_ID).isNull(), F.col(CHANGE_SEQ))
    return F.struct(TXN_ID, autocommit_seq.alias(CHANGE_SEQ)).alias(_TRANSACTION_COL)
