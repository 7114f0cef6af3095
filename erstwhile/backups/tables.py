"""Back up a versioned table as one unit: current rows, history and spec.

Every backup stores row versions with their ``is_current`` flag. Diff and log backups store a
multiset diff (see ``multisets``), so purges are ordinary changes and history needs no key. When
columns are retyped, dropped or added, the backup records ``schema_steps`` and compares rows after
applying them. The chain stays intact, and each restore point keeps its original schema.

Stored partitions are immutable, and each backup records the list of history partitions. A diff or
log backup of a saved table therefore compares only current rows, new partitions and rewritten
years. Likewise, a restore looks for removed rows only among current rows and the history years
that had deletions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import chain, pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.backups.chain import BackupEntry, BaseBackupChain
from erstwhile.backups.fingerprints import (
    Fingerprint,
    fingerprint,
    find_fingerprint_errors,
    key_errors,
)
from erstwhile.backups.schema_steps import (
    SchemaChange,
    apply_schema_changes,
    schema_steps,
)
from erstwhile.columns import IS_CURRENT, VALID_TO
from erstwhile.functions.checksums import checksum, row_crc
from erstwhile.operators.consistency import find_period_violations
from erstwhile.operators.multisets import COPIES, multiset_diff, apply_multiset_diff
from erstwhile.operators.rows import union_all, union_with_label
from erstwhile.plans.rules import DIFF, FULL, LOG
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.layouts import END_PARTITION
from erstwhile.spec import TableSpec
from erstwhile.table import VersionedTable

# Log backup column: the position of the backup that precedes the change.
_AFTER_COL = "_after"
_HISTORY_PARTITIONS_KEY = "history_partitions"
_SCHEMA_STEPS_KEY = "schema_steps"
_THINNED_YEARS_KEY = "thinned_years"


class _ChangeSet(NamedTuple):
    """The changes ``after`` a backup position: schema changes followed by a row-level diff."""

    after: int
    steps: list[SchemaChange]
    rows: DataFrame

    @classmethod
    def between(
        cls, base: BackupEntry, old_df: DataFrame, new_df: DataFrame
    ) -> _ChangeSet:
        steps = schema_steps(old_df, new_df.schema)
        partition_cols = [F.col(IS_CURRENT), F.col(VALID_TO).cast("date")]
        return cls(
            base.to_seq,
            steps,
            multiset_diff(apply_schema_changes(old_df, steps), new_df, partition_cols),
        )


class BaseTableBackupChain(BaseBackupChain):
    """Base class for chains whose full and diff backups store a versioned table."""

    def take_full(
        self, name: str, table: VersionedTable, at: datetime, copy_only: bool = False
    ) -> BackupEntry:
        """Back up all row versions. A copy-only full backup is never used as a diff base."""
        return self.exports.get(name) or self._full(name, table, at, copy_only)

    def take_diff(self, name: str, table: VersionedTable, at: datetime) -> BackupEntry:
        """Back up the net changes since ``diff_base``; diffs are cumulative, not incremental."""
        return self.exports.get(name) or self._diff(name, table, at)

    def restore_full(self, name: str) -> VersionedTable:
        """Restore the table from the named full backup."""
        (full_backup,) = self._snapshots(self.plan([name]).applied)
        return self._table_at(full_backup)

    def _full(
        self,
        name: str,
        table: VersionedTable,
        at: datetime,
        copy_only: bool,
        **extra_notes: Any,
    ) -> BackupEntry:
        notes = _get_table_metadata(table) | extra_notes
        return self._export(name, FULL, table.versions(), at, copy_only, None, **notes)

    def _diff(
        self, name: str, table: VersionedTable, at: datetime, **extra_notes: Any
    ) -> BackupEntry:
        base = self.diff_base()
        changes = self._changes_since(base, table)
        notes = _after(base, [changes], changes.rows, table) | extra_notes
        return self._export(name, DIFF, changes.rows, at, False, base, **notes)

    def _changes_since(self, backup: BackupEntry, table: VersionedTable) -> _ChangeSet:
        old_df = self._versions_at(backup)
        old_partitions = backup.notes[_HISTORY_PARTITIONS_KEY]
        history = table.history_data
        partitions = history.partitions()
        rewritten_years = (
            None
            if old_partitions is None
            else _get_partition_years(
                set(old_partitions) - {p.write for p in partitions}
            )
        )
        if rewritten_years is None:
            return _ChangeSet.between(backup, old_df, table.versions())
        history_to_compare = replace(
            history,
            folders=tuple(p for p in partitions if p.write not in old_partitions),
        )
        if rewritten_years:
            unchanged = tuple(p for p in partitions if p.write in old_partitions)
            unchanged = replace(history.emptied(), folders=unchanged).with_helpers(
                END_PARTITION
            )
            history_to_compare = history_to_compare.append(
                unchanged.filter(F.year(END_PARTITION).isin(rewritten_years))
            )
        new_df = replace(table, history_data=history_to_compare).versions()
        return _ChangeSet.between(
            backup, old_df.filter(_is_current_or_ended_in(rewritten_years)), new_df
        )

    def _table_at(self, backup: BackupEntry) -> VersionedTable:
        return _to_versioned_table(self._versions_at(backup), backup)

    def _versions_at(self, backup: BackupEntry) -> DataFrame:
        """Reconstruct the row versions as of ``backup`` from the backups it depends on."""
        backups_by_position = {entry.to_seq: entry for entry in self.exports.values()}
        applied = [backup]
        while applied[0].kind != FULL:
            applied.insert(
                0, backups_by_position[applied[0].base_id or applied[0].to_seq - 1]
            )
        return self._versions(applied)

    def _versions(self, applied: Sequence[BackupEntry]) -> DataFrame:
        """Migrate all backups to the latest schema, then apply the combined diff in one pass."""
        dfs = [self.read(self._snapshots(applied)[0].name)]
        for previous, backup in pairwise(applied):
            steps = [
                step
                for after, *step in backup.notes.get(_SCHEMA_STEPS_KEY, ())
                if after >= previous.to_seq
            ]
            changes = self.read(backup.name)
            if backup.kind == LOG:
                changes = changes.filter(F.col(_AFTER_COL) >= previous.to_seq).drop(
                    _AFTER_COL
                )
            dfs = [*(apply_schema_changes(df, steps) for df in dfs), changes]
        full_df, *change_dfs = dfs
        if not change_dfs:
            return full_df
        full_df = full_df.select(*change_dfs[-1].drop(COPIES).columns)
        deletion_years = [
            backup.notes.get(_THINNED_YEARS_KEY) for backup in applied[1:]
        ]
        may_be_deleted = (
            F.lit(True)
            if None in deletion_years
            else _is_current_or_ended_in([*chain(*deletion_years)])
        )
        return full_df.filter(~may_be_deleted).union(
            apply_multiset_diff(full_df.filter(may_be_deleted), union_all(change_dfs))
        )


class TableBackupChain(BaseTableBackupChain):
    """A chain whose full, diff and log backups are all computed from the table itself."""

    def take_log(
        self, name: str, table: VersionedTable, at: datetime, copy_only: bool = False
    ) -> BackupEntry:
        """Back up the changes since the last regular log, split at each intermediate backup."""
        if name in self.exports:
            return self.exports[name]
        entries = self._log_entries()
        change_sets = [*map(self._changes_between, entries, entries[1:])]
        change_sets.append(self._changes_since(entries[-1], table))
        diffs_by_position = {}
        for after, steps, rows in change_sets:
            diffs_by_position = {
                position: apply_schema_changes(df, steps)
                for position, df in diffs_by_position.items()
            }
            diffs_by_position[after] = rows
        rows = union_with_label(_AFTER_COL, diffs_by_position).select(
            _AFTER_COL, *change_sets[-1].rows.columns
        )
        notes = _after(entries[0], change_sets, rows, table)
        return self._export(name, LOG, rows, at, copy_only, entries[0], **notes)

    def restore(self, applied: Sequence[BackupEntry]) -> VersionedTable:
        """Restore the table from a plan's applied backups, using the last backup's spec."""
        return _to_versioned_table(self._versions(applied), applied[-1])

    def restore_errors(
        self, table: VersionedTable, applied: Sequence[BackupEntry]
    ) -> DataFrame:
        """Return ``find_table_errors`` plus any row count or checksum mismatch with the backup."""
        expected = _get_table_fingerprint(applied[-1])
        return find_table_errors(table).union(
            find_fingerprint_errors(table.versions(), expected)
        )

    def _changes_between(self, earlier: BackupEntry, later: BackupEntry) -> _ChangeSet:
        old_partitions, new_partitions = (
            backup.notes[_HISTORY_PARTITIONS_KEY] for backup in (earlier, later)
        )
        years = (
            None
            if old_partitions is None or new_partitions is None
            else _get_partition_years(set(old_partitions) ^ set(new_partitions))
        )
        row_filter = F.lit(True) if years is None else _is_current_or_ended_in(years)
        snapshots = (
            self._versions_at(backup).filter(row_filter) for backup in (earlier, later)
        )
        return _ChangeSet.between(earlier, *snapshots)


def find_table_errors(table: VersionedTable) -> DataFrame:
    """Count the ``occurrences`` of each key or period ``problem``; empty for a valid table."""
    period_errors = find_period_violations(table).groupBy("violation").count()
    return key_errors(table.current, table.key).union(period_errors)


def _get_table_metadata(table: VersionedTable) -> dict[str, Any]:
    history = table.history_data
    is_stored = history.unsaved is None and all(
        folder.grain for folder in history.folders
    )
    partitions = [p.write for p in history.partitions()] if is_stored else None
    return {
        "spec": table.spec.to_dict(),
        "versioned": table.versioned,
        _HISTORY_PARTITIONS_KEY: partitions,
    }


def _after(
    base: BackupEntry,
    change_sets: Sequence[_ChangeSet],
    diff_df: DataFrame,
    table: VersionedTable,
) -> dict[str, Any]:
    """Build metadata for a diff or log backup, where ``table`` differs from ``base`` by ``diff_df``."""
    steps = [
        (change_set.after, *step)
        for change_set in change_sets
        for step in change_set.steps
    ]
    crc = row_crc(table.versions().schema) * F.col(COPIES)
    deletion_years = F.collect_set(
        F.when((F.col(COPIES) < 0) & ~F.col(IS_CURRENT), F.year(VALID_TO))
    )
    *deltas, years = diff_df.agg(
        F.zeroifnull(F.sum(COPIES)), checksum(crc), deletion_years
    ).first()
    if steps:
        new_fingerprint = fingerprint(table.versions())
    else:
        new_fingerprint = [
            previous + int(delta)
            for previous, delta in zip(_get_table_fingerprint(base), deltas)
        ]
    return {
        **_get_table_metadata(table),
        "fingerprint": new_fingerprint,
        _SCHEMA_STEPS_KEY: steps,
        _THINNED_YEARS_KEY: sorted(years),
    }


def _get_table_fingerprint(backup: BackupEntry) -> Fingerprint:
    return Fingerprint(
        *backup.notes.get("fingerprint", (backup.row_count, backup.checksum))
    )


def _get_partition_years(partitions: Iterable[str]) -> list[int] | None:
    """Return the end-date years of the partitions, or None if any has no end date in its name."""
    end_dates = [name.partition(f"{END_PARTITION}=")[2] for name in partitions]
    return (
        sorted({int(end_date[:4]) for end_date in end_dates})
        if all(end_dates)
        else None
    )


def _is_current_or_ended_in(years: list[int]) -> Column:
    return F.col(IS_CURRENT) | F.col(VALID_TO).isNull() | F.year(VALID_TO).isin(years)


def _to_versioned_table(versions: DataFrame, backup: BackupEntry) -> VersionedTable:
    is_current = F.col(IS_CURRENT)
    datasets = (
        Dataset.of(versions.filter(condition).drop(IS_CURRENT))
        for condition in (is_current, ~is_current)
    )
    spec = TableSpec.from_dict(backup.notes["spec"])
    return VersionedTable(spec, *datasets, backup.notes["versioned"])
