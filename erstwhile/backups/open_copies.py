"""Online backups with in-flight transactions, and standby restores that accept further logs.

Every backup records its position in the transaction log. A full or diff backup stores the committed
table along with the pending changes (see ``transactions``). A restore can therefore start partway
through a log: it skips records before its position and still has the earlier changes of every
transaction that commits later. The restore stays open until the last log has been applied, and
recovery then rolls back uncommitted transactions.

A restore can also stop partway through a log. The standby can then be read, resumed from the same
log, or recovered to that point in time, for example just before an incident.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erstwhile.backups import transactions
from erstwhile.backups.chain import BackupEntry
from erstwhile.backups.schema_steps import (
    SchemaChange,
    apply_schema_changes,
    schema_steps,
)
from erstwhile.backups.tables import BaseTableBackupChain, find_table_errors
from erstwhile.columns import CHANGED_AT
from erstwhile.errors import BackupError
from erstwhile.functions.time import instant, to_utc
from erstwhile.operators.rows import union_all
from erstwhile.plans.rules import CLOSED, FULL, LOG, MISSING, OK, WRONG_BASE
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.table_store import TableStore
from erstwhile.spec import TableSpec
from erstwhile.table import VersionedTable

PENDING = "pending"
ROLLED_BACK = "rolled_back"
ERRORS = "errors"

# Backup metadata key: the exclusive timestamp up to which the backup covers the log, if any.
LOGGED_UNTIL = "logged_until"

# Standby metadata key: the timestamp at which the restore stopped partway through a log.
STOPPED_AT = "stopped_at"

_TABLE_COLUMNS_KEY = "table_columns"


class TransactionLogBackupChain(BaseTableBackupChain):
    """Full and diff backups of a versioned table, plus log backups of its ``transaction_log``."""

    def take_full(
        self,
        name: str,
        table: VersionedTable,
        at: datetime,
        copy_only: bool = False,
        records: DataFrame | None = None,
    ) -> BackupEntry:
        """Back up a table that contains exactly the transactions committed before ``at``.

        Pass the log ``records`` if any transaction may be open; a restore fails if it needs a
        change missing from the backup. Without them, the log starts at the first full backup.
        """
        if name in self.exports:
            return self.exports[name]
        return self._full(
            name, table, at, copy_only, **self._position(table, at, records)
        )

    def take_diff(
        self,
        name: str,
        table: VersionedTable,
        at: datetime,
        records: DataFrame | None = None,
    ) -> BackupEntry:
        """Like ``take_full``, but back up only the versions that differ from ``diff_base``."""
        if name in self.exports:
            return self.exports[name]
        return self._diff(name, table, at, **self._position(table, at, records))

    def take_log(
        self,
        name: str,
        records: DataFrame,
        at: datetime,
        copy_only: bool = False,
        table: VersionedTable | None = None,
    ) -> BackupEntry:
        """Back up the records from the last regular log's position up to ``at`` (exclusive).

        If the schema or spec has changed, pass the current ``table`` and records matching its
        schema. The table's rows are not read; a restore replays the same schema change.
        """
        if name in self.exports:
            return self.exports[name]
        previous = self._log_entries()[0]
        new_records = _filter_records_after_backup(previous, records).filter(
            F.col(CHANGED_AT) < instant(at)
        )
        notes = {LOGGED_UNTIL: to_utc(at).isoformat()}
        if table is not None:
            notes |= {
                _TABLE_COLUMNS_KEY: table.schema.jsonValue(),
                "spec": table.spec.to_dict(),
            }
        return self._export(name, LOG, new_records, at, copy_only, previous, **notes)

    def way_to(self, at: datetime, avoid: Collection[str] = ()) -> list[str]:
        """Return the backup names, in restore order, for transactions committed before ``at``.

        To minimize replay, start from the latest full or diff backup whose log chain reaches
        ``at``. Backups in ``avoid`` are excluded, and copy-only backups are used if needed.
        """
        at = to_utc(at)
        candidates = {
            e.backup_id: e for e in self.exports.values() if e.name not in avoid
        }
        logs = [backup for backup in candidates.values() if backup.kind == LOG]
        for start in reversed(candidates.values()):
            sequence = (
                [start]
                if start.kind == FULL
                else [candidates.get(start.base_id), start]
            )
            if None in sequence or to_utc(start.taken_at) > at:
                continue
            while _get_logged_until(sequence[-1]) < at:
                applicable_logs = [
                    log for log in logs if log.status_after(sequence[-1]) == OK
                ]
                if not applicable_logs:
                    break
                sequence.append(
                    max(
                        applicable_logs, key=lambda log: min(_get_logged_until(log), at)
                    )
                )
            if to_utc(sequence[-1].taken_at) >= at:
                return [backup.name for backup in sequence]
        raise BackupError(f"no backups lead to {at}")

    def commits(self) -> DataFrame:
        """Return all commit records in the regular logs, for choosing a restore point."""
        if not (logs := self._regular(LOG)):
            raise BackupError("the chain has no log")
        return union_all(
            transactions.get_commit_records(self.read(log.name)) for log in logs
        )

    def reopened(
        self, snapshot: BackupEntry
    ) -> tuple[VersionedTable, DataFrame | None]:
        """Return a snapshot's table with pending changes undone, and those changes if recorded."""
        table = self._table_at(snapshot)
        if PENDING not in snapshot.attached:
            return table, None
        pending = self.read(snapshot.name, PENDING)
        return transactions.undo_pending_changes(table, pending), pending

    def state_after(
        self, snapshot: BackupEntry, records: DataFrame, at: datetime
    ) -> VersionedTable:
        """Return the state committed before ``at``, replaying only records after ``snapshot``."""
        table, pending = self.reopened(snapshot)
        return transactions.get_committed_state(
            table, _filter_records_after_backup(snapshot, records), at, pending
        )

    def _position(
        self, table: VersionedTable, at: datetime, records: DataFrame | None
    ) -> dict[str, Any]:
        """Return the log position and pending changes to store with a backup.

        The log is read incrementally, from the last backup that recorded its pending changes.
        """
        if records is None:
            return {
                LOGGED_UNTIL: to_utc(at).isoformat() if self._regular(FULL) else None
            }
        pending = None
        records = records.filter(F.col(CHANGED_AT) < instant(at))
        if prior_backups := [
            backup for backup in self.exports.values() if PENDING in backup.attached
        ]:
            pending = self.read(prior_backups[-1].name, PENDING)
            records = _filter_records_after_backup(prior_backups[-1], records)
        pending = transactions.resolve_pending_changes(
            pending, records, table.key
        ).pending
        return {LOGGED_UNTIL: to_utc(at).isoformat(), "attached": {PENDING: pending}}


class StandbyRestore:
    """An incremental restore into ``store``.

    Each operation writes one release, so another process can resume the restore. The table contains
    only resolved changes; the rest are stored in the ``pending`` dataset.
    """

    def __init__(self, store: TableStore, backups: TransactionLogBackupChain) -> None:
        self.store, self._backups = store, backups

    def restore(
        self, full_name: str, *later_names: str, stop_at: datetime | None = None
    ) -> None:
        """Restore the named full backup into an empty store and ``apply`` any later backups."""
        if self.store.release:
            raise BackupError(f"{self.store.path} already holds a table")
        self.apply([full_name, *later_names], stop_at)

    def apply(self, names: Sequence[str], stop_at: datetime | None = None) -> None:
        """Apply a diff backup, log backups, or both on top of the restored full, in order.

        Nothing is applied if any backup has the wrong base, leaves a gap, is stale or comes after
        recovery. With ``stop_at``, only earlier records are applied, and a partially applied log
        can be applied again. A ``stop_at`` before the standby's position is rejected. Schema
        changes have no timestamp, so they take effect at the start of their log.
        """
        steps = self._checked(names)
        snapshots = [step for step in steps[1:] if step.kind != LOG]
        steps = _get_required_steps(steps[len(snapshots) :], stop_at)
        replay_filter, progress = self._stretch(steps, stop_at)
        if snapshots:
            table, pending = self._backups.reopened(snapshots[-1])
        else:
            table = self.store.load()
            pending = self._pending()
        records = []
        for previous, log in pairwise(steps):
            table, schema_changes = _apply_logged_schema(log, table)
            pending = (
                None
                if pending is None
                else apply_schema_changes(pending, schema_changes)
            )
            records = [apply_schema_changes(batch, schema_changes) for batch in records]
            records.append(
                _filter_records_after_backup(
                    previous, self._backups.read(log.name)
                ).filter(replay_filter)
            )
        if records:
            ready, pending = transactions.resolve_pending_changes(
                pending, union_all(records), table.key
            )
            table = transactions.roll_forward(table, ready)
        self._save(table, pending, {**progress, "recovered": False})

    def committed(self) -> VersionedTable:
        """Return the table that recovery would produce now, leaving the standby open."""
        table = self.store.load()
        pending = self._pending()
        if pending is None or self.store.notes["recovered"]:
            return table
        return transactions.roll_forward(
            table, pending.filter(transactions.IS_COMMITTED)
        )

    def recover(self) -> VersionedTable:
        """Finalize the restore, reporting ``rolled_back`` transactions and table ``errors``."""
        table, reports = self.committed(), {}
        if self.store.notes["recovered"]:
            return table
        if (pending := self._pending()) is not None:
            reports[ROLLED_BACK] = transactions.get_open_transactions(pending)
        table = self.store.stage(table)
        reports[ERRORS] = find_table_errors(table)
        return self._save(table, None, {"recovered": True}, **reports)

    def _checked(self, names: Sequence[str]) -> list[BackupEntry | None]:
        """Validate the named backups and return them after the last applied backup (or None)."""
        steps = [self._backups.exports.get(self.store.notes.get("position"))]
        for name in names:
            backup = self._backups.exports.get(name)
            status = backup.status_after(steps[-1]) if backup else MISSING
            if status == OK and backup.kind != LOG and self.store.notes.get(STOPPED_AT):
                status = WRONG_BASE
            status = CLOSED if self.store.notes.get("recovered") else status
            if status != OK:
                raise BackupError(f"{name} cannot be applied: {status}")
            steps.append(backup)
        return steps

    def _stretch(
        self, steps: Sequence[BackupEntry], stop_at: datetime | None
    ) -> tuple[Column, dict[str, Any]]:
        """Return the replay filter for logs after the first step, and the end position metadata."""
        replay_filter = F.lit(True)
        stopped_at = self.store.notes.get(STOPPED_AT)
        start = to_utc(stopped_at) if stopped_at else datetime.min
        end = max(start, _get_logged_until(steps[-1]))
        if stopped_at:
            replay_filter &= F.col(CHANGED_AT) >= instant(start)
        if stop_at:
            if to_utc(stop_at) < max(start, to_utc(steps[0].taken_at)):
                raise BackupError(
                    f"cannot stop at {stop_at}: the copy would be past it"
                )
            end = min(end, to_utc(stop_at))
            replay_filter &= F.col(CHANGED_AT) < instant(stop_at)
        last_complete = [step for step in steps if _get_logged_until(step) <= end][-1]
        new_stopped_at = (
            end.isoformat() if end > _get_logged_until(last_complete) else None
        )
        return replay_filter, {
            "position": last_complete.name,
            STOPPED_AT: new_stopped_at,
        }

    def _pending(self) -> DataFrame | None:
        return self.store.read(PENDING) if PENDING in self.store.datasets else None

    def _save(
        self,
        table: VersionedTable,
        pending: DataFrame | None,
        notes: dict[str, Any],
        **reports: DataFrame,
    ) -> VersionedTable:
        if pending is not None:
            reports[PENDING] = pending
        elif PENDING in self.store.datasets:
            reports[PENDING] = self.store.dataset(PENDING).emptied()
        return self.store.save(table, notes, **reports)


def _apply_logged_schema(
    log: BackupEntry, table: VersionedTable
) -> tuple[VersionedTable, list[SchemaChange]]:
    """Return the table migrated to the log's schema and spec, and the schema changes applied."""
    if _TABLE_COLUMNS_KEY not in log.notes:
        return table, []
    schema = StructType.fromJson(log.notes[_TABLE_COLUMNS_KEY])
    spec = TableSpec.from_dict(log.notes["spec"])
    datasets = table.current_data, table.history_data
    if schema_changes := schema_steps(table.current, schema):
        datasets = (
            Dataset.of(
                apply_schema_changes(ds.rows, schema_changes).select(*schema.names)
            )
            for ds in datasets
        )
    return VersionedTable(spec, *datasets, table.versioned), schema_changes


def _get_required_steps(
    steps: list[BackupEntry], stop_at: datetime | None
) -> list[BackupEntry]:
    """Return the steps up to and including the first that reaches ``stop_at``."""
    for count, step in enumerate(steps, 1):
        if stop_at and _get_logged_until(step) >= to_utc(stop_at):
            return steps[:count]
    return steps


def _get_logged_until(backup: BackupEntry) -> datetime:
    position = backup.notes[LOGGED_UNTIL]
    return to_utc(position) if position else datetime.min


def _filter_records_after_backup(backup: BackupEntry, records: DataFrame) -> DataFrame:
    position = backup.notes[LOGGED_UNTIL]
    return (
        records.filter(F.col(CHANGED_AT) >= instant(position)) if position else records
    )
