"""Back up and restore an unversioned keyed table using its snapshots and change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.backups.chain import BackupEntry, BaseBackupChain
from erstwhile.columns import CHANGE_SEQ, RECEIVED_AT
from erstwhile.functions.logic import any_of, holds
from erstwhile.functions.time import instant
from erstwhile.operators.diffs import apply_diff, diff_states
from erstwhile.operators.feed import OVERTAKEN, flag_out_of_order_changes
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.rows import distinct_rows, latest_per_key, union_all
from erstwhile.plans.rules import DIFF, FULL, LOG


class BackupChain(BaseBackupChain):
    """Backup chain stored under ``path`` for a table with primary key ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        key: Sequence[str],
        verify: bool = False,
    ) -> None:
        super().__init__(spark, path, verify)
        self.key = list(key)

    def take_full(
        self, name: str, snapshot: DataFrame, at: datetime, copy_only: bool = False
    ) -> BackupEntry:
        """Back up the whole table. A copy-only backup is never used as a differential base."""
        return self.exports.get(name) or self._export(
            name, FULL, snapshot, at, copy_only, None
        )

    def take_diff(self, name: str, snapshot: DataFrame, at: datetime) -> BackupEntry:
        """Back up net changes since ``diff_base``. Diffs are cumulative, not incremental."""
        if name in self.exports:
            return self.exports[name]
        base = self.diff_base()
        changes = diff_states(self.read(base.name), snapshot, self.key)
        return self._export(name, DIFF, changes, at, False, base)

    def take_log(
        self, name: str, changes: DataFrame, at: datetime, copy_only: bool = False
    ) -> BackupEntry:
        """Deduplicate and back up the valid ``changes`` received since the last regular log.

        Each log stores the maximum ``change_seq`` so far as a high-water mark, so the next log
        reads only its own time range of the feed. Earlier changes are read only for keys that
        arrive with a sequence number below that mark.
        """
        if name in self.exports:
            return self.exports[name]
        previous, *later_entries = self._log_entries()
        seq = F.col(CHANGE_SEQ)

        def received_before(cutoff: datetime | str) -> Column:
            return F.col(RECEIVED_AT) < instant(cutoff)

        def is_out_of_order_across(entry: BackupEntry) -> Column:
            is_earlier = received_before(entry.taken_at)
            return F.max(F.when(is_earlier, seq)) > F.min(F.when(~is_earlier, seq))

        prior_changes = changes.filter(received_before(previous.taken_at))
        new_changes = changes.filter(
            ~received_before(previous.taken_at) & received_before(at)
        )
        is_first_log = previous.kind == FULL
        watermark = (
            prior_changes.agg(F.max(seq)).first()[0]
            if is_first_log
            else previous.notes["last_change_seq"]
        )
        is_late = seq < F.lit(watermark).cast("long")
        min_late_seq, new_watermark, has_out_of_order = new_changes.agg(
            F.min(F.when(is_late, seq)),
            F.greatest(F.max(seq), F.lit(watermark).cast("long")),
            any_of(map(is_out_of_order_across, later_entries)),
        ).first()

        if min_late_seq is not None:
            late_keys = new_changes.filter(is_late).select(*self.key).distinct()
            higher_seq_changes = prior_changes.filter(seq > min_late_seq)
            conflicting_changes = splittable_join(
                higher_seq_changes, late_keys, self.key, "left_semi"
            )
            flagged = flag_out_of_order_changes(
                new_changes.unionByName(conflicting_changes), self.key
            )
            flagged = flagged.filter(~received_before(previous.taken_at))
        elif has_out_of_order:
            flagged = flag_out_of_order_changes(new_changes, self.key)
        else:
            flagged = distinct_rows(new_changes).withColumn(OVERTAKEN, F.lit(False))
        return self._export(
            name, LOG, flagged, at, copy_only, previous, last_change_seq=new_watermark
        )

    def applied_records(self, applied: Sequence[BackupEntry]) -> list[DataFrame]:
        """Read each applied backup, skipping log records already in the full or differential."""
        snapshots = self._snapshots(applied)
        is_new = F.col(RECEIVED_AT) >= instant(snapshots[-1].taken_at)
        logs = [
            self.read(entry.name).filter(is_new) for entry in applied[len(snapshots) :]
        ]
        return [self.read(entry.name) for entry in snapshots] + logs

    def restore(self, applied: Sequence[BackupEntry]) -> DataFrame:
        """Restore the table from the applied backups of a restore plan.

        The differential and all logs are first reduced to the latest change per key, so the full
        backup is joined only once regardless of chain length.
        """
        full_backup, *change_sets = self.applied_records(applied)
        if not change_sets:
            return full_backup
        changes = union_all(change_sets)
        if applied[-1].kind == LOG:
            effective_changes = changes.filter(~holds(F.col(OVERTAKEN)))
            changes = latest_per_key(effective_changes, self.key, [CHANGE_SEQ])
        return apply_diff(full_backup, changes, self.key)
