"""Bulk restore of all datasets in a backup store.

Backups are not applied sequentially. The manifest determines which records apply, and a single
aggregation selects the latest record per row. The number of shuffles is therefore independent of
chain length, and large datasets are distributed across all tasks. Records are not validated; see
``audits`` for corruption checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.backups.records import get_backup_records, get_latest_rows, is_row_write
from erstwhile.columns import COMMIT, OP, ROLLBACK, TXN_ID
from erstwhile.functions.logic import holds
from erstwhile.functions.time import Instant, instant
from erstwhile.operators.hot_keys import HotKeys
from erstwhile.operators.joins import salted_join, splittable_join
from erstwhile.plans import chains
from erstwhile.plans.chains import (
    newest,
    filter_by_kind,
    oldest_per_dataset,
    regular_logs,
)
from erstwhile.plans.rules import FULL, LOG
from erstwhile.plans.validation import applied_steps, refused_steps, validate_plans
from erstwhile.sources.workspace import checkpoint, materialize


class RestoreResult(NamedTuple):
    """The restored ``rows`` and a diagnostic ``report``."""

    rows: DataFrame
    report: DataFrame


def restore_full_backups(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Restore each dataset from its latest full backup, including the ``backup_id``."""
    full_backups = newest(filter_by_kind(manifest, FULL)).select(
        "dataset_id", "backup_id"
    )
    return get_latest_rows(
        get_backup_records(records.filter(is_row_write()), full_backups),
        full_backups.columns,
    )


def restore_diff_backups(manifest: DataFrame, records: DataFrame) -> RestoreResult:
    """Restore each dataset from its latest restorable diff and its base, including the ``diff_id``.

    The report lists diff backups whose base is missing.
    """
    backups = newest(
        chains.diffs_based_on(manifest, filter_by_kind(manifest, FULL))
    ).select(
        "dataset_id",
        F.col("backup_id").alias("diff_id"),
        F.explode(F.array("base_id", "backup_id")).alias("backup_id"),
    )
    writes = get_backup_records(records.filter(is_row_write()), backups)
    rows = get_latest_rows(writes, ["dataset_id", "diff_id"])
    return RestoreResult(rows, chains.diffs_without_base(manifest))


def recover_latest(manifest: DataFrame, records: DataFrame) -> RestoreResult:
    """Recover each dataset from its latest full, latest diff and subsequent logs.

    Rows include ``restored_seq``. The report contains the ``chain_ends``, which identify datasets
    with no full backup or a gap in the log chain.
    """
    steps, report = resolve_log_chains(chains.latest_bases(manifest), manifest)
    return RestoreResult(
        _recover(steps, records, ["dataset_id", "restored_seq"]), report
    )


def recover_to_point_in_time(
    manifest: DataFrame, records: DataFrame, target: Instant
) -> DataFrame:
    """Recover each dataset with the transactions committed at or before ``target``.

    ``target_reached`` is false if the usable backups end before the target.
    """
    target = instant(target)
    full_backups = newest(
        filter_by_kind(manifest, FULL).filter(F.col("taken_at") <= target)
    )
    steps = checkpoint(
        applied_steps(chains.evaluate_log_chains(full_backups, regular_logs(manifest)))
    )
    target_status = steps.groupBy("dataset_id").agg(
        (F.max("taken_at") >= target).alias("target_reached")
    )
    steps = materialize(splittable_join(steps, target_status, ["dataset_id"]))
    eligible_records = records.filter(
        (F.col(OP) != COMMIT) | (F.col("logged_at") <= target)
    )
    return _recover(steps, eligible_records, target_status.columns)


def run_restore_plans(
    plans: DataFrame, manifest: DataFrame, records: DataFrame
) -> RestoreResult:
    """Restore one table per plan. The report lists the rejected steps."""
    steps = materialize(validate_plans(plans, manifest))
    rows = _recover(
        applied_steps(steps), records, ["plan_id"], replay_after="position_before"
    )
    return RestoreResult(
        rows, refused_steps(steps).select("plan_id", "step_no", "backup_id", "status")
    )


def replay_without_recovery(manifest: DataFrame, records: DataFrame) -> RestoreResult:
    """Restore each dataset from its oldest full backup and all logs, without running recovery.

    Rows include ``restored_seq``. Rows from open transactions are retained and flagged with
    ``is_pending``. The report contains the ``chain_ends``, which identify datasets with no full
    backup or a gap in the log chain.
    """
    table_cols = ["dataset_id", "restored_seq"]
    steps, report = resolve_log_chains(
        oldest_per_dataset(filter_by_kind(manifest, FULL)), manifest
    )
    rolled_back = F.max(F.col(OP) == ROLLBACK)
    writes = get_writes_with_outcomes(
        steps, records, table_cols, rolled_back=rolled_back
    )
    is_pending = F.col("is_logged") & F.col("rolled_back").isNull()
    writes = writes.filter(~holds(F.col("rolled_back"))).withColumn(
        "is_pending", is_pending
    )
    return RestoreResult(
        get_latest_rows(writes, table_cols, also=["is_pending"]), report
    )


def resolve_log_chains(
    bases: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the applied steps, each with its dataset's ``restored_seq``, and the chain ends."""
    steps = checkpoint(chains.evaluate_log_chains(bases, regular_logs(manifest)))
    chain_ends = chains.chain_ends(steps, manifest)
    positions = chain_ends.select("dataset_id", "restored_seq")
    applied = materialize(
        splittable_join(applied_steps(steps), positions, ["dataset_id"])
    )
    return applied, chain_ends


def get_writes_with_outcomes(
    steps: DataFrame,
    records: DataFrame,
    table_cols: Sequence[str],
    replay_after: str = "base_position",
    also: Sequence[str] = (),
    **outcomes: Column,
) -> DataFrame:
    """Return the writes in the applied ``steps``, with the step columns ``table_cols`` and ``also``.

    Writes from log backups are flagged with ``is_logged`` and joined to ``outcomes``: aggregates
    over their transaction's commit and rollback records, null if it never ended. A log may overlap
    the preceding backup, so only its writes after the ``replay_after`` position are included.
    """
    is_logged = (F.col("kind") == LOG).alias("is_logged")
    backups = steps.select("backup_id", *table_cols, *also, is_logged, replay_after)
    large_backups, large_transactions = HotKeys.measure_each(
        records, [["backup_id"], [TXN_ID]]
    )
    writes = get_backup_records(records.filter(is_row_write()), backups, large_backups)
    writes = writes.filter(~F.col("is_logged") | (F.col("seq") > F.col(replay_after)))
    end_records = records.filter(F.col(OP).isin(COMMIT, ROLLBACK))
    txn_key = [*table_cols, "is_logged", TXN_ID]
    txn_outcomes = get_backup_records(
        end_records, backups.filter("is_logged"), large_backups
    ).groupBy(*txn_key)
    txn_outcomes = txn_outcomes.agg(
        *[outcome.alias(name) for name, outcome in outcomes.items()]
    )
    return salted_join(writes, txn_outcomes, txn_key, "left", large_transactions)


def _recover(
    steps: DataFrame,
    records: DataFrame,
    table_cols: Sequence[str],
    replay_after: str = "base_position",
) -> DataFrame:
    """Roll committed transactions forward over the full and diff backups, discarding the rest."""
    committed = F.max(F.col(OP) == COMMIT)
    writes = get_writes_with_outcomes(
        steps, records, table_cols, replay_after, committed=committed
    )
    return get_latest_rows(
        writes.filter(~F.col("is_logged") | F.col("committed")), table_cols
    )
