"""Recovery drills that back up the employee table and restore it using only the backup files.

Backups are written to ``backups`` under the output directory. Restored tables are written to the
``restored`` store, with one dataset per plan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.backups.chain import BackupEntry, RestorePlan
from erstwhile.backups.exports import BackupChain
from erstwhile.backups.fingerprints import fingerprint, restore_errors
from erstwhile.backups.schedules import ScheduledBackup
from erstwhile.jobs.backups.exports import CHAIN_SCHEDULE, back_up_employees
from erstwhile.jobs.common import sum_money
from erstwhile.jobs.registry import job
from erstwhile.operators.rows import union_all, union_with_label
from erstwhile.plans.rules import FULL, LOG
from erstwhile.sources.store import Store
from erstwhile.sources.tables import EMPLOYEE_SPEC
from erstwhile.sources.workspace import resolve_output_folder

# These plans deliberately include invalid steps to simulate operator error.
RECOVERY_PLANS = {
    "full_only": ("full",),
    "all_logs": ("full", "log3", "log1", "log2", "log3"),
    "with_diff": ("full", "diff", "log1", "log2", "log3"),
}

COPY_ONLY_SCHEDULE = (
    ScheduledBackup("full1", FULL, datetime(2021, 6, 15)),
    ScheduledBackup("full_copy", FULL, datetime(2021, 7, 1), copy_only=True),
    ScheduledBackup("log_copy", LOG, datetime(2021, 8, 1), copy_only=True),
    ScheduledBackup("log1", LOG, datetime(2021, 9, 1)),
    ScheduledBackup("full2", FULL, datetime(2021, 10, 1)),
    ScheduledBackup("log2", LOG, datetime(2021, 11, 1)),
)
COPY_ONLY_PLANS = {
    "from_copy": ("full_copy", "log1", "log2"),
    "from_full2": ("full2", "log2"),
}


@job
def disaster_recovery_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a backup chain using three different plans, rejecting out-of-order logs.

    The release metadata records each plan's rejected steps, their rejection reasons and the plan's
    row count. Returns the restored rows.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    back_up_employees(spark, data_dir, f"{output_dir}/backups", CHAIN_SCHEDULE)

    chain = BackupChain(spark, f"{output_dir}/backups", EMPLOYEE_SPEC.key)
    plans = {name: chain.plan(steps) for name, steps in RECOVERY_PLANS.items()}
    store = _restore_plans(chain, plans, f"{output_dir}/restored")
    restored = union_with_label(
        "plan_name",
        {
            name: store.read(name).withColumn("refused_steps", F.lit(len(plan.refused)))
            for name, plan in plans.items()
        },
    )
    row_counts = dict.fromkeys(plans, 0) | dict(
        restored.groupBy("plan_name").count().collect()
    )
    store.publish({}, {"row_counts": row_counts})
    return restored


@job
def copy_only_backup_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify that copy-only backups and a second full backup leave the log chain intact.

    Both restored tables are validated against the source table, and any mismatches are written to
    the ``errors`` dataset. Returns the metrics after each step of each plan.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    _, snapshots = back_up_employees(
        spark, data_dir, f"{output_dir}/backups", COPY_ONLY_SCHEDULE
    )
    expected = fingerprint(snapshots[COPY_ONLY_SCHEDULE[-1].at])

    chain = BackupChain(spark, f"{output_dir}/backups", EMPLOYEE_SPEC.key)
    plans = {name: chain.plan(steps) for name, steps in COPY_ONLY_PLANS.items()}
    store = _restore_plans(chain, plans, f"{output_dir}/restored")
    errors = {
        name: restore_errors(store.read(name), chain.key, expected) for name in plans
    }
    store.publish({"errors": union_with_label("plan_name", errors)})
    metrics = {
        name: _collect_step_metrics(chain, plan, store.read(name))
        for name, plan in plans.items()
    }
    return union_with_label("plan_name", metrics)


def _restore_plans(
    chain: BackupChain, plans: dict[str, RestorePlan], path: str
) -> Store:
    store = Store(chain.spark, path)
    store.publish(
        {name: chain.restore(plan.applied) for name, plan in plans.items()},
        {"refused_steps": {name: plan.refused for name, plan in plans.items()}},
    )
    return store


def _collect_step_metrics(
    chain: BackupChain, plan: RestorePlan, restored: DataFrame
) -> DataFrame:
    applied = plan.applied
    snapshots = [chain.restore(applied[:count]) for count in range(1, len(applied))] + [
        restored
    ]
    return union_all(
        map(_compute_backup_metrics, applied, chain.applied_records(applied), snapshots)
    )


def _compute_backup_metrics(
    export: BackupEntry, records: DataFrame, state: DataFrame
) -> DataFrame:
    combined = union_with_label(
        "is_row", {True: state.select("annual_salary"), False: records.select()}
    )
    return combined.agg(
        F.lit(export.name).alias("export_name"),
        F.lit(export.row_count).cast("long").alias("stored_records"),
        F.count_if(~F.col("is_row")).alias("applied_records"),
        F.count_if("is_row").alias("table_rows"),
        sum_money("annual_salary").alias("salary_total"),
    )
