"""Jobs that back up a versioned table as a single unit and restore it in several ways.

Backups are written to ``backup_dir``, which defaults to ``backups`` under the output directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.backups.chain import BaseBackupChain
from erstwhile.backups.open_copies import StandbyRestore, TransactionLogBackupChain
from erstwhile.backups.tables import TableBackupChain
from erstwhile.backups.transactions import CHANGE_COUNT, COMMITTED_AT, transaction_log
from erstwhile.columns import IS_CURRENT, PERIOD, VALID_FROM, VALID_TO
from erstwhile.errors import BackupError
from erstwhile.functions.time import instant, shift_timestamp, to_utc
from erstwhile.jobs.common import (
    WRITE_TIME,
    list_versions,
    format_periods,
    read_valid_employee_changes,
)
from erstwhile.jobs.registry import Job, command, job
from erstwhile.operators import evolution, writes
from erstwhile.operators.maintenance import purge_history
from erstwhile.operators.rows import union_with_label
from erstwhile.operators.versioning import disable_versioning, enable_versioning
from erstwhile.plans.rules import DIFF, FULL, LOG
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import read_versioned
from erstwhile.sources.workspace import run_concurrently, resolve_output_folder

RESTORE_PLANS = {
    "full_only": "full",
    "with_diff": "full,diff",
    "all_logs": "full,log1,log2",
}
SCHEMA_PLANS = {
    "full_only": "full",
    "first_log": "full,log1",
    "with_diff": "full,diff,log2",
}

# These plans include steps that get rejected: a diff on the wrong base, a log gap and stale logs.
ONLINE_PLANS = {
    "from_full1": "full1,diff,log2,log1,log2",
    "from_full2": "full2,log1,log2",
    "with_diff": "full2,diff,log2,log3",
}
ONLINE_SCHEDULE = (
    ("log1", LOG, datetime(2021, 8, 1)),
    ("full2", FULL, datetime(2021, 8, 15)),
    ("log2", LOG, datetime(2021, 9, 1)),
    ("diff", DIFF, datetime(2021, 9, 15)),
    ("log3", LOG, datetime(2021, 10, 1)),
)
ROUTINE_SCHEDULE = (*ONLINE_SCHEDULE[:3], ("log3", LOG, datetime(2021, 11, 1)))

FULL_BACKUP_TIME = datetime(2021, 6, 1)
LOG_BACKUP_TIMES = {
    "log1": datetime(2021, 8, 1),
    "log2": datetime(2021, 10, 1),
    "log3": datetime(2021, 10, 29),
}


@command
def back_up_table(
    spark: SparkSession,
    data_dir: str,
    backup_dir: str | None = None,
    kind: str = FULL,
    name: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Take a full, differential or log backup of the table in ``data_dir`` and return the manifest."""
    backups = TableBackupChain(spark, backup_dir)
    take_backup = {
        FULL: backups.take_full,
        DIFF: backups.take_diff,
        LOG: backups.take_log,
    }[kind]
    take_backup(
        name or f"{kind}{len(backups.exports) + 1}",
        TableStore(spark, data_dir).load(),
        at,
    )
    return backups.manifest()


@command
def restore_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: str = "full1",
) -> DataFrame:
    """Restore a versioned table from the backups in ``data_dir`` and return all versions.

    ``steps`` is a comma-separated list of backup names. Rejected steps are recorded in the release
    metadata. Key, period, row count and checksum failures are written to the ``errors`` dataset.
    """
    backups = TableBackupChain(spark, data_dir)
    store = TableStore(spark, output_dir)
    plan = backups.plan(steps.split(","))
    table = store.stage(backups.restore(plan.applied))
    errors = backups.restore_errors(table, plan.applied)
    return list_versions(
        store.save(table, {"refused_steps": plan.refused}, errors=errors)
    )


@command
def recover_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: str = "full1",
) -> DataFrame:
    """Restore and recover a table from the transaction logs in ``data_dir``; return all versions.

    ``steps`` works as in ``restore_table``. Uncommitted transactions are written to the
    ``rolled_back`` dataset, and key and period validation failures to ``errors``.
    """
    backups = TransactionLogBackupChain(spark, data_dir)
    store = TableStore(spark, output_dir)
    plan = backups.plan(steps.split(","))
    standby = StandbyRestore(store, backups)
    if not plan.applied:
        raise BackupError("a restore must begin with a full")
    standby.restore(*[backup.name for backup in plan.applied])
    store.publish({}, {"refused_steps": plan.refused})
    return list_versions(standby.recover())


@command
def recover_to_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime | None = None,
    avoid: str = "",
) -> DataFrame:
    """Run point-in-time recovery from the backups in ``data_dir``, planning the steps automatically.

    Applies transactions committed before ``stop_at``, which defaults to the latest backup time.
    ``avoid`` is a comma-separated list of missing or corrupt backups to skip. The release records
    the ``steps`` applied and contains the same datasets as ``recover_table``. Returns all versions.
    """
    backups = TransactionLogBackupChain(spark, data_dir)
    store = TableStore(spark, output_dir)
    backup_times = [to_utc(backup.taken_at) for backup in backups.exports.values()]
    stop_at = stop_at or max(backup_times, default=datetime.min)
    steps = backups.way_to(stop_at, avoid.split(","))
    standby = StandbyRestore(store, backups)
    standby.restore(*steps, stop_at=stop_at)
    store.publish({}, {"steps": steps})
    return list_versions(standby.recover())


@job
def versioned_backup_restore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Back up ``people`` across an update, a purge and a delete, then run three restore plans.

    The live table is saved as ``people`` and each restored table under its plan name. Returns the
    versions of all three restored tables.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    backups = TableBackupChain(spark, backup_dir or f"{output_dir}/backups")
    store = TableStore(spark, f"{output_dir}/people")
    table = store.save(read_versioned(spark, data_dir, "people"))
    backups.take_full("full", table, at)

    logon_update = {"is_permitted_to_logon": False}
    is_external = F.col("is_external_logon_provider")
    table = writes.update_where(
        writes.without_write_guard(table), logon_update, is_external, at
    )
    is_expired = F.col(VALID_TO) < shift_timestamp(at, -5, "YEAR")
    table = store.save(
        enable_versioning(
            purge_history(disable_versioning(table), is_expired), check=False
        )
    )
    backups.take_log("log1", table, at)
    backups.take_diff("diff", table, at)

    next_day = at + timedelta(days=1)
    is_salesperson = F.col("is_salesperson")
    table = store.save(
        writes.delete_where(writes.without_write_guard(table), is_salesperson, next_day)
    )
    backups.take_log("log2", table, next_day)
    return union_with_label(
        "plan_name", _restore_plans(restore_table, backups, output_dir, RESTORE_PLANS)
    )


@job
def schema_change_restore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Maintain one backup chain across schema changes, then restore to three points in time.

    The salary column changes type and is later dropped. The live table is saved as ``employee``
    and each restored table under its plan name, with the schema it had at that point. Returns the
    versions of all three restored tables, with the salary cast to a string.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    backups = TableBackupChain(spark, backup_dir or f"{output_dir}/backups")
    store = TableStore(spark, f"{output_dir}/employee")
    days = [at + timedelta(days=offset) for offset in range(5)]
    department = F.col("department")
    salary_col = "annual_salary"
    in_field_service = department == "Field Service"
    table = writes.without_write_guard(read_versioned(spark, data_dir, "employee"))
    backups.take_full("full", table, at)

    department_update = {"department": "Field Service"}
    table = writes.update_where(
        table, department_update, department == "Help Desk", days[0]
    )
    table = evolution.alter_column(table, salary_col, "decimal(19,4)", nullable=False)
    salary_update = {salary_col: F.col(salary_col) * Decimal("1.03")}
    table = store.save(
        writes.update_where(table, salary_update, in_field_service, days[2])
    )
    backups.take_log("log1", table, days[2])
    backups.take_diff("diff", table, days[2])

    table = writes.without_write_guard(evolution.drop_column(table, salary_col))
    table = store.save(
        writes.update_where(
            table, {"department": "Dispatch"}, in_field_service, days[4]
        )
    )
    backups.take_log("log2", table, days[4])

    def with_salary_text(versions: DataFrame) -> DataFrame:
        salary = F.col(salary_col) if salary_col in versions.columns else F.lit(None)
        output_cols = [
            *table.key,
            *table.data_columns,
            salary.cast("string").alias("salary_text"),
        ]
        return versions.select(*output_cols, *PERIOD, IS_CURRENT)

    restored = _restore_plans(restore_table, backups, output_dir, SCHEMA_PLANS)
    return union_with_label(
        "plan_name", {name: with_salary_text(df) for name, df in restored.items()}
    )


@job
def online_backup_restore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Take online full and differential backups, then recover using the logs that span them.

    Each recovered table is saved under its plan name. Returns the versions of all three tables.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    backups = TransactionLogBackupChain(spark, backup_dir or f"{output_dir}/backups")
    _run_online_backups(backups, data_dir, ONLINE_SCHEDULE)
    return union_with_label(
        "plan_name", _restore_plans(recover_table, backups, output_dir, ONLINE_PLANS)
    )


@job
def recovery_before_mass_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
    since: datetime = datetime(2021, 8, 1),
) -> DataFrame:
    """Recover the employee table to just before the largest transaction in the logs.

    Only transactions committed at or after ``since`` are considered, and ties go to the earliest.
    If there are none, all logs are replayed. Saves the table as ``restored`` and returns its versions.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    backups = TransactionLogBackupChain(spark, backup_dir or f"{output_dir}/backups")
    _run_online_backups(backups, data_dir, ROUTINE_SCHEDULE)
    candidate_commits = backups.commits().filter(F.col(COMMITTED_AT) >= instant(since))
    largest_commit = candidate_commits.orderBy(
        F.desc(CHANGE_COUNT), COMMITTED_AT
    ).first()
    stop_at = largest_commit[COMMITTED_AT] if largest_commit else None
    return recover_to_time(spark, backups.path, f"{output_dir}/restored", stop_at)


@job
def open_restore_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Restore the employee table in standby mode, apply log backups incrementally, then recover.

    The table is saved as ``restored``, along with the ``rolled_back`` and ``errors`` datasets.
    Returns all recovered versions.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    backups = TransactionLogBackupChain(spark, backup_dir or f"{output_dir}/backups")
    table = read_versioned(spark, data_dir, "employee")
    backups.take_full("full", table, FULL_BACKUP_TIME)
    log_records = transaction_log(table, read_valid_employee_changes(spark, data_dir))
    for name, at in LOG_BACKUP_TIMES.items():
        backups.take_log(name, log_records, at)

    def open_standby() -> StandbyRestore:
        store = TableStore(spark, f"{output_dir}/restored")
        return StandbyRestore(store, TransactionLogBackupChain(spark, backups.path))

    open_standby().restore("full")
    open_standby().apply(["log1", "log2"])
    open_standby().apply(["log3"])
    return list_versions(open_standby().recover())


@job
def dropped_column_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backup_dir: str | None = None,
    column: str = "custom_fields",
    backed_up_at: datetime = datetime(2021, 10, 28),
) -> DataFrame:
    """Simulate accidentally dropping a ``people`` column, then recover it from an older backup.

    The table is saved as ``people``. Returns all versions with the source of each recovered value.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    backups = TableBackupChain(spark, backup_dir or f"{output_dir}/backups")
    table = read_versioned(spark, data_dir, "people")
    versions_at_backup = table.versions().filter(
        F.col(VALID_FROM) < instant(backed_up_at)
    )
    backups.take_full("full", table.with_versions(versions_at_backup), backed_up_at)
    store = TableStore(spark, f"{output_dir}/people")
    store.save(evolution.drop_column(table, column))

    backup = TableBackupChain(spark, backups.path).restore_full("full")
    recovered, versions = evolution.recover_column(store.load(), backup, column)
    store.save(recovered)
    return format_periods(versions)


def _run_online_backups(
    backups: TransactionLogBackupChain,
    data_dir: str,
    schedule: Sequence[tuple[str, str, datetime]],
) -> None:
    """Take the ``full1`` employee backup, then the scheduled backups as the change feed is applied."""
    table = read_versioned(backups.spark, data_dir, "employee")
    take_initial_full = partial(backups.take_full, "full1", table, FULL_BACKUP_TIME)
    build_log = partial(
        transaction_log, table, read_valid_employee_changes(backups.spark, data_dir)
    )
    snapshot, records = run_concurrently(backups.spark, [take_initial_full, build_log])
    for name, kind, at in schedule:
        if kind == LOG:
            backups.take_log(name, records, at)
        else:
            take_backup = backups.take_full if kind == FULL else backups.take_diff
            snapshot = take_backup(
                name, backups.state_after(snapshot, records, at), at, records=records
            )


def _restore_plans(
    restore_job: Job,
    backups: BaseBackupChain,
    output_dir: str,
    plans: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Run restore plans concurrently, each using only the backup files and its own output directory."""
    tasks = [
        partial(restore_job, backups.spark, backups.path, f"{output_dir}/{name}", steps)
        for name, steps in plans.items()
    ]
    return dict(zip(plans, run_concurrently(backups.spark, tasks)))
