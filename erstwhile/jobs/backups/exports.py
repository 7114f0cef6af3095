"""Jobs that back up the employee table while its change feed is being applied."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.backups.daily_logs import (
    LOG_COLUMNS,
    build_daily_log_manifest,
    build_daily_log_records,
)
from erstwhile.backups.exports import BackupChain
from erstwhile.backups.schedules import ScheduledBackup, run_schedule
from erstwhile.columns import CHANGE_SEQ, INSERT, OP, PERIOD, REASON
from erstwhile.functions.time import to_utc
from erstwhile.jobs.common import WRITE_TIME, read_valid_employee_changes
from erstwhile.jobs.registry import job
from erstwhile.operators import feed
from erstwhile.operators.constraints import get_valid_rows, refused, require_primary_key
from erstwhile.operators.rows import generate_rows, union_all, union_with_label
from erstwhile.plans.rules import DIFF, FULL, LOG
from erstwhile.sources.layouts import Layout
from erstwhile.sources.store import Store
from erstwhile.sources.tables import EMPLOYEE_SPEC, read_table, read_versioned
from erstwhile.sources.workspace import run_concurrently, resolve_output_folder

CHAIN_SCHEDULE = (
    ScheduledBackup("full", FULL, datetime(2021, 7, 1)),
    ScheduledBackup("log1", LOG, datetime(2021, 7, 1)),
    ScheduledBackup("log2", LOG, datetime(2021, 9, 1)),
    ScheduledBackup("diff", DIFF, datetime(2021, 9, 1)),
    ScheduledBackup("log3", LOG, datetime(2021, 11, 1)),
)

MONTHLY_DIFF_SCHEDULE = (
    ScheduledBackup("full_june", FULL, datetime(2021, 6, 15)),
    ScheduledBackup("diff_july", DIFF, datetime(2021, 7, 1)),
    ScheduledBackup("copy_july", FULL, datetime(2021, 7, 15), copy_only=True),
    ScheduledBackup("diff_august", DIFF, datetime(2021, 8, 1)),
    ScheduledBackup("diff_september", DIFF, datetime(2021, 9, 1)),
    ScheduledBackup("full_september", FULL, datetime(2021, 9, 15)),
    ScheduledBackup("diff_october", DIFF, datetime(2021, 10, 1)),
    ScheduledBackup("diff_november", DIFF, datetime(2021, 11, 1)),
)


def back_up_employees(
    spark: SparkSession,
    data_dir: str,
    backup_dir: str | None,
    schedule: Sequence[ScheduledBackup],
) -> tuple[BackupChain, dict[datetime, DataFrame]]:
    """Run the backup schedule and return the chain and a table snapshot for each backup time."""
    initial = read_versioned(spark, data_dir, "employee").current.drop(*PERIOD)
    changes = read_valid_employee_changes(spark, data_dir)
    snapshots = feed.build_received_snapshots(
        initial, changes, EMPLOYEE_SPEC.key, [step.at for step in schedule]
    )
    chain = BackupChain(spark, backup_dir, EMPLOYEE_SPEC.key)
    run_schedule(chain, schedule, snapshots, changes)
    return chain, snapshots


@job
def backup_chain_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take one full, three log and one differential backup, and return the exported records."""
    chain, _ = back_up_employees(spark, data_dir, output_dir, CHAIN_SCHEDULE)
    records = union_with_label(
        "export_name", {name: chain.read(name) for name in chain.exports}
    )
    op = F.coalesce(OP, F.lit(INSERT)).alias(OP)
    return records.select("export_name", CHANGE_SEQ, op, *chain.read("full").columns)


@job
def export_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take monthly differential backups since the latest regular full backup; return their rows."""
    chain, _ = back_up_employees(spark, data_dir, output_dir, MONTHLY_DIFF_SCHEDULE)
    backups = chain.exports.values()
    dates_by_id = {
        backup.backup_id: F.lit(to_utc(backup.taken_at).date()) for backup in backups
    }
    return union_all(
        chain.read(diff.name).select(
            dates_by_id[diff.backup_id].alias("diff_date"),
            dates_by_id[diff.base_id].alias("base_date"),
            "*",
        )
        for diff in backups
        if diff.kind == DIFF
    )


@job
def export_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Take regular and copy-only full backups of current rows and history; return the manifest."""
    output_dir = resolve_output_folder(spark, output_dir)

    def export_table(name: str, df: DataFrame) -> DataFrame:
        chain = BackupChain(
            spark, f"{output_dir}/{name}", EMPLOYEE_SPEC.key, verify=True
        )
        chain.take_full("full", df, at)
        chain.take_full("full_copy", df, at, copy_only=True)
        return chain.manifest().select(
            F.col("backup_id").cast("int").alias("export_no"),
            F.lit(name).alias("table_name"),
            "copy_only",
            "row_count",
            "checksum",
            F.lit(chain.diff_base().backup_id).alias("next_diff_base"),
        )

    table = read_versioned(spark, data_dir, "employee")
    sources = {"employee": table.current, "employee_history": table.history}
    return union_all(
        run_concurrently(
            spark, [partial(export_table, *item) for item in sources.items()]
        )
    )


@job
def export_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the change feed into daily copy-only and regular log backups; return their manifest.

    Each log backup is a partition of the ``logs`` dataset and can be read independently. Invalid
    changes are written to ``quarantine``.
    """
    changes = read_table(spark, data_dir, "employee_changes")
    validated = changes.withColumn(REASON, feed.unusable(EMPLOYEE_SPEC.key))
    store = Store(spark, output_dir)
    store.publish(
        {
            "logs": build_daily_log_records(get_valid_rows(validated)),
            "manifest": build_daily_log_manifest(get_valid_rows(validated)),
            "quarantine": refused(validated).distinct(),
        },
        layouts={
            "logs": Layout(
                f"{store.path}/logs", (CHANGE_SEQ,), partition_by=LOG_COLUMNS
            )
        },
    )
    return store.read("manifest")


@job
def bulk_uuid_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Bulk load a table with random UUID keys, in batches the size of the change feed.

    Loads already in the store are skipped. The primary key is validated across all loads and the
    row count is recorded in the release metadata. Returns the stored rows.
    """
    batch_size = read_table(spark, data_dir, "employee_changes").count()
    store = Store(spark, output_dir)
    for load_no in range(store.notes.get("loads", 0) + 1, loads + 1):
        batch = generate_rows(
            spark, batch_size, load_no=F.lit(load_no), row_key=F.uuid()
        )
        store.publish({"keys": store.extended("keys", batch)}, {"loads": load_no})
    stored = store.read("keys")
    require_primary_key(stored, ["row_key"])
    store.publish({}, {"row_count": stored.count()})
    return stored.select("load_no", "row_no", "row_key")
