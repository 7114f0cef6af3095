"""Integrity and recoverability reports for the backup store. None of these jobs modify it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.backups import audits
from erstwhile.backups.checksum_tree import find_corrupt_rows
from erstwhile.backups.damage import locate_corruption, rebuild_full_backups
from erstwhile.backups.history import build_history_from_full_backups
from erstwhile.backups.mending import repair_copy
from erstwhile.columns import VALID_FROM
from erstwhile.errors import SchemaError
from erstwhile.functions.time import instant, micros_between
from erstwhile.jobs.common import WRITE_TIME, read_backup_store, format_periods
from erstwhile.jobs.registry import command, job
from erstwhile.plans.chains import (
    chain_ends,
    latest_bases,
    evaluate_log_chains,
    regular_logs,
)
from erstwhile.plans.shortest import find_shortest_chains
from erstwhile.plans.validation import validate_plans
from erstwhile.sources.store import Store
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import read_table
from erstwhile.sources.workspace import checkpoint


@job
def verify_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each backup's row counts, checksums and primary key, returning only the errors."""
    manifest, records = read_backup_store(spark, data_dir)
    return audits.find_backup_errors(
        manifest, read_table(spark, data_dir, "backup_files"), records
    )


@job
def locate_damaged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the missing, extra, modified and duplicate rows in each corrupt full backup.

    Each backup is compared with an earlier valid full backup plus the subsequent logs. Its rows are
    written as is to the ``restored`` dataset. Returns the ``findings`` dataset (errors only).
    """
    manifest, records = read_backup_store(spark, data_dir)
    corruption = locate_corruption(
        manifest, read_table(spark, data_dir, "backup_files"), records
    )
    store = Store(spark, output_dir)
    store.publish({"restored": corruption.found, "findings": corruption.findings})
    return store.read("findings")


@job
def rebuild_damaged_fulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild corrupt full backups from valid ones and verify them against recorded checksums.

    Replacement records are written to the ``rebuilt`` dataset. Returns the ``verdicts`` dataset,
    with one row per corrupt full backup.
    """
    manifest, records = read_backup_store(spark, data_dir)
    rebuilt = rebuild_full_backups(
        manifest, read_table(spark, data_dir, "backup_files"), records
    )
    store = Store(spark, output_dir)
    store.publish({"rebuilt": rebuilt.rows, "verdicts": rebuilt.verdicts})
    return store.read("verdicts")


@command
def compare_tables(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Find the row versions that differ between the tables in ``data_dir`` and ``copy_dir``.

    Versions are matched on key and start time, so the source table must pass ``check_periods``.
    """
    source, replica = (TableStore(spark, path).load() for path in (data_dir, copy_dir))
    if source.current.dtypes != replica.current.dtypes:
        raise SchemaError("the two tables have different columns")
    return find_corrupt_rows(
        source.versions(), replica.versions(), [*source.key, VALID_FROM]
    )


@command
def mend_table_copy(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Sync the table in ``copy_dir`` with the one in ``data_dir``, rewriting only what differs.

    Returns the ``repairs`` dataset of the copy's new release, listing versions added and removed.
    """
    store = TableStore(spark, copy_dir)
    repaired = repair_copy(TableStore(spark, data_dir).load(), store.load())
    store.save(repaired.table, repairs=repaired.repairs)
    return format_periods(store.read("repairs"))


@job
def validate_restore_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each restore plan step as ``ok`` or rejected, using only the manifest."""
    plans = read_table(spark, data_dir, "restore_steps")
    steps = validate_plans(plans, read_table(spark, data_dir, "backup_sets"))
    return steps.select("plan_id", "step_no", "backup_id", "status", "position_after")


@job
def recovery_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether recovery rolls each logged transaction forward or back."""
    return audits.get_transaction_outcomes(*read_backup_store(spark, data_dir))


@job
def log_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the log chain and the backup from which restores can resume after each."""
    return audits.find_log_gaps(read_table(spark, data_dir, "backup_sets"))


@job
def recovery_point_report(
    spark: SparkSession, data_dir: str, now: datetime = WRITE_TIME
) -> DataFrame:
    """Report each dataset's data loss window if it had to be restored at ``now``.

    Computed from the manifest only, using the same plan as ``restore_latest``.
    """
    manifest = read_table(spark, data_dir, "backup_sets")
    chain_status = chain_ends(
        evaluate_log_chains(latest_bases(manifest), regular_logs(manifest)), manifest
    )
    return chain_status.withColumn(
        "exposed_micros", micros_between("restored_to", instant(now))
    )


@job
def diff_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that differ between a full-plus-differential and a full-plus-logs restore."""
    return audits.find_diff_log_mismatches(*read_backup_store(spark, data_dir))


@job
def obsolete_backups(
    spark: SparkSession, data_dir: str, window_start: datetime = datetime(2021, 10, 25)
) -> DataFrame:
    """Report backup storage usage and how much is not needed to cover the recovery window."""
    backups = audits.mark_obsolete(
        read_table(spark, data_dir, "backup_sets"), window_start
    )
    files = read_table(spark, data_dir, "backup_files")
    return audits.compute_storage_totals(
        backups, files, ["dataset_id", "kind", "is_obsolete"]
    )


@job
def shortest_restore_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dataset's shortest chain of valid backups to its latest reachable log position."""
    manifest, records = read_backup_store(spark, data_dir)
    files = read_table(spark, data_dir, "backup_files")
    chains = find_shortest_chains(
        checkpoint(audits.get_complete_backups(manifest, files, records))
    )
    datasets = manifest.select("dataset_id").distinct()
    return datasets.join(chains, "dataset_id", "left").select(
        "dataset_id",
        "reachable_seq",
        F.coalesce(F.array_size("backup_ids"), F.lit(0)).alias("backup_count"),
        F.array_join(F.col("backup_ids").cast("array<string>"), ",").alias(
            "backup_ids"
        ),
    )


@job
def history_from_full_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct row history for the unversioned datasets from their full backups."""
    return format_periods(
        build_history_from_full_backups(*read_backup_store(spark, data_dir))
    )
