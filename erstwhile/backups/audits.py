"""Read-only validation checks and reports for a backup store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.backups.records import (
    RECORD_ORDER,
    TRANSACTION_KEY,
    join_committed_writes,
    get_log_records,
    get_backup_records,
    is_row_write,
)
from erstwhile.columns import COMMIT, DELETE, OP, ROLLBACK, WRITES
from erstwhile.functions.checksums import checksum, row_crc
from erstwhile.functions.logic import all_matching_labels, first_matching_label, holds
from erstwhile.functions.time import Instant, instant
from erstwhile.operators.intervals import find_interval_gaps
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.ordering import OrderedRows, running_min
from erstwhile.operators.rows import union_all
from erstwhile.plans.chains import filter_by_kind, regular_logs
from erstwhile.plans.rules import DIFF, FULL, LOG
from erstwhile.sources.workspace import checkpoint, materialize

_DATASET_KEY = ["dataset_id"]
_MAX_SEQ = 2**63 - 1


def find_backup_errors(
    manifest: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the ``occurrences`` of each ``problem`` per ``backup_id``; empty if all are valid.

    Files are validated against their recorded ``row_count`` and ``checksum``. Full and
    differential backups are also checked for null (``null_key``) and duplicate (``repeated_key``)
    keys.
    """
    file_errors = find_file_errors(files, records).withColumn("occurrences", F.lit(1))
    snapshots = filter_by_kind(manifest, FULL, DIFF).select("backup_id")
    is_null_key = F.col("row_key").isNull()
    key_errors = (
        get_backup_records(records, snapshots)
        .groupBy("backup_id", "row_key")
        .count()
        .filter(is_null_key | (F.col("count") > 1))
        .select(
            "backup_id",
            F.when(is_null_key, "null_key").otherwise("repeated_key").alias("problem"),
            F.when(is_null_key, F.col("count")).otherwise(1).alias("occurrences"),
        )
    )
    grouped_errors = file_errors.union(key_errors).groupBy("backup_id", "problem")
    return grouped_errors.agg(F.sum("occurrences").alias("occurrences"))


def find_file_errors(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``backup_id`` and ``problem`` for each file ``row_count`` or ``checksum`` mismatch."""
    problems = all_matching_labels(
        {
            "row_count": F.col("row_count") != F.col("found_rows"),
            "checksum": F.col("checksum") != F.col("found_checksum"),
        }
    )
    return _with_actual_file_stats(files, records).select(
        "backup_id", F.explode(problems).alias("problem")
    )


def get_complete_backups(
    manifest: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Return backups that have at least one file and whose files all match their row counts."""
    is_complete = F.bool_and(F.col("row_count") == F.col("found_rows"))
    backups = (
        _with_actual_file_stats(files, records)
        .groupBy("backup_id")
        .agg(is_complete.alias("complete"))
    )
    return manifest.join(backups.filter("complete"), "backup_id", "left_semi")


def get_transaction_outcomes(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Return the outcome, change and log counts, and sequence range of each logged transaction.

    ``spans_snapshot`` flags transactions that were in flight during a full or differential backup.
    A restore that starts from that backup misses the transaction's earlier changes.
    """
    op = F.col(OP)
    log_records = get_log_records(records, manifest).select(
        *TRANSACTION_KEY, "backup_id", OP, *RECORD_ORDER
    )
    outcome = first_matching_label(
        {
            "committed": F.bool_or(op == COMMIT),
            "rolled_back": F.bool_or(op == ROLLBACK),
            "open": F.lit(True),
        }
    )
    transactions = checkpoint(
        log_records.distinct()
        .groupBy(*TRANSACTION_KEY)
        .agg(
            outcome.alias("outcome"),
            F.count_if(op.isin(*WRITES)).alias("change_count"),
            F.count_distinct("backup_id").alias("log_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    spans_snapshot = holds(F.col("snapshot.to_seq") < F.col("last_seq"))
    with_snapshot = _with_next_snapshot(transactions, manifest, F.col("first_seq") + 1)
    return with_snapshot.select(
        *transactions.columns, spans_snapshot.alias("spans_snapshot")
    )


def find_log_gaps(manifest: DataFrame) -> DataFrame:
    """Return gaps in log coverage between each dataset's first full backup and its last backup.

    ``resume_backup_id`` is the first full or differential backup from which a restore can
    continue past the gap.
    """
    seq_ranges = (
        manifest.groupBy("dataset_id")
        .agg(
            F.min(F.when(F.col("kind") == FULL, F.col("to_seq"))).alias("first_seq"),
            F.max("to_seq").alias("last_seq"),
        )
        .filter(F.col("first_seq").isNotNull())
    )
    # Add sentinel intervals on both sides of the range to detect leading and trailing gaps too.
    covered_intervals = (
        filter_by_kind(manifest, LOG)
        .select("dataset_id", "from_seq", "to_seq")
        .union(seq_ranges.select("dataset_id", F.lit(-_MAX_SEQ), "first_seq"))
        .union(seq_ranges.select("dataset_id", "last_seq", F.lit(_MAX_SEQ)))
    )
    gaps = find_interval_gaps(covered_intervals, _DATASET_KEY, ("from_seq", "to_seq"))
    gaps = checkpoint(splittable_join(gaps, seq_ranges, _DATASET_KEY, "left_semi"))
    with_snapshot = _with_next_snapshot(gaps, manifest, F.col("gap_to"))
    return with_snapshot.select(
        *gaps.columns, F.col("snapshot.backup_id").alias("resume_backup_id")
    )


def mark_obsolete(manifest: DataFrame, window_start: Instant) -> DataFrame:
    """Add ``is_obsolete`` to flag backups not needed to restore to ``window_start`` or later.

    A backup is obsolete if it ends before the dataset's latest regular full backup as of
    ``window_start``, unless it is the base of a differential backup taken after that one.
    """
    retention_cutoffs = (
        filter_by_kind(manifest, FULL)
        .filter(~F.col("copy_only") & (F.col("taken_at") <= instant(window_start)))
        .groupBy("dataset_id")
        .agg(F.max("to_seq").alias("anchor_seq"))
    )
    backups = splittable_join(manifest, retention_cutoffs, _DATASET_KEY, "left")
    required_bases = (
        filter_by_kind(backups, DIFF)
        .filter(F.col("to_seq") > F.col("anchor_seq"))
        .select(
            "dataset_id",
            F.col("base_id").alias("backup_id"),
            F.lit(True).alias("is_base"),
        )
        .distinct()
    )
    is_obsolete = (
        holds(F.col("to_seq") < F.col("anchor_seq")) & F.col("is_base").isNull()
    )
    flagged = backups.join(required_bases, ["dataset_id", "backup_id"], "left")
    return flagged.select(*manifest.columns, is_obsolete.alias("is_obsolete"))


def compute_storage_totals(
    backups: DataFrame, files: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return backup counts, file counts and byte totals, grouped by ``group_cols``."""
    file_bytes = F.col("file_bytes")
    metrics = {
        "file_count": F.count("*"),
        "total_bytes": F.sum(file_bytes),
        "uncompressed_bytes": F.sum(F.when(~F.col("is_compressed"), file_bytes)),
    }
    sizes = files.groupBy("backup_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    with_sizes = backups.join(sizes, "backup_id", "left")
    return with_sizes.groupBy(*group_cols).agg(
        F.count("*").alias("backup_count"), *totals
    )


def find_diff_log_mismatches(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Return rows that differ between a full-plus-differential and a full-plus-logs restore.

    A differential backup is checked only once a regular log extends past it. Only rows changed by
    the differential or the logs can differ, so each full backup is read once regardless of how
    many differentials are based on it.
    """
    diffs = materialize(_get_verifiable_diffs(manifest))
    record = F.struct(*RECORD_ORDER, OP, "payload")
    writes = records.filter(is_row_write())
    key_cols = ["diff_id", "base_id", "row_key"]

    diff_writes = get_backup_records(
        writes, diffs.withColumn("backup_id", F.col("diff_id"))
    )
    log_writes = join_committed_writes(diffs, manifest, records, "diff_seq")
    changed_rows = (
        union_all(
            [
                diff_writes.select(*key_cols, record.alias("diff")),
                log_writes.select(*key_cols, record.alias("log")),
            ]
        )
        .groupBy(*key_cols)
        .agg(F.max("diff").alias("diff"), F.max("log").alias("log"))
    )
    base_rows = (
        get_backup_records(
            writes, diffs.select(F.col("base_id").alias("backup_id")).distinct()
        )
        .groupBy(F.col("backup_id").alias("base_id"), "row_key")
        .agg(F.max(record).alias("base"))
    )

    def get_restored_record(source_col: str) -> Column:
        latest = F.greatest("base", source_col)
        return F.when(latest[OP] != DELETE, latest)

    diff, log = F.col("diff"), F.col("log")
    mismatch = first_matching_label(
        {
            "only_with_diff": diff.isNotNull() & log.isNull(),
            "only_with_logs": diff.isNull() & log.isNotNull(),
            "payload": ~diff["payload"].eqNullSafe(log["payload"]),
        }
    )
    return (
        splittable_join(changed_rows, base_rows, ["base_id", "row_key"], "left")
        .withColumns(
            {"diff": get_restored_record("diff"), "log": get_restored_record("log")}
        )
        .select(
            "diff_id",
            "row_key",
            mismatch.alias("mismatch"),
            diff["payload"].alias("diff_payload"),
            log["payload"].alias("log_payload"),
        )
        .filter(F.col("mismatch").isNotNull())
    )


def _get_verifiable_diffs(manifest: DataFrame) -> DataFrame:
    bases = filter_by_kind(manifest, FULL).select(
        F.col("backup_id").alias("base_id"), F.col("to_seq").alias("base_seq")
    )
    log_ends = (
        regular_logs(manifest)
        .groupBy("dataset_id")
        .agg(F.max("to_seq").alias("logged_seq"))
    )
    diffs = filter_by_kind(manifest, DIFF).withColumnsRenamed(
        {"backup_id": "diff_id", "to_seq": "diff_seq"}
    )
    return (
        splittable_join(
            splittable_join(diffs, bases, ["base_id"]), log_ends, _DATASET_KEY
        )
        .filter(F.col("logged_seq") > F.col("diff_seq"))
        .select("dataset_id", "diff_id", "base_id", "base_seq", "diff_seq")
    )


def _with_actual_file_stats(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``found_rows`` and ``found_checksum`` to each file, computed from its records."""
    actual_stats = records.groupBy("file_id").agg(
        F.count("*").alias("found_rows"),
        checksum(row_crc(records.select(OP, "row_key", "payload").schema)).alias(
            "found_checksum"
        ),
    )
    zero_filled = {
        name: F.coalesce(name, F.lit(0)) for name in ("found_rows", "found_checksum")
    }
    return files.join(actual_stats, "file_id", "left").withColumns(zero_filled)


def _with_next_snapshot(df: DataFrame, manifest: DataFrame, seq: Column) -> DataFrame:
    """Add ``snapshot``, the dataset's first full or differential ending at or after ``seq``."""
    snapshots = filter_by_kind(manifest, FULL, DIFF).select(
        "dataset_id",
        F.col("to_seq").alias("_position"),
        F.col("backup_id").alias("_snapshot_id"),
        F.struct("to_seq", "backup_id").alias("_snapshot"),
    )
    timeline = union_all([df.withColumn("_position", seq), snapshots])
    ordered = OrderedRows.of(timeline, _DATASET_KEY, ["_position", "_snapshot_id"])
    return ordered.after(snapshot=running_min("_snapshot")).rows.filter(
        F.col("_snapshot").isNull()
    )
