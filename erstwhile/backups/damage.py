"""Validate and rebuild corrupt full backups by replaying logs onto an earlier full backup."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.backups.audits import find_file_errors
from erstwhile.backups.checksum_tree import find_corrupt_rows
from erstwhile.backups.records import (
    join_committed_writes,
    get_backup_records,
    get_latest_rows,
    is_row_write,
)
from erstwhile.columns import INSERT, OP
from erstwhile.functions.checksums import checksum, row_crc
from erstwhile.functions.logic import first_matching_label
from erstwhile.operators.hot_keys import HotKeys
from erstwhile.operators.intervals import merge_intervals
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.ordering import OrderedRows, running_max
from erstwhile.operators.rows import union_all
from erstwhile.plans.chains import filter_by_kind, regular_logs
from erstwhile.plans.rules import FULL
from erstwhile.sources.workspace import materialize

UNVERIFIABLE = "unverifiable"

# Results of validating a rebuilt full backup against the stats recorded when it was written.
PROVEN = "proven"
COUNT_AGREES = "count_agrees"
CONTRADICTED = "contradicted"


class CorruptionReport(NamedTuple):
    """The stored rows of corrupt full backups (``found``) and their errors (``findings``)."""

    found: DataFrame
    findings: DataFrame


class RebuildResult(NamedTuple):
    """Replacement ``rows`` for corrupt full backups, and validation ``verdicts`` for every one."""

    rows: DataFrame
    verdicts: DataFrame


def locate_corruption(
    manifest: DataFrame, files: DataFrame, records: DataFrame
) -> CorruptionReport:
    """Compare each full backup that has a corrupt file with a restore from valid backups.

    The restore starts from the latest earlier valid full backup and replays the transactions that
    valid logs show as committed by the corrupt backup's sequence number. Each finding has
    ``backup_id``, ``row_key``, a ``problem`` as defined in ``find_corrupt_rows``, and the
    ``expected_payload``. A backup that cannot be restored this way gets a single ``unverifiable``
    finding.
    """
    hot_keys = HotKeys.measure(records, ["backup_id"])
    corrupt_backups, expected = _restore_from_valid_backups(
        manifest, files, records, hot_keys
    )
    actual = get_backup_records(
        records, corrupt_backups.withColumn("backup_id", F.col("full_id")), hot_keys
    )
    actual = materialize(actual.select(*expected.columns, "base_id"))

    corrupt_rows = find_corrupt_rows(
        expected, actual.filter("base_id IS NOT NULL"), ["full_id", "row_key"]
    )
    unverifiable = corrupt_backups.filter("base_id IS NULL").select(
        "full_id", F.lit(UNVERIFIABLE).alias("problem")
    )
    backup_id = F.col("full_id").alias("backup_id")
    payload = F.col("expected.payload")
    return CorruptionReport(
        actual.select(backup_id, "row_key", "payload"),
        union_all([corrupt_rows, unverifiable]).select(
            backup_id, "row_key", "problem", payload.alias("expected_payload")
        ),
    )


def rebuild_full_backups(
    manifest: DataFrame, files: DataFrame, records: DataFrame
) -> RebuildResult:
    """Rebuild each corrupt full backup as in ``locate_corruption`` and validate the result.

    File row counts and checksums were recorded before the corruption, so they provide an
    independent check. The ``verdict`` is ``proven`` if the rebuilt rows match both totals,
    ``count_agrees`` if the row count matches but some file has no checksum, and otherwise
    ``contradicted`` or ``unverifiable``. ``rows`` are returned only for the first two verdicts.
    """
    hot_keys = HotKeys.measure(records, ["backup_id"])
    restore_result = _restore_from_valid_backups(manifest, files, records, hot_keys)
    corrupt_backups, rows = (
        df.withColumnRenamed("full_id", "backup_id") for df in restore_result
    )
    rows = rows.select("backup_id", F.lit(INSERT).alias(OP), "row_key", "payload")
    rebuilt_stats = rows.groupBy("backup_id").agg(
        F.count("*").alias("rebuilt_rows"),
        checksum(row_crc(rows.drop("backup_id").schema)).alias("rebuilt_checksum"),
    )
    has_all_checksums = F.count("checksum") == F.count("*")
    recorded_stats = files.groupBy("backup_id").agg(
        F.sum("row_count").alias("recorded_rows"),
        F.when(has_all_checksums, F.sum(F.col("checksum").cast("decimal(20)"))).alias(
            "checksum"
        ),
    )
    is_restorable = F.col("base_id").isNotNull()
    rebuilt_count = F.when(is_restorable, F.zeroifnull("rebuilt_rows"))
    stats_match = (rebuilt_count == F.col("recorded_rows")) & (
        F.zeroifnull("rebuilt_checksum") == F.col("checksum")
    )
    verdict = first_matching_label(
        {
            UNVERIFIABLE: ~is_restorable,
            PROVEN: stats_match,
            CONTRADICTED: ~stats_match,
            COUNT_AGREES: is_restorable,
        }
    )
    verdicts = materialize(
        corrupt_backups.join(recorded_stats, "backup_id")
        .join(rebuilt_stats, "backup_id", "left")
        .withColumns({"rebuilt_rows": rebuilt_count, "verdict": verdict})
        .select(
            "backup_id",
            "dataset_id",
            "base_id",
            "recorded_rows",
            "rebuilt_rows",
            "verdict",
        )
    )
    validated = verdicts.filter(F.col("verdict").isin(PROVEN, COUNT_AGREES))
    return RebuildResult(
        splittable_join(rows, validated, ["backup_id"], "left_semi"), verdicts
    )


def _restore_from_valid_backups(
    manifest: DataFrame, files: DataFrame, records: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the corrupt full backups and, where possible, their rows restored from valid ones."""
    corrupt_flags = (
        find_file_errors(files, records)
        .groupBy("backup_id")
        .agg(F.lit(True).alias("is_damaged"))
    )
    backups = materialize(
        manifest.join(corrupt_flags, "backup_id", "left").fillna(False, "is_damaged")
    )
    corrupt_backups = materialize(_with_base_backups(backups))
    restorable = corrupt_backups.filter("base_id IS NOT NULL")

    bases = restorable.select("full_id", F.col("base_id").alias("backup_id"))
    datasets = restorable.select("dataset_id").distinct()
    valid_backups = splittable_join(
        backups.filter("NOT is_damaged"), datasets, ["dataset_id"], "left_semi"
    )
    writes = [
        get_backup_records(records.filter(is_row_write()), bases, hot_keys),
        join_committed_writes(restorable, valid_backups, records, "full_seq"),
    ]
    return corrupt_backups, materialize(get_latest_rows(union_all(writes), ["full_id"]))


def _with_base_backups(backups: DataFrame) -> DataFrame:
    """Pair each corrupt full backup with the latest valid full backup before it.

    ``base_id`` is null unless valid logs cover the whole range between the two.
    """
    valid_logs = regular_logs(backups).filter("NOT is_damaged")
    log_coverage = merge_intervals(
        valid_logs, ["dataset_id"], ("from_seq", "to_seq")
    ).selectExpr(
        "dataset_id",
        "from_seq AS place",
        "false AS is_damaged",
        "(from_seq, to_seq) AS cover",
    )
    base = F.when(~F.col("is_damaged"), F.struct("to_seq", "backup_id"))
    full_backups = filter_by_kind(backups, FULL).withColumns(
        {"place": F.col("to_seq"), "base": base}
    )
    # A corrupt full backup sorts before any other row with the same sequence number.
    timeline = union_all([full_backups, log_coverage]).withColumn(
        "is_sound", ~F.col("is_damaged")
    )
    sizing_rows = timeline.filter("backup_id IS NOT NULL")
    ordered = OrderedRows.of(
        timeline, ["dataset_id"], ["place", "is_sound"], sizing_rows
    )
    corrupt_backups = ordered.before(
        base=running_max("base"), cover=running_max("cover")
    ).rows.filter("is_damaged")
    is_restorable = F.expr("cover.from_seq <= base.to_seq AND cover.to_seq >= place")
    return corrupt_backups.select(
        "dataset_id",
        F.col("backup_id").alias("full_id"),
        F.col("place").alias("full_seq"),
        F.when(is_restorable, F.col("base.backup_id")).alias("base_id"),
        F.col("base.to_seq").alias("base_seq"),
    )
