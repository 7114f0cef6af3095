"""Reconstruct row history for unversioned tables from their backups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.backups.records import RECORD_ORDER, get_backup_records
from erstwhile.backups.restores import (
    RestoreResult,
    resolve_log_chains,
    get_writes_with_outcomes,
)
from erstwhile.columns import (
    COMMIT,
    DELETE,
    IS_CURRENT,
    OP,
    TXN_ID,
    VALID_FROM,
    VALID_TO,
)
from erstwhile.functions.logic import holds
from erstwhile.functions.time import open_end
from erstwhile.operators.ordering import OrderedRows, total
from erstwhile.plans.chains import filter_by_kind, oldest_per_dataset
from erstwhile.plans.rules import FULL
from erstwhile.sources.workspace import materialize

_FULL_BACKUP_ORDER = ["to_seq", "backup_id"]


def build_history_from_full_backups(
    manifest: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one version per run of consecutive full backups in which a row is unchanged.

    Each version is valid from the run's first backup until the first full backup after the run,
    or is open-ended if there is none.
    """
    full_backups = (
        OrderedRows.of(
            filter_by_kind(manifest, FULL), ["dataset_id"], _FULL_BACKUP_ORDER
        )
        .following(next_id="backup_id", next_taken_at="taken_at")
        .rows.select(
            "dataset_id", *_FULL_BACKUP_ORDER, "taken_at", "next_id", "next_taken_at"
        )
    )
    backup_records = get_backup_records(
        records.filter(F.col("row_key").isNotNull()), materialize(full_backups)
    )

    key_cols = ["dataset_id", "row_key"]
    latest_record = F.max_by(
        F.struct("payload", "taken_at", "next_id", "next_taken_at"), "record_id"
    )
    was_in_previous_full = holds(F.col("earlier.next_id") == F.col("backup_id"))
    is_unchanged = was_in_previous_full & F.col("earlier.payload").eqNullSafe(
        F.col("seen.payload")
    )
    runs = (
        OrderedRows.grouped(
            backup_records, key_cols, _FULL_BACKUP_ORDER, seen=latest_record
        )
        .preceding(earlier="seen")
        .through(run=total((~is_unchanged).cast("int")))
        .rows.groupBy(*key_cols, "run", F.col("seen.payload").alias("payload"))
    )
    sort_key = F.struct(*_FULL_BACKUP_ORDER)
    return runs.agg(
        F.min_by("backup_id", sort_key).alias("first_backup_id"),
        F.min_by("seen.taken_at", sort_key).alias(VALID_FROM),
        F.coalesce(F.max_by("seen.next_taken_at", sort_key), open_end()).alias(
            VALID_TO
        ),
    ).select(*key_cols, "first_backup_id", "payload", VALID_FROM, VALID_TO)


def history_from_logs(manifest: DataFrame, records: DataFrame) -> RestoreResult:
    """Return one version per row of the oldest full backup and per committed upsert.

    Each version includes its ``txn_id``. A logged write takes effect when its transaction commits,
    and the last write wins when several share a timestamp. The report lists where each log chain
    ends, which identifies datasets with no full backup or with a log gap. History after a gap is
    unknown.
    """
    steps, chain_ends = resolve_log_chains(
        oldest_per_dataset(filter_by_kind(manifest, FULL)), manifest
    )
    committed_at = F.min(F.when(F.col(OP) == COMMIT, F.col("logged_at")))
    writes = get_writes_with_outcomes(
        steps, records, ["dataset_id"], also=["taken_at"], committed_at=committed_at
    )
    effective_at = F.when(F.col("is_logged"), F.col("committed_at")).otherwise(
        F.col("taken_at")
    )
    key_cols = ["dataset_id", "row_key"]
    writes = writes.select(
        *key_cols, effective_at.alias(VALID_FROM), OP, "payload", TXN_ID, *RECORD_ORDER
    )
    latest_write = F.max_by(F.struct(OP, "payload", TXN_ID), F.struct(*RECORD_ORDER))
    versions = (
        OrderedRows.grouped(
            materialize(writes.dropna(subset=VALID_FROM)),
            key_cols,
            [VALID_FROM],
            last=latest_write,
        )
        .following(next_write=VALID_FROM)
        .rows.filter(F.col("last")[OP] != DELETE)
    )
    valid_to = F.coalesce("next_write", open_end()).alias(VALID_TO)
    is_current = F.col("next_write").isNull().alias(IS_CURRENT)
    output_cols = [
        *key_cols,
        "last.payload",
        f"last.{TXN_ID}",
        VALID_FROM,
        valid_to,
        is_current,
    ]
    return RestoreResult(versions.select(*output_cols), chain_ends)
