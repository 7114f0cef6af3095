"""Jobs that revert the bad write to the ``people`` table and save the repaired table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, VALID_FROM, VALID_TO
from erstwhile.functions.logic import first_matching_label
from erstwhile.jobs.common import (
    INCIDENT_TIME,
    WRITE_TIME,
    list_versions,
    format_periods,
    read_for_writing,
)
from erstwhile.jobs.registry import job
from erstwhile.operators import reads, repair, writes
from erstwhile.operators.joins import salted_join
from erstwhile.operators.rows import union_with_label
from erstwhile.operators.versioning import (
    disable_versioning,
    enable_versioning,
    enable_versioning_with_report,
)
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import read_versioned
from erstwhile.sources.workspace import checkpoint, materialize


@job
def snapshot_before_incident(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incident: datetime = INCIDENT_TIME,
) -> DataFrame:
    """Write a snapshot of ``people`` as of one tick before the incident to a new directory."""
    snapshot = reads.just_before(
        read_versioned(spark, data_dir, "people"), incident, [IS_CURRENT]
    )
    return format_periods(materialize(snapshot, output_dir))


@job
def incident_repair_keep_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incident: datetime = INCIDENT_TIME,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Restore the pre-incident values as new versions, keeping the bad write in history.

    The pre-incident values are saved as the ``snapshot`` dataset. Returns all versions after the repair.
    """
    table = read_for_writing(spark, data_dir, "people")
    store = TableStore(spark, output_dir)
    snapshot = _persist_snapshot(store, repair.state_before(table, incident))
    return list_versions(store.save(repair.revert_keep_history(table, snapshot, at)))


@job
def incident_repair_erase_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incident: datetime = INCIDENT_TIME,
) -> DataFrame:
    """Make the pre-incident versions current again and remove the bad write from history.

    A person is skipped and marked ``blocked`` if later history would overlap the restored version.
    The pre-incident state is saved as the ``snapshot`` dataset and period validation failures as
    ``violations``. Returns all versions after the repair, with each person's ``outcome``.
    """
    table = read_versioned(spark, data_dir, "people")
    store = TableStore(spark, output_dir)
    snapshot = _persist_snapshot(store, repair.versions_closed_by(table, incident))
    candidates = checkpoint(repair.find_erasure_candidates(table, snapshot, incident))
    is_blocked = F.col("blocked")
    reverted = repair.revert_erase_history(
        disable_versioning(table), candidates.filter(~is_blocked), incident
    )
    table, violations = enable_versioning_with_report(store.stage(reverted))
    table = store.save(table, violations=violations)

    outcome = first_matching_label(
        {"blocked": is_blocked, "repaired": ~is_blocked, "untouched": F.lit(True)}
    )
    blocked_flags = candidates.select(*table.key, is_blocked)
    versions = salted_join(list_versions(table), blocked_flags, table.key, "left")
    return versions.withColumn("outcome", outcome).drop("blocked")


@job
def incident_repair_one_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incident: datetime = INCIDENT_TIME,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Restore only ``is_employee`` on the rows where the incident changed it, preserving later edits.

    Returns the current rows after the repair, with a ``was_repaired`` flag.
    """
    table = read_for_writing(spark, data_dir, "people")
    column = "is_employee"
    pre_incident_versions = repair.versions_closed_by(table, incident)
    corrections = checkpoint(
        repair.find_damaged_values(table, pre_incident_versions, column, bad_value=True)
    )
    table = writes.update_from(table, corrections, [column], at, check_keys=False)
    table = TableStore(spark, output_dir).save(table)
    repaired_keys = corrections.select(*table.key, F.lit(True).alias("was_repaired"))
    return format_periods(
        table.current.join(repaired_keys, table.key, "left").fillna(
            False, "was_repaired"
        )
    )


@job
def undelete_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incident: datetime = INCIDENT_TIME,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Reinsert and return the ``people`` rows deleted at or after the incident."""
    table = read_for_writing(spark, data_dir, "people")
    deleted = checkpoint(repair.deleted_since(table, incident))
    TableStore(spark, output_dir).save(
        writes.insert(table, deleted, at, check_keys=False)
    )
    period = {VALID_FROM: table.spec.stamp(at), VALID_TO: table.spec.open_end}
    return format_periods(
        deleted.withColumns({**period, "deleted_at": F.col(VALID_TO)})
    )


@job
def rollback_to_instant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: datetime = datetime(2021, 1, 1),
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Roll ``people`` back to its state at ``target`` in a single write and return the changes."""
    table, diff = repair.rollback(
        read_for_writing(spark, data_dir, "people"), target, at
    )
    TableStore(spark, output_dir).save(table)
    return diff


@job
def rewind_to_instant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: datetime = INCIDENT_TIME - timedelta(microseconds=1),
) -> DataFrame:
    """Save ``people`` and its history as of ``target`` and return all versions."""
    restored = repair.restore_to_point_in_time(
        disable_versioning(read_versioned(spark, data_dir, "people")), target
    )
    return list_versions(
        TableStore(spark, output_dir).save(enable_versioning(restored, check=False))
    )


@job
def incident_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incident: datetime = datetime(2021, 11, 2),
) -> DataFrame:
    """Simulate an unfiltered update, then revert it, first keeping and then erasing its history.

    Each stage is saved. Returns the current ``is_salesperson`` value, its period start and the
    history row count for each person and stage.
    """
    store = TableStore(spark, output_dir)
    baseline = store.save(read_versioned(spark, data_dir, "people"))
    bad_update = {"is_salesperson": True}
    next_day = incident + timedelta(days=1)
    corrupted = store.save(
        writes.update_all(writes.without_write_guard(baseline), bad_update, incident)
    )
    snapshot = _persist_snapshot(store, corrupted.history_data.newest())
    history_kept = store.save(
        repair.revert_keep_history(
            writes.without_write_guard(corrupted), snapshot, next_day
        )
    )
    history_erased = store.stage(
        repair.revert_erase_history(
            disable_versioning(history_kept), snapshot, incident
        )
    )
    history_erased, violations = enable_versioning_with_report(history_erased)
    history_erased = store.save(history_erased, violations=violations)

    stages = {
        "start": baseline,
        "damaged": corrupted,
        "kept": history_kept,
        "erased": history_erased,
    }
    is_current = F.col(IS_CURRENT)
    output_cols = ("is_salesperson", VALID_FROM)
    current_value_aggs = [
        F.max(F.when(is_current, F.col(name))).alias(name) for name in output_cols
    ]
    return format_periods(
        union_with_label(
            "stage", {name: table.versions() for name, table in stages.items()}
        )
        .groupBy("stage", *baseline.key)
        .agg(*current_value_aggs, F.count_if(~is_current).alias("history_rows"))
        .filter(F.col(VALID_FROM).isNotNull())
    )


def _persist_snapshot(store: TableStore, df: DataFrame) -> DataFrame:
    store.publish({"snapshot": df})
    return store.read("snapshot")
