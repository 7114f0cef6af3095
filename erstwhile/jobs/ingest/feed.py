"""Jobs that build row versions from the raw employee change feed."""

from __future__ import annotations

from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, KNOWN_FROM, REASON, RECEIVED_AT, VALID_FROM
from erstwhile.functions.time import instant
from erstwhile.jobs.common import (
    empty_employee_table,
    list_versions,
    format_periods,
    read_valid_employee_changes,
)
from erstwhile.jobs.registry import job
from erstwhile.operators import feed
from erstwhile.operators.bitemporal import build_bitemporal_versions, find_restatements
from erstwhile.operators.constraints import get_valid_rows, refused
from erstwhile.operators.splicing import find_late_changes, splice_history
from erstwhile.operators.versioning import (
    disable_versioning,
    enable_versioning_with_report,
)
from erstwhile.sources.layouts import Layout
from erstwhile.sources.store import Store
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import (
    EMPLOYEE_SPEC,
    read_table,
    read_versioned,
    schema_of,
)
from erstwhile.sources.workspace import materialize
from erstwhile.streaming.versioning import (
    finished_loads,
    load_month,
    pending_months,
    seed_table,
)
from erstwhile.table import HISTORY, VersionedTable


@job
def versioned_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Build and save a versioned table from the change feed alone.

    Changes with a missing key, an unknown operation or a constraint violation are written to the
    ``quarantine`` dataset. History is saved under ``history_dir`` if provided. Returns all
    versions, read back from the saved table.
    """
    store = TableStore(spark, output_dir, history_dir)
    return list_versions(_merge_feed(empty_employee_table(spark), data_dir, store))


@job
def change_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the employee table, closing superseded versions.

    Invalid changes and late-arriving changes that predate the employee's last write are written to
    the ``quarantine`` dataset. Returns all versions of the merged table.
    """
    table = read_versioned(spark, data_dir, "employee")
    return list_versions(_merge_feed(table, data_dir, TableStore(spark, output_dir)))


@job
def change_feed_resumable_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the change feed incrementally in monthly batches, resuming where the last run stopped.

    Each batch reopens the store and resumes from its published state, just as a new run would
    after a failure or after ``stop_after`` batches. Late-arriving and malformed changes are written
    to the ``rejects`` dataset. Returns the counts recorded for each completed batch.
    """
    store = seed_table(TableStore(spark, output_dir), empty_employee_table(spark))
    changes_by_month = pending_months(
        read_table(spark, data_dir, "employee_changes"), store
    )
    for month, changes in islice(changes_by_month.items(), stop_after):
        load_month(TableStore(spark, store.path), month, changes, as_given=True)
    return finished_loads(TableStore(spark, store.path))


@job
def late_change_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill history with changes that arrived too late to merge, at their original event times.

    Current rows are unchanged. Periods are validated afterwards, and failures are saved as the
    ``violations`` dataset. Returns the new history, each row labeled ``kept``, ``cut`` or ``added``.
    """
    table = disable_versioning(read_versioned(spark, data_dir, "employee"))
    late_changes = find_late_changes(
        table, read_table(spark, data_dir, "employee_changes")
    )
    history = materialize(splice_history(table, materialize(late_changes)))
    table, violations = enable_versioning_with_report(table.with_history(history))
    TableStore(spark, output_dir).save(table, violations=violations)
    return format_periods(history)


@job
def bitemporal_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a bitemporal history from the change feed so that past query results can be reproduced.

    Each version records when it was valid and when it was known. Changes with a missing key or an
    unknown operation are written to the ``quarantine`` dataset. Returns the saved ``history``
    dataset; use ``bitemporal.as_known_at`` to reconstruct the table as known on any past date.
    """
    changes = read_table(spark, data_dir, "employee_changes")
    validated = changes.withColumn(REASON, feed.unusable(EMPLOYEE_SPEC.key))
    data_cols = empty_employee_table(spark).data_columns
    history = build_bitemporal_versions(
        get_valid_rows(validated), EMPLOYEE_SPEC, data_cols
    )
    store = Store(spark, output_dir)
    sort_cols = (*EMPLOYEE_SPEC.key, VALID_FROM, KNOWN_FROM)
    layout = Layout(
        f"{store.path}/{HISTORY}", sort_cols, key=EMPLOYEE_SPEC.key, key_filters=True
    )
    outputs = {HISTORY: history, "quarantine": refused(validated).distinct()}
    store.publish(outputs, layouts={HISTORY: layout})
    return format_periods(store.read(HISTORY))


@job
def restated_closings(
    spark: SparkSession,
    data_dir: str,
    closings: str = "2021-07-01,2021-08-01,2021-09-01,2021-10-01",
) -> DataFrame:
    """List employees whose values in a closing report were restated by late-arriving changes.

    ``closings`` is a comma-separated list of report timestamps. Each row shows the change sequence
    number, department and salary, both as originally reported and as now known.
    """
    data_cols = empty_employee_table(spark).data_columns
    versions = build_bitemporal_versions(
        read_valid_employee_changes(spark, data_dir), EMPLOYEE_SPEC, data_cols
    )
    comparison_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("reported", "final")
        for name in (CHANGE_SEQ, "department", "annual_salary")
    ]
    restatements = find_restatements(versions, EMPLOYEE_SPEC, closings.split(","))
    return restatements.select(
        "closing_at", *EMPLOYEE_SPEC.key, "restatement", *comparison_cols
    )


@job
def feed_state_as_of(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2021, 8, 15)
) -> DataFrame:
    """Return each employee's state as of ``at`` from the feed, and whether it had arrived by then."""
    state = feed.state_as_of(
        read_valid_employee_changes(spark, data_dir), EMPLOYEE_SPEC, at
    )
    was_known = F.col(RECEIVED_AT) <= instant(at)
    return format_periods(
        state.select(*schema_of("employee").names, was_known.alias("was_known"))
    )


def _merge_feed(
    table: VersionedTable, data_dir: str, store: TableStore
) -> VersionedTable:
    changes = read_table(table.spark, data_dir, "employee_changes")
    validated = changes.withColumn(REASON, feed.invalid(table.spec))
    merged, classified_changes = feed.apply_changes(table, validated, as_given=True)
    return store.save(merged, quarantine=refused(classified_changes))
