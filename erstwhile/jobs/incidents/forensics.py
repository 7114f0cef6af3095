"""Jobs that analyze table history to determine what changed and when."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.analysis import changes
from erstwhile.functions.time import micros_between
from erstwhile.jobs.common import INCIDENT_TIME
from erstwhile.jobs.registry import job
from erstwhile.operators.intervals import find_interval_gaps
from erstwhile.operators.rows import union_with_label
from erstwhile.sources.tables import VERSIONED_PAIRS, read_versioned
from erstwhile.sources.workspace import run_concurrently


@job
def mass_change_detection(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Find timestamps at which a single write closed a large fraction of a versioned table's rows."""
    tasks = [
        partial(changes.mass_changes, read_versioned(spark, data_dir, name), one_in)
        for name in VERSIONED_PAIRS
    ]
    return union_with_label(
        "table_name", dict(zip(VERSIONED_PAIRS, run_concurrently(spark, tasks)))
    )


@job
def incident_impact(
    spark: SparkSession, data_dir: str, incident: datetime = INCIDENT_TIME
) -> DataFrame:
    """Summarize the ``people`` columns a write changed, to choose between targeted and full repair.

    A high ``changed_rows`` count with ``new_values`` equal to 1 suggests a missing WHERE clause.
    """
    column_changes = changes.get_column_changes(
        read_versioned(spark, data_dir, "people"), incident
    )
    value_counts = column_changes.groupBy("column_name", "new_value").count()
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("changed_rows"), F.count("*").alias("new_values")
    )


@job
def change_log_from_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of inserts, updates and deletes from the employee versions."""
    return changes.change_log(read_versioned(spark, data_dir, "employee"))


@job
def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all column-level changes to the employee table with their old and new values."""
    return changes.get_column_changes(read_versioned(spark, data_dir, "employee"))


@job
def snapshot_compare(
    spark: SparkSession,
    data_dir: str,
    before: datetime = datetime(2020, 1, 1),
    after: datetime = datetime(2021, 1, 1),
) -> DataFrame:
    """Return the employees added, removed or changed between two points in time."""
    return changes.diff_snapshots(
        read_versioned(spark, data_dir, "employee"), before, after
    )


@job
def existence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who were deleted and reinserted, along with the duration of each gap."""
    table = read_versioned(spark, data_dir, "employee")
    return find_interval_gaps(table.versions(), table.key).select(
        *table.key,
        F.col("gap_from").alias("deleted_at"),
        F.col("gap_to").alias("reinserted_at"),
        micros_between("gap_from", "gap_to").alias("absent_micros"),
    )
