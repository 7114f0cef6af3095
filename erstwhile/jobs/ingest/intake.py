"""Jobs that validate a batch of submitted employee rows and write the valid ones.

Jobs that write also publish rejected rows, with a rejection reason, to the ``quarantine`` dataset.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import INSERT, OP, REASON, UPDATE, VALID_FROM, VALID_TO
from erstwhile.functions.logic import first_matching_label
from erstwhile.functions.time import parse_timestamp, truncate
from erstwhile.jobs.common import (
    WRITE_TIME,
    list_versions,
    format_periods,
    read_for_writing,
)
from erstwhile.jobs.registry import job
from erstwhile.operators import constraints, writes
from erstwhile.operators.constraints import get_valid_rows, refused
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import EMPLOYEE_SPEC, read_table
from erstwhile.sources.workspace import checkpoint


@job
def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every not-null, length and primary-key violation in the batch."""
    return constraints.find_constraint_violations(
        _read_intake(spark, data_dir), EMPLOYEE_SPEC, "intake_id"
    )


@job
def convert_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse submission times at micro- and millisecond precision, flagging missing and invalid values."""
    submitted_text = F.nullif(F.trim("submitted_text"), F.lit(""))
    status = first_matching_label(
        {
            "missing": submitted_text.isNull(),
            "invalid": F.col("at_micros").isNull(),
            "ok": F.lit(True),
        }
    )
    parsed = _read_intake(spark, data_dir).withColumn(
        "at_micros", parse_timestamp(submitted_text)
    )
    at_millis = truncate("at_micros", 3).alias("at_millis")
    return parsed.select("intake_id", status.alias("status"), "at_micros", at_millis)


@job
def insert_with_identity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Insert new hires with consecutive generated IDs, in submission order.

    The saved table tracks the highest ID assigned. Returns the inserted rows.
    """
    new_hires = _read_intake(spark, data_dir).filter(F.col("employee_id").isNull())
    validated = new_hires.withColumn(
        REASON, constraints.value_violation_reason(EMPLOYEE_SPEC)
    )
    table = read_for_writing(spark, data_dir, "employee")
    table, inserted = writes.insert_with_identity(
        table, get_valid_rows(validated), "intake_id", at
    )
    TableStore(spark, output_dir).save(table, quarantine=refused(validated))
    return format_periods(inserted.select("intake_id", *table.schema.names))


@job
def insert_explicit_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Insert rows that have an explicit ID, rejecting invalid rows and existing or duplicate keys.

    Returns the outcome for each row with an explicit ID, and its period if it was inserted.
    """
    table = read_for_writing(spark, data_dir, "employee")
    validated = _validate_keyed_rows(spark, data_dir)
    validated = constraints.reject_existing_keys(validated, table.current, table.key)
    validated = checkpoint(constraints.reject_duplicate_keys(validated, table.key))
    table = writes.insert(table, get_valid_rows(validated), at, check_keys=False)
    TableStore(spark, output_dir).save(table, quarantine=refused(validated))

    reason = F.col(REASON)
    is_invalid = reason.isin(constraints.NULL_VALUE, constraints.TOO_LONG)
    outcome = F.coalesce(
        first_matching_label({"inserted": reason.isNull(), "invalid": is_invalid}),
        reason,
    )
    outcomes = validated.select(
        "intake_id",
        "employee_id",
        outcome.alias("outcome"),
        F.when(reason.isNull(), EMPLOYEE_SPEC.stamp(at)).alias(VALID_FROM),
        F.when(reason.isNull(), EMPLOYEE_SPEC.open_end).alias(VALID_TO),
    )
    return format_periods(outcomes)


@job
def update_from_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Update position, department and salary from the batch, rejecting duplicate keys.

    Returns all versions after the update.
    """
    table = read_for_writing(spark, data_dir, "employee")
    validated = _validate_keyed_rows(spark, data_dir)
    validated = checkpoint(constraints.reject_duplicate_keys(validated, table.key))
    update_cols = ["job_position", "department", "annual_salary"]
    table = writes.update_from(
        table, get_valid_rows(validated), update_cols, at, check_keys=False
    )
    return list_versions(
        TableStore(spark, output_dir).save(table, quarantine=refused(validated))
    )


@job
def intake_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Upsert each employee's latest valid row, writing history only for rows that change.

    Returns the current rows after the merge, each labeled ``inserted``, ``updated`` or ``kept``.
    """
    table = read_for_writing(spark, data_dir, "employee")
    validated = constraints.validate_rows(_read_intake(spark, data_dir), EMPLOYEE_SPEC)
    validated = checkpoint(
        constraints.reject_superseded(validated, table.key, "intake_id")
    )
    table, diff = writes.merge(table, get_valid_rows(validated), at)
    table = TableStore(spark, output_dir).save(table, quarantine=refused(validated))

    op = F.col(OP)
    action = first_matching_label(
        {"inserted": op == INSERT, "updated": op == UPDATE, "kept": F.lit(True)}
    )
    current = table.current.join(diff.select(*table.key, OP), table.key, "left")
    return format_periods(
        current.select(*table.schema.names, action.alias("merge_action"))
    )


def _read_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_intake")


def _validate_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed_rows = _read_intake(spark, data_dir).filter(F.col("employee_id").isNotNull())
    return constraints.validate_rows(keyed_rows, EMPLOYEE_SPEC)
