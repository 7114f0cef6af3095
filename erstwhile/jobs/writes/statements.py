"""Single-statement updates and deletes. Each job returns all versions of the resulting table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, PERIOD, VALID_FROM, VALID_TO
from erstwhile.jobs.common import WRITE_TIME, list_versions, read_for_writing
from erstwhile.jobs.registry import job
from erstwhile.operators import writes
from erstwhile.operators.versioning import (
    edit_current,
    disable_versioning,
    enable_versioning_with_report,
)
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import PEOPLE_COMPUTED, read_versioned
from erstwhile.sources.workspace import checkpoint


@job
def update_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Move Dispatch employees who earn under 50,000 to Fleet, with a raise of 1,500."""
    salary = F.col("annual_salary")
    table = writes.update_where(
        read_for_writing(spark, data_dir, "employee"),
        {"department": "Fleet", "annual_salary": salary + 1500},
        (F.col("department") == "Dispatch") & (salary < 50_000),
        at,
    )
    return list_versions(TableStore(spark, output_dir).save(table))


@job
def update_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Mark all people as employees, creating a new version even where the value is unchanged."""
    table = read_for_writing(spark, data_dir, "people")
    table = writes.update_all(table, {"is_employee": True}, at)
    return list_versions(TableStore(spark, output_dir).save(table))


@job
def delete_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Delete non-salespeople without logon permission, keeping their last versions in history."""
    should_delete = ~F.col("is_permitted_to_logon") & ~F.col("is_salesperson")
    table = writes.delete_where(
        read_for_writing(spark, data_dir, "people"), should_delete, at
    )
    return list_versions(TableStore(spark, output_dir).save(table))


@job
def delete_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Delete all employees, emptying the current table while keeping every version in history."""
    table = writes.delete_all(read_for_writing(spark, data_dir, "employee"), at)
    return list_versions(TableStore(spark, output_dir).save(table))


@job
def computed_columns(
    spark: SparkSession, data_dir: str, at: datetime = WRITE_TIME
) -> DataFrame:
    """Fill in missing preferred names, computing search names and languages for each version."""
    table = read_for_writing(spark, data_dir, "people").with_spec(
        computed=PEOPLE_COMPUTED
    )
    is_name_missing = F.col("preferred_name").isNull()
    table = writes.update_where(
        table, {"preferred_name": F.col("full_name")}, is_name_missing, at
    )
    output_cols = ["full_name", "preferred_name", *PEOPLE_COMPUTED]
    return list_versions(table).select("person_id", *output_cols, *PERIOD, IS_CURRENT)


@job
def edit_unversioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct current employee rows with versioning disabled, so that no history is recorded.

    Removes rows with a null or zero salary, normalizes spellings of Dispatch, and backdates rows
    that start after a gap to close it. The results of the subsequent period check are saved as the
    ``violations`` dataset.
    """
    table = disable_versioning(read_versioned(spark, data_dir, "employee"))
    last_end_df = table.history.groupBy(*table.key).agg(
        F.max(VALID_TO).alias("last_end")
    )

    def apply_corrections(current_df: DataFrame) -> DataFrame:
        department = F.regexp_replace("department", r"(?i)\A *dispatch *\z", "Dispatch")
        return checkpoint(
            current_df.filter(F.col("annual_salary") != 0)
            .join(last_end_df, table.key, "left")
            .withColumns(
                {"department": department, VALID_FROM: F.least(VALID_FROM, "last_end")}
            )
        )

    table, violations_df = enable_versioning_with_report(
        edit_current(table, apply_corrections)
    )
    return list_versions(
        TableStore(spark, output_dir).save(table, violations=violations_df)
    )
