"""Shared defaults, readers and output formatting for jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, KNOWN_PERIOD, PERIOD
from erstwhile.functions.time import format_timestamp
from erstwhile.operators.feed import filter_valid_changes
from erstwhile.operators.reads import all_versions
from erstwhile.operators.writes import without_write_guard
from erstwhile.sources.tables import (
    EMPLOYEE_SPEC,
    read_table,
    read_versioned,
    schema_of,
)
from erstwhile.table import VersionedTable

# Default effective time for writes: the first day after the source data ends.
# The CLI passes the current time instead.
WRITE_TIME = datetime(2021, 11, 1)

# Time of the incident in which an unfiltered update set is_employee on every row of people.
INCIDENT_TIME = datetime(2021, 10, 26, 18, 53, 8, 816458)


def format_periods(df: DataFrame) -> DataFrame:
    """Format the period columns of ``df`` as strings."""
    period_cols = [name for name in (*PERIOD, *KNOWN_PERIOD) if name in df.columns]
    return df.withColumns({name: format_timestamp(name) for name in period_cols})


def list_versions(table: VersionedTable) -> DataFrame:
    """Return all versions of a table, with ``is_current`` and the period columns as strings."""
    return format_periods(all_versions(table, also=(*PERIOD, IS_CURRENT)))


def sum_money(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of ``amount``, or 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


def read_for_writing(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """Load a versioned table for a job that writes to it.

    A table saved by a job rejects backdated writes. A raw pair of current and history files is
    loaded with ``without_write_guard``: its periods have not been validated, and reporting invalid
    ones is left to ``check_periods``.
    """
    table = read_versioned(spark, data_dir, name)
    is_saved = all(folder.write for folder in table.current_data.folders)
    return table if is_saved else without_write_guard(table)


def empty_employee_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable.empty(spark, schema_of("employee"), EMPLOYEE_SPEC)


def read_valid_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_changes(
        read_table(spark, data_dir, "employee_changes"), EMPLOYEE_SPEC.key
    )


def read_backup_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the manifest and the records of the backup store."""
    return read_table(spark, data_dir, "backup_sets"), read_table(
        spark, data_dir, "backup_rows"
    )
