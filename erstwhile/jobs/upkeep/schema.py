"""Schema evolution. Each job rewrites the current and history tables and returns all versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erstwhile.jobs.common import list_versions
from erstwhile.jobs.registry import job
from erstwhile.operators import evolution
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import read_versioned


@job
def retype_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "annual_salary",
    data_type: str = "decimal(19,4)",
) -> DataFrame:
    """Change the type of an employee column, failing if any value is null or does not fit."""
    table = read_versioned(spark, data_dir, "employee")
    table = evolution.alter_column(table, column, data_type, nullable=False)
    return list_versions(TableStore(spark, output_dir).save(table))


@job
def drop_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "annual_salary",
) -> DataFrame:
    """Drop a data column from the employee table and from its history."""
    table = evolution.drop_column(read_versioned(spark, data_dir, "employee"), column)
    return list_versions(TableStore(spark, output_dir).save(table))


@job
def reduce_period_precision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    precision: int = 3,
) -> DataFrame:
    """Truncate the period columns of the people table to fewer fractional-second digits."""
    table = evolution.reduce_precision(
        read_versioned(spark, data_dir, "people"), precision
    )
    return list_versions(TableStore(spark, output_dir).save(table))
