"""Capacity planning: the drivers and rate of history and backup growth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from erstwhile.analysis import capacity
from erstwhile.analysis.changes import get_most_versioned_keys
from erstwhile.functions.time import MonthRange
from erstwhile.jobs.common import read_valid_employee_changes
from erstwhile.jobs.registry import job
from erstwhile.sources.tables import EMPLOYEE_SPEC, read_table, read_versioned


@job
def most_versioned_employees(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the employees with the most versions, along with the total version count."""
    return get_most_versioned_keys(read_versioned(spark, data_dir, "employee"), count)


@job
def approx_diff_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many keys a daily differential backup must scan, given monthly full backups."""
    daily_df = capacity.estimate_daily_distinct_keys(
        read_valid_employee_changes(spark, data_dir), EMPLOYEE_SPEC.key
    )
    return daily_df.withColumnRenamed("month_keys", "keys_since_full")


@job
def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find each month's hot employee keys in the change feed, which will bloat history."""
    changes_df = read_table(spark, data_dir, "employee_changes")
    return capacity.find_monthly_hot_keys(changes_df, "employee_id", share)


@job
def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long versions stay current in each department, to choose retention periods."""
    history_df = read_versioned(spark, data_dir, "employee").history
    return capacity.estimate_lifetime_quantiles(history_df, "department", (50, 90, 99))


@job
def history_growth_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2019, 1, 1),
    last_month: date = date(2021, 5, 1),
    months_ahead: int = 9,
) -> DataFrame:
    """Fit a growth trend to each department's history and forecast its size."""
    history_df = read_versioned(spark, data_dir, "employee").history
    months = MonthRange(first_month, last_month)
    return capacity.forecast_growth(history_df, "department", months, months_ahead)
