"""Headcount and payroll by department over time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.analysis import population
from erstwhile.functions.time import MonthRange, to_utc
from erstwhile.jobs.registry import job
from erstwhile.operators.views import register_views
from erstwhile.sources.tables import read_versioned

_TRANSFERS_SQL = """
    SELECT earlier.department AS from_department, later.department AS to_department,
        count(*) AS employees
    FROM (
        SELECT employee_id, max_by(department, struct(valid_from, department)) AS department
        FROM staff_as_of(CAST(:at AS timestamp_ntz) - make_ym_interval(0, :months))
        GROUP BY employee_id
    ) earlier
    JOIN (
        SELECT employee_id, max_by(department, struct(valid_from, department)) AS department
        FROM staff_as_of(:at) GROUP BY employee_id
    ) later USING (employee_id)
    WHERE earlier.department <> later.department
    GROUP BY from_department, to_department
"""


@job
def monthly_headcount_payroll(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2019, 1, 1),
    last_month: date = date(2021, 11, 1),
) -> DataFrame:
    """Report headcount and payroll by department at the start of each month."""
    table = read_versioned(spark, data_dir, "employee")
    months = MonthRange(first_month, last_month)
    return population.compute_monthly_totals(
        table, "department", "annual_salary", months
    ).select(
        "month_start",
        "department",
        F.col("keys").alias("headcount"),
        F.col("total").cast("decimal(38,2)").alias("payroll"),
    )


@job
def time_weighted_payroll(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2019, 1, 1),
    last_month: date = date(2021, 10, 1),
) -> DataFrame:
    """Report person-days and time-weighted mean salary by department and month."""
    table = read_versioned(spark, data_dir, "employee")
    months = MonthRange(first_month, last_month)
    means_df = population.compute_time_weighted_means(
        table, "department", "annual_salary", months
    )
    return means_df.withColumnsRenamed(
        {"row_days": "person_days", "mean": "mean_salary"}
    )


@job
def peak_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each department's peak headcount and when it occurred."""
    peaks_df = population.compute_peak_key_counts(
        read_versioned(spark, data_dir, "employee"), "department"
    )
    return peaks_df.withColumnRenamed("peak", "peak_headcount")


@job
def department_transfers(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2021, 1, 1),
    months: int = 12,
) -> DataFrame:
    """Count transfers between departments by joining two snapshots taken ``months`` months apart.

    The job registers the ``staff`` views and queries them with parameterized SQL.
    """
    register_views(read_versioned(spark, data_dir, "employee"), "staff")
    return spark.sql(_TRANSFERS_SQL, {"at": to_utc(at).isoformat(), "months": months})
