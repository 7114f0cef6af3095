"""Point-in-time and time-range queries over a whole table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, VALID_FROM, VALID_TO
from erstwhile.functions import periods
from erstwhile.functions.time import instant, shift_timestamp
from erstwhile.jobs.common import format_periods
from erstwhile.jobs.registry import job
from erstwhile.operators import reads
from erstwhile.operators.rows import union_with_label
from erstwhile.sources.tables import read_versioned

# Timestamps of bulk writes, where the period queries return different results.
EMPLOYEE_CHANGE_TIME = datetime(2021, 5, 5, 23, 39, 14, 462000)
PEOPLE_LOWER_BOUND = datetime(2016, 5, 31, 23, 12)
PEOPLE_UPPER_BOUND = datetime(2016, 5, 31, 23, 13)


@job
def period_query_report(
    spark: SparkSession, data_dir: str, change_time: datetime = EMPLOYEE_CHANGE_TIME
) -> DataFrame:
    """Run the current-row query and all five period queries around a change, labelled by type."""
    table = read_versioned(spark, data_dir, "employee")
    day_before = shift_timestamp(change_time, -1, "DAY")
    ms_before = shift_timestamp(change_time, -1, "MILLISECOND")
    ms_after = shift_timestamp(change_time, 1, "MILLISECOND")
    conditions = {
        "CURRENT": F.col(IS_CURRENT),
        "ALL": F.lit(True),
        "AS OF": periods.is_valid_at(ms_before),
        "BETWEEN": periods.alive_between(day_before, change_time),
        "FROM TO": periods.alive_from_to(day_before, change_time),
        "CONTAINED IN": periods.lies_within(day_before, ms_after),
    }
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    labelled_df = table.versions().select(
        F.explode(labels).alias("query_type"), *table.schema.names
    )
    return format_periods(labelled_df.filter(F.col("query_type").isNotNull()))


@job
def current_rows_hidden_period(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2021, 5, 5, 23, 54, 30, 728000),
) -> DataFrame:
    """Read the current employees and those as of a timestamp, with the period columns hidden."""
    table = read_versioned(spark, data_dir, "employee").with_spec(hidden=True)
    results = {"CURRENT": reads.current_rows(table), "AS OF": reads.as_of(table, at)}
    return union_with_label("query_type", results)


@job
def history_search(
    spark: SparkSession, data_dir: str, change_time: datetime = EMPLOYEE_CHANGE_TIME
) -> DataFrame:
    """Search the history of three departments for high salaries and for one bulk change."""
    change_ts = instant(change_time)
    is_affected = (F.col(VALID_FROM) == change_ts) | (F.col(VALID_TO) == change_ts)
    return format_periods(
        reads.history_rows(read_versioned(spark, data_dir, "employee"))
        .filter(F.col("department").isin("Dispatch", "Billing", "Returns & Repairs"))
        .filter(F.col("job_position") != "Clerk")
        .filter((F.col("annual_salary") > 60_000) | is_affected)
    )


@job
def people_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all current and historical versions of the people table."""
    people = read_versioned(spark, data_dir, "people")
    return format_periods(reads.all_versions(people, also=[IS_CURRENT]))


@job
def people_as_of(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2016, 3, 13, 8)
) -> DataFrame:
    """Read the people table as of a timestamp."""
    people = read_versioned(spark, data_dir, "people")
    return format_periods(reads.as_of(people, at, also=[IS_CURRENT]))


@job
def people_between(
    spark: SparkSession,
    data_dir: str,
    lower: datetime = PEOPLE_LOWER_BOUND,
    upper: datetime = PEOPLE_UPPER_BOUND,
) -> DataFrame:
    """Read the people versions valid in a range, including those starting at its upper bound."""
    people = read_versioned(spark, data_dir, "people")
    return format_periods(reads.between(people, lower, upper, also=[IS_CURRENT]))


@job
def people_from_to(
    spark: SparkSession,
    data_dir: str,
    lower: datetime = PEOPLE_LOWER_BOUND,
    upper: datetime = PEOPLE_UPPER_BOUND,
) -> DataFrame:
    """Read the people versions valid in a range, excluding those starting at its upper bound."""
    people = read_versioned(spark, data_dir, "people")
    return format_periods(reads.from_to(people, lower, upper, also=[IS_CURRENT]))


@job
def people_contained_in(
    spark: SparkSession,
    data_dir: str,
    lower: datetime = PEOPLE_LOWER_BOUND,
    upper: datetime = PEOPLE_UPPER_BOUND,
) -> DataFrame:
    """Read the people versions that both start and end within a range."""
    people = read_versioned(spark, data_dir, "people")
    return format_periods(reads.contained_in(people, lower, upper, also=[IS_CURRENT]))
