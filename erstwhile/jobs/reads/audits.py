"""Jobs that process a table of audit requests as a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import PERIOD
from erstwhile.functions.logic import any_of
from erstwhile.functions.periods import alive_between, alive_from_to, lies_within
from erstwhile.jobs.common import format_periods
from erstwhile.jobs.registry import job
from erstwhile.operators import reads
from erstwhile.operators.temporal_joins import as_of_join, lookback_join, range_join
from erstwhile.sources.tables import read_table, read_versioned

_RANGE_PREDICATES = {
    "between": alive_between,
    "from_to": alive_from_to,
    "contained_in": lies_within,
}


@job
def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered, sorted versions of each employee referenced by an audit request."""
    requests = read_table(spark, data_dir, "audit_requests")
    return format_periods(
        reads.audit_trail(read_versioned(spark, data_dir, "employee"), requests)
    )


@job
def as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each point-in-time request to the employee version valid at the requested timestamp."""
    table = read_versioned(spark, data_dir, "employee")
    requests = read_table(spark, data_dir, "audit_requests").filter(
        F.col("period_form") == "as_of"
    )
    joined = as_of_join(
        requests, reads.all_versions(table), table.key, "lower_at", "version"
    )
    version_cols = [f"version.{name}" for name in (*table.data_columns, *PERIOD)]
    is_found = F.col("version").isNotNull().alias("is_found")
    return format_periods(
        joined.select("request_id", "employee_id", *version_cols, is_found)
    )


@job
def period_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each range request to the employee versions that match its range type and bounds."""
    table = read_versioned(spark, data_dir, "employee")
    range_type = F.col("period_form")
    requests = read_table(spark, data_dir, "audit_requests").filter(
        range_type.isin(*_RANGE_PREDICATES)
    )
    bounds = ("lower_at", "upper_at")
    in_range = any_of(
        (range_type == name) & predicate(*map(F.col, bounds))
        for name, predicate in _RANGE_PREDICATES.items()
    )
    joined = range_join(
        requests, reads.all_versions(table), table.key, bounds, in_range
    )
    return format_periods(joined.select("request_id", *table.schema.names))


@job
def audit_lookback(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the latest ``count`` versions up to each request's timestamp, keeping unmatched requests."""
    table = read_versioned(spark, data_dir, "employee")
    requests = read_table(spark, data_dir, "audit_requests")
    joined = lookback_join(
        requests, reads.all_versions(table), table.key, "lower_at", count
    )
    return format_periods(joined.select("request_id", "place", *table.schema.names))
