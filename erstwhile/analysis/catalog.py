"""Table catalog queries: roles, history tables, retention policies and actual row counts."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, VALID_TO
from erstwhile.functions.logic import first_matching_label
from erstwhile.functions.periods import retention_cutoff
from erstwhile.functions.time import MICROS_PER_DAY, Instant, instant, micros_between
from erstwhile.operators.rows import union_with_label
from erstwhile.spec import Retention
from erstwhile.table import VersionedTable

# Maps each table role to its temporal_type code in the catalog.
TABLE_ROLES = {"plain": 0, "history": 1, "versioned": 2}


class RetentionPolicy(NamedTuple):
    table_id: int
    table_name: str
    retention: Retention


def get_retention_policies(
    catalog: DataFrame, table_names: Collection[str]
) -> list[RetentionPolicy]:
    """Return the retention policies of the versioned tables in ``table_names``."""
    return [
        RetentionPolicy(
            entry.table_id,
            entry.table_name,
            Retention(
                entry.retention_period, entry.retention_unit, entry.retention_enabled
            ),
        )
        for entry in _filter_versioned_entries(catalog, table_names).collect()
    ]


def describe_tables(
    catalog: DataFrame, tables: Mapping[str, VersionedTable], now: Instant
) -> DataFrame:
    """Return each catalog entry with its role, history table and retention settings.

    Entries for ``tables`` also include ``live_rows``, ``closed_rows`` and ``expired_rows``.
    Expired rows are counted even if retention is disabled.
    """
    history_names = catalog.select(
        F.col("table_id").alias("history_table_id"),
        F.concat_ws(".", "table_schema", "table_name").alias("history_name"),
    )
    role = first_matching_label(
        {name: F.col("temporal_type") == n for name, n in TABLE_ROLES.items()}
    )
    metadata = catalog.join(history_names, "history_table_id", "left").select(
        "table_id",
        "table_name",
        role.alias("table_role"),
        "history_name",
        "retention_enabled",
        "retention_period",
        "retention_unit",
    )
    return metadata.join(_count_table_rows(catalog, tables, now), "table_id", "left")


def _filter_versioned_entries(
    catalog: DataFrame, table_names: Collection[str]
) -> DataFrame:
    is_versioned = F.col("temporal_type") == TABLE_ROLES["versioned"]
    return catalog.filter(is_versioned & F.col("table_name").isin(*table_names))


def _count_table_rows(
    catalog: DataFrame, tables: Mapping[str, VersionedTable], now: Instant
) -> DataFrame:
    """Count the live, closed and expired rows of each table.

    Retention cutoffs are a whole number of days before ``now``, so rows are pre-aggregated by age
    in days.
    """

    def ceil_days_since(timestamp: Column) -> Column:
        elapsed = micros_between(timestamp, instant(now)) + (MICROS_PER_DAY - 1)
        return F.call_function("div", elapsed, F.lit(MICROS_PER_DAY))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    versions = union_with_label(
        "table_name", {name: t.versions() for name, t in tables.items()}
    )
    age = ceil_days_since(F.col(VALID_TO)).alias("age")
    counts_by_age = versions.groupBy("table_name", IS_CURRENT, age).count()
    cutoff = retention_cutoff(now, F.col("retention_period"), F.col("retention_unit"))
    is_closed = ~F.col(IS_CURRENT)
    return (
        _filter_versioned_entries(catalog, tables)
        .join(counts_by_age, "table_name", "left")
        .groupBy("table_id")
        .agg(
            count_rows_where(~is_closed).alias("live_rows"),
            count_rows_where(is_closed).alias("closed_rows"),
            count_rows_where(
                is_closed & (F.col("age") > ceil_days_since(cutoff))
            ).alias("expired_rows"),
        )
    )
