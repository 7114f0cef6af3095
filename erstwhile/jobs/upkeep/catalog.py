"""Retention enforcement and reports based on the table catalog and stored files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.analysis.catalog import describe_tables, get_retention_policies
from erstwhile.columns import PERIOD
from erstwhile.jobs.common import WRITE_TIME, format_periods
from erstwhile.jobs.registry import job
from erstwhile.operators.maintenance import apply_retention
from erstwhile.operators.rows import empty_dataframe, union_all, union_with_label
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import VERSIONED_PAIRS, read_table, read_versioned
from erstwhile.sources.workspace import run_concurrently, resolve_output_folder
from erstwhile.spec import Retention
from erstwhile.table import CURRENT, HISTORY

_RETAINED_ROWS_SCHEMA = """
    table_id bigint, table_name string, row_id bigint, valid_from timestamp_ntz,
    valid_to timestamp_ntz
"""


@job
def retention_enforcement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = WRITE_TIME,
) -> DataFrame:
    """Delete expired history from each versioned table with a retention policy enabled.

    Policies come from the catalog. Each table is saved under its ``table_id``, with its current
    rows unchanged. Later runs resume from the saved table and rewrite only what has expired since.
    Returns the id and period of each retained history row.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    catalog_df = read_table(spark, data_dir, "table_catalog")

    def enforce_retention(
        table_id: int, table_name: str, retention: Retention
    ) -> DataFrame:
        store = TableStore(spark, f"{output_dir}/{table_id}")
        table = (
            store.load()
            if store.release
            else read_versioned(spark, data_dir, table_name)
        )
        table = store.save(apply_retention(table.with_spec(retention=retention), now))
        label_cols = F.lit(table_id).alias("table_id"), F.lit(table_name).alias(
            "table_name"
        )
        return table.history.select(
            *label_cols, F.col(table.key[0]).alias("row_id"), *PERIOD
        )

    policies = get_retention_policies(catalog_df, VERSIONED_PAIRS)
    retained_dfs = run_concurrently(
        spark, [partial(enforce_retention, *policy) for policy in policies]
    )
    return format_periods(
        union_all([empty_dataframe(spark, _RETAINED_ROWS_SCHEMA), *retained_dfs])
    )


@job
def versioning_report(
    spark: SparkSession, data_dir: str, now: datetime = WRITE_TIME
) -> DataFrame:
    """Report each table's role, history table, retention and current/closed/expired row counts."""
    tables = {name: read_versioned(spark, data_dir, name) for name in VERSIONED_PAIRS}
    return describe_tables(read_table(spark, data_dir, "table_catalog"), tables, now)


@job
def storage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the employee table with monthly history partitions; report rows, bytes, compression."""
    store = TableStore(spark, output_dir)
    store.save(
        read_versioned(spark, data_dir, "employee").with_spec(history_grain="month")
    )
    storage_stats = {
        "employee": store.storage(CURRENT),
        "employee_history": store.storage(HISTORY),
    }
    return union_with_label("table_name", storage_stats)
