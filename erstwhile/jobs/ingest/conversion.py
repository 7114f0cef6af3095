"""Jobs that convert existing tables to versioned tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.jobs.common import list_versions, format_periods
from erstwhile.jobs.registry import job
from erstwhile.operators import writes
from erstwhile.operators.consistency import summarize_consistency
from erstwhile.operators.reads import current_rows
from erstwhile.operators.rows import union_with_label
from erstwhile.operators.versioning import add_period, enable_versioning
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import (
    VERSIONED_PAIRS,
    read_table,
    read_pair_with_inferred_schema,
)
from erstwhile.sources.workspace import (
    checkpoint,
    run_concurrently,
    resolve_output_folder,
)
from erstwhile.spec import TableSpec
from erstwhile.table import VersionedTable

CUSTOMER_SPEC = TableSpec(key=("c_custkey",), precision=3, hidden=True)
ORDERS_SPEC = TableSpec(key=("o_orderkey",), precision=3)


@job
def add_period_now(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save ``orders`` as a versioned table with every row valid from the current UTC time."""
    table = enable_versioning(
        add_period(read_table(spark, data_dir, "orders"), ORDERS_SPEC), check=False
    )
    return format_periods(current_rows(TableStore(spark, output_dir).save(table)))


@job
def plain_table_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Version ``customer`` with hidden period columns, then apply an update and a delete.

    The update credits one market segment, and the delete removes customers with a negative
    balance. Readers of the saved table still see only the original columns. Returns all versions,
    with the period columns selected explicitly.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    customers = read_table(spark, data_dir, "customer")
    table = enable_versioning(
        add_period(customers, CUSTOMER_SPEC, datetime(2024, 1, 1))
    )
    balance = F.col("c_acctbal")
    in_building_segment = F.col("c_mktsegment") == "BUILDING"
    balance_update = {"c_acctbal": balance + 100}
    table = writes.update_where(
        table, balance_update, in_building_segment, datetime(2024, 2, 1)
    )
    table = writes.delete_where(table, balance < 0, datetime(2024, 3, 1))
    store = TableStore(
        spark, output_dir, history_dir or f"{output_dir}/customer_history"
    )
    return list_versions(store.save(table))


@job
def attach_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enable versioning for each pair of current and history tables that passes the consistency check.

    Pairs that pass are saved under their table name, and the rest are left unchanged. Returns the
    consistency summary for each pair.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    tasks = [
        partial(
            _attach,
            read_pair_with_inferred_schema(spark, data_dir, name),
            f"{output_dir}/{name}",
        )
        for name in VERSIONED_PAIRS
    ]
    return union_with_label(
        "table_name", dict(zip(VERSIONED_PAIRS, run_concurrently(spark, tasks)))
    )


def _attach(pair: VersionedTable, path: str) -> DataFrame:
    is_consistent = (F.col("faulty_rows") == 0) & (F.col("overlapping_keys") == 0)
    summary = checkpoint(
        summarize_consistency(pair).withColumn("attached", is_consistent)
    )
    if summary.first()["attached"]:
        TableStore(pair.spark, path).save(enable_versioning(pair, check=False))
    return summary
