"""End-to-end sequence of writes against a stored table."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT
from erstwhile.errors import VersioningError
from erstwhile.jobs.common import WRITE_TIME, sum_money
from erstwhile.jobs.registry import job
from erstwhile.operators import writes
from erstwhile.operators.constraints import value_violation_reason
from erstwhile.operators.rows import union_with_label
from erstwhile.operators.versioning import truncate
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import EMPLOYEE_SPEC, read_table, read_versioned
from erstwhile.table import CURRENT, HISTORY


@job
def employee_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
) -> DataFrame:
    """Run an insert, update, delete and delete-all on successive days, saving each result.

    The last release records that truncate and drop are rejected, since they would lose versions.
    Returns row counts and salary totals by department, before the first write and after each one.
    """
    is_hire = (
        F.col("employee_id").isNull() & value_violation_reason(EMPLOYEE_SPEC).isNull()
    )
    hires_df = read_table(spark, data_dir, "employee_intake").filter(is_hire)
    updates = {"department": "Field Service"}
    in_help_desk = F.col("department") == "Help Desk"
    write_steps = [
        lambda table, write_time: writes.insert_with_identity(
            table, hires_df, "intake_id", write_time
        )[0],
        lambda table, write_time: writes.update_where(
            table, updates, in_help_desk, write_time
        ),
        lambda table, write_time: writes.delete_where(
            table, F.col("annual_salary") < 30_000, write_time
        ),
        writes.delete_all,
    ]

    store = TableStore(spark, output_dir)
    snapshots = [store.save(read_versioned(spark, data_dir, "employee"))]
    for day_offset, write in enumerate(write_steps):
        snapshots.append(
            store.save(
                write(
                    writes.without_write_guard(snapshots[-1]),
                    at + timedelta(day_offset),
                )
            )
        )
    store.publish({}, {"refused": _collect_rejected_operations(store)})

    is_current = F.col(IS_CURRENT)
    return (
        union_with_label(
            "step_no", {step: table.versions() for step, table in enumerate(snapshots)}
        )
        .groupBy("step_no", "department")
        .agg(
            F.count_if(is_current).alias("current_rows"),
            F.count_if(~is_current).alias("history_rows"),
            sum_money(F.when(is_current, F.col("annual_salary"))).alias(
                "current_salary"
            ),
        )
    )


def _collect_rejected_operations(store: TableStore) -> list[str]:
    error_messages = []
    for part in (CURRENT, HISTORY):
        for operation in (partial(truncate, store.load()), store.drop):
            try:
                operation(part)
            except VersioningError as error:
                error_messages.append(str(error))
    return error_messages
