"""Expose versioned tables as Spark SQL temporary views and table functions."""

from __future__ import annotations

from erstwhile.columns import PERIOD
from erstwhile.errors import SchemaError
from erstwhile.operators import reads
from erstwhile.operators.rows import union_all
from erstwhile.sources.layouts import END_DATE, END_PARTITION, START_DATE
from erstwhile.table import VersionedTable

_INSTANT_PARAMS = ("_at",)
_RANGE_PARAMS = ("_lower", "_upper")

# Each period query is defined by its parameters, a row predicate and a history pruning predicate.
_ALIVE_PRUNING_SQL = """
    {end} >= date({0}) AND {partition} >= trunc(date({0}), '{grain}')
    AND ({start} IS NULL OR {start} <= date({1}))
"""
_WITHIN_PRUNING_SQL = """
    {end} <= date({1}) AND {partition} <= date({1}) AND ({start} IS NULL OR {start} >= date({0}))
"""
_PERIOD_FUNCTIONS = {
    "as_of": (
        _INSTANT_PARAMS,
        "valid_from <= _at AND valid_to > _at",
        _ALIVE_PRUNING_SQL,
    ),
    "between": (
        _RANGE_PARAMS,
        "valid_from <= _upper AND valid_to > _lower",
        _ALIVE_PRUNING_SQL,
    ),
    "from_to": (
        _RANGE_PARAMS,
        "valid_from < _upper AND valid_to > _lower",
        _ALIVE_PRUNING_SQL,
    ),
    "contained_in": (
        _RANGE_PARAMS,
        "valid_from >= _lower AND valid_to <= _upper",
        _WITHIN_PRUNING_SQL,
    ),
}


def register_views(table: VersionedTable, name: str) -> None:
    """Register session-scoped views and functions for querying a table with ``spark.sql``.

    Creates the views ``name`` (current rows), ``name_history`` and ``name_all``. Period queries
    are registered as table functions that accept literals or bound parameters::

        SELECT * FROM employee_as_of(:at)
        SELECT * FROM employee_between(:at - INTERVAL 1 DAY, :at)

    ``name_from_to`` and ``name_contained_in`` work the same way. Hidden period columns appear only
    in ``name_history`` and ``name_all``. The functions prune stored history as ``reads`` does.
    """
    if not (name.isascii() and name.isidentifier()):
        raise SchemaError(f"{name!r} is not a plain SQL name")
    current_df = reads.current_rows(table)
    current_df.createOrReplaceTempView(name)
    reads.history_rows(table).createOrReplaceTempView(f"{name}_history")
    reads.all_versions(table, also=PERIOD).createOrReplaceTempView(f"{name}_all")
    helper_columns = {"start": START_DATE, "end": END_DATE, "partition": END_PARTITION}
    datasets = (table.current_data, table.history_data)
    dated_df = union_all(
        dataset.with_helpers(*helper_columns.values()) for dataset in datasets
    )
    table.with_computed(dated_df).createOrReplaceTempView(f"_{name}_dated")
    has_yearly_partitions = any(
        folder.grain == "year" for folder in table.history_data.folders
    )
    grain = "year" if has_yearly_partitions else "month"
    select_list = ", ".join(f"`{column}`" for column in current_df.columns)
    for suffix, (bounds, condition, pruning_sql) in _PERIOD_FUNCTIONS.items():
        parameters = ", ".join(f"{bound} TIMESTAMP_NTZ" for bound in bounds)
        table.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_{suffix}({parameters}) RETURNS TABLE "
            f"RETURN SELECT {select_list} FROM _{name}_dated "
            f"WHERE {condition} AND {pruning_sql.format(bounds[0], bounds[-1], grain=grain, **helper_columns)}"
        )
