"""Current, point-in-time and time-range reads of a versioned table.

Every read is a filter over a union, with no shuffle. It returns the table's visible columns,
including computed ones. ``also`` selects columns that are omitted by default: ``is_current``, and
the period columns if the table hides them. An added ``key_filter`` is pushed down to the file scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, PERIOD, VALID_FROM, VALID_TO
from erstwhile.functions import periods
from erstwhile.functions.time import Instant
from erstwhile.operators.joins import salted_join
from erstwhile.operators.ordering import OrderedRows, total
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable


def current_rows(table: VersionedTable, also: Sequence[str] = ()) -> DataFrame:
    """Return the current rows without scanning history."""
    return _select_visible_columns(
        table, table.current.withColumn(IS_CURRENT, F.lit(True)), also
    )


def history_rows(table: VersionedTable) -> DataFrame:
    """Return the closed versions, always with period columns, without scanning current rows."""
    return _select_visible_columns(table, table.history, PERIOD)


def all_versions(table: VersionedTable, also: Sequence[str] = ()) -> DataFrame:
    """Return the union of current and history rows."""
    return _select_visible_columns(table, table.versions(), also)


def as_of(table: VersionedTable, at: Instant, also: Sequence[str] = ()) -> DataFrame:
    """Return a snapshot of the table as of ``at``."""
    return _select_visible_columns(
        table, table.versions(at, starting_by=at).filter(periods.is_valid_at(at)), also
    )


def just_before(
    table: VersionedTable, at: Instant, also: Sequence[str] = ()
) -> DataFrame:
    """Return a snapshot of the table one tick before ``at``, excluding writes made at ``at``."""
    versions_df = table.versions(at, starting_by=at)
    return _select_visible_columns(
        table, versions_df.filter(periods.is_valid_just_before(at)), also
    )


def between(
    table: VersionedTable, lower: Instant, upper: Instant, also: Sequence[str] = ()
) -> DataFrame:
    """Return the versions valid during a range, including those that start at ``upper``."""
    versions_df = table.versions(lower, starting_by=upper)
    return _select_visible_columns(
        table, versions_df.filter(periods.alive_between(lower, upper)), also
    )


def from_to(
    table: VersionedTable, lower: Instant, upper: Instant, also: Sequence[str] = ()
) -> DataFrame:
    """Return the versions valid during a range, excluding those that start at ``upper``."""
    versions_df = table.versions(lower, starting_by=upper)
    return _select_visible_columns(
        table, versions_df.filter(periods.alive_from_to(lower, upper)), also
    )


def contained_in(
    table: VersionedTable, lower: Instant, upper: Instant, also: Sequence[str] = ()
) -> DataFrame:
    """Return the versions that both start and end within a range, bounds inclusive."""
    versions_df = table.versions(ending_by=upper, starting_from=lower)
    return _select_visible_columns(
        table, versions_df.filter(periods.lies_within(lower, upper)), also
    )


def key_filter(table: VersionedTable, keys: Collection[Any]) -> Column:
    """Build a predicate that matches a small set of ``keys``, given as tuples for a composite key.

    Each key column also gets its own ``IN`` predicate, which Parquet can check against row group
    statistics and Bloom filters to skip row groups without reading them.
    """
    key_types = [table.schema[name].dataType for name in table.key]
    key_tuples = [key if len(key_types) > 1 else (key,) for key in keys]
    key_literals = [
        [F.lit(v).cast(dtype) for v, dtype in zip(key, key_types)]
        for key in key_tuples
        if None not in key
    ]
    condition = F.lit(True)
    if len(key_types) > 1:
        key_structs = [
            F.struct(*[v.alias(name) for v, name in zip(key, table.key)])
            for key in key_literals
        ]
        condition = F.struct(*table.key).isin(key_structs)
    for index, name in enumerate(table.key):
        condition &= F.col(name).isin([key[index] for key in key_literals])
    return condition


def audit_trail(table: VersionedTable, keys: DataFrame | Collection[Any]) -> DataFrame:
    """Return all versions of ``keys``, sorted by key and period end.

    Pass a DataFrame for any number of keys, or a small collection of values, as for ``key_filter``,
    to avoid a full scan. ``version_no`` numbers each key's distinct periods from 1; duplicate
    periods share a number.
    """
    # Use the source partition ID as the last sort key so duplicate periods can span partitions.
    partition_id = F.spark_partition_id().alias("_origin")
    if isinstance(keys, DataFrame):
        keys_df = keys.select(*table.key).distinct()
        versions_df = salted_join(
            table.versions().select("*", partition_id), keys_df, table.key, "left_semi"
        )
    else:
        versions_df = (
            table.versions().filter(key_filter(table, keys)).select("*", partition_id)
        )
    versions_df = checkpoint(versions_df)
    order_by = [VALID_TO, VALID_FROM]
    version_numbers = OrderedRows.grouped(
        versions_df, table.key, order_by, version_no=F.lit(1)
    )
    version_numbers = version_numbers.through(version_no=total("version_no")).rows
    numbered_df = salted_join(versions_df, version_numbers, [*table.key, *order_by])
    sorted_df = numbered_df.orderBy(*table.key, *order_by, "_origin")
    return _select_visible_columns(
        table, sorted_df, (*PERIOD, IS_CURRENT, "version_no")
    )


def _select_visible_columns(
    table: VersionedTable, rows: DataFrame, also: Sequence[str]
) -> DataFrame:
    hidden_cols = PERIOD if table.spec.hidden else ()
    visible_cols = [
        name
        for name in (*table.schema.names, *table.spec.computed)
        if name not in hidden_cols
    ]
    return table.with_computed(rows).select(
        *visible_cols, *[name for name in also if name not in visible_cols]
    )
