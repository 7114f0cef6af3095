"""Enabling and disabling versioning, and operations that require it to be disabled."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from erstwhile.columns import PERIOD, VALID_FROM, VALID_TO
from erstwhile.errors import ConsistencyError, SchemaError
from erstwhile.functions.time import Instant, to_timestamp_ntz
from erstwhile.operators.consistency import find_period_violations
from erstwhile.operators.constraints import require_primary_key
from erstwhile.operators.identities import advance_identity
from erstwhile.operators.rows import collect_examples
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.workspace import checkpoint
from erstwhile.spec import TableSpec
from erstwhile.table import CURRENT, HISTORY, VersionedTable

_MAX_EXAMPLES = 5


def add_period(
    df: DataFrame, spec: TableSpec, at: Instant | None = None
) -> VersionedTable:
    """Add period columns starting at ``at`` (default: now) and an empty history to a plain table.

    Versioning stays disabled; call ``enable_versioning`` next.
    """
    if conflicting_cols := [name for name in PERIOD if name in df.columns]:
        raise SchemaError(f"the table already has the columns {conflicting_cols}")
    current_df = df.withColumns({VALID_FROM: spec.stamp(at), VALID_TO: spec.open_end})
    return VersionedTable(
        spec, Dataset.of(current_df), Dataset.of(current_df.limit(0)), versioned=False
    )


def attach_history(
    current_df: DataFrame,
    history_df: DataFrame,
    spec: TableSpec,
    check: bool = True,
    period: tuple[str, str] = PERIOD,
) -> VersionedTable:
    """Combine existing current and history tables with the same columns and enable versioning.

    The columns named in ``period`` are renamed to ``valid_from`` and ``valid_to``.
    """
    current_df = _normalize_period_columns(current_df, period)
    history_df = _normalize_period_columns(history_df, period)
    if sorted(current_df.columns) == sorted(history_df.columns):
        history_df = history_df.select(*current_df.columns)
    table = VersionedTable(
        spec, Dataset.of(current_df), Dataset.of(history_df), versioned=False
    )
    return enable_versioning(table, check)


def disable_versioning(table: VersionedTable) -> VersionedTable:
    return replace(table, versioned=False)


def enable_versioning(table: VersionedTable, check: bool = True) -> VersionedTable:
    """Enable versioning. If ``check`` is set, raise on primary key or period violations."""
    if check:
        require_primary_key(table.current, table.key)
        if examples := collect_examples(find_period_violations(table), _MAX_EXAMPLES):
            raise ConsistencyError(f"inconsistent periods, for example {examples}")
    return replace(advance_identity(table), versioned=True)


def enable_versioning_with_report(
    table: VersionedTable,
) -> tuple[VersionedTable, DataFrame]:
    """Enable versioning and return the table with any period violations instead of raising.

    Use this to finish maintenance on a table whose history was already inconsistent.
    """
    violations_df = checkpoint(find_period_violations(table))
    return enable_versioning(table, check=False), violations_df


def edit_current(
    table: VersionedTable, transform: Callable[[DataFrame], DataFrame]
) -> VersionedTable:
    """Update or delete current rows, including their period columns, without writing history."""
    table.require_versioning("edit rows without writing history", on=False)
    return advance_identity(table).with_current(transform(table.current))


def truncate(table: VersionedTable, part: str) -> VersionedTable:
    """Truncate the ``"current"`` or ``"history"`` table without reading it."""
    table.require_versioning(f"truncate the {part} table", on=False)
    table = advance_identity(table)
    if part == CURRENT:
        return replace(table, current_data=table.current_data.emptied())
    if part == HISTORY:
        return replace(table, history_data=table.history_data.emptied())
    raise ValueError(f"a versioned table has no part {part!r}")


def _normalize_period_columns(df: DataFrame, period: tuple[str, str]) -> DataFrame:
    tz_aware_cols = [
        name
        for name, data_type in df.dtypes
        if name in period and data_type == "timestamp"
    ]
    utc_df = df.withColumns({name: to_timestamp_ntz(name) for name in tz_aware_cols})
    return utc_df.withColumnsRenamed(dict(zip(period, PERIOD)))
