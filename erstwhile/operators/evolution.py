"""Schema evolution. Each change applies to both current and history rows and creates no version."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from erstwhile.columns import IS_CURRENT, PERIOD, VALID_FROM
from erstwhile.errors import ConstraintError, SchemaError
from erstwhile.functions.logic import first_matching_label
from erstwhile.functions.periods import has_duration
from erstwhile.functions.time import truncate
from erstwhile.operators.joins import salted_join, splittable_join
from erstwhile.operators.rows import collect_examples
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable


def alter_column(
    table: VersionedTable, name: str, data_type: DataType | str, nullable: bool = True
) -> VersionedTable:
    """Change the type of a data column.

    Raises ``ConstraintError`` if any version has a value that does not round-trip through the
    new type, or a null when ``nullable`` is false.
    """
    _require_data_column(table, name, "retype")
    value = F.col(name)
    is_invalid = (
        ~value.try_cast(data_type)
        .try_cast(table.schema[name].dataType)
        .eqNullSafe(value)
    )
    if not nullable:
        is_invalid |= value.isNull()
    if examples := collect_examples(table.versions().select(name).filter(is_invalid)):
        raise ConstraintError(
            f"{name} cannot become {data_type}: it holds {examples[0][0]!r}"
        )
    other_not_null = tuple(column for column in table.spec.not_null if column != name)
    return _apply_schema_change(
        table,
        lambda df: df.withColumn(name, value.cast(data_type)),
        not_null=other_not_null if nullable else (*other_not_null, name),
    )


def drop_column(table: VersionedTable, name: str) -> VersionedTable:
    """Drop a data or computed column, including all of its historical values."""
    spec = table.spec
    if name in spec.computed:
        return table.with_spec(computed=_omit_column(spec.computed, name))
    _require_data_column(table, name, "drop")
    return _apply_schema_change(
        table,
        lambda df: df.drop(name),
        not_null=tuple(column for column in spec.not_null if column != name),
        max_length=_omit_column(spec.max_length, name),
        identity=(
            None if spec.identity and spec.identity.column == name else spec.identity
        ),
    )


def recover_column(
    table: VersionedTable, backup: VersionedTable, name: str
) -> tuple[VersionedTable, DataFrame]:
    """Restore a column from a backup of the table, replacing any column with the same name.

    Returns the table and its versions labeled with ``value_source``. A version found in the backup
    gets its original value (``backup``), a later version gets the latest backed-up value for its
    key (``carried``), and a version whose key is missing from the backup gets null (``lost``).
    """
    _require_data_column(backup, name, "recover")
    version_key = [*table.key, VALID_FROM]
    is_current = F.col(IS_CURRENT)
    value = F.struct(name)
    backup_versions = backup.versions()
    version_values = backup_versions.groupBy(*version_key).agg(
        F.max_by(value, is_current).alias("_if_current"),
        F.min_by(value, is_current).alias("_if_closed"),
    )
    latest_value = F.max_by(value, F.struct(VALID_FROM, is_current))
    latest_by_key = backup_versions.groupBy(*table.key).agg(
        latest_value.alias("_newest")
    )
    versions = salted_join(
        table.versions().drop(name), latest_by_key, table.key, "left"
    )
    matched_value = F.when(is_current, F.col("_if_current")).otherwise(
        F.col("_if_closed")
    )
    sources = {
        "backup": matched_value.isNotNull(),
        "carried": F.col("_newest").isNotNull(),
    }
    columns = [n for n in backup.schema.names if n == name or n in table.schema.names]
    columns += [n for n in table.schema.names if n not in columns]
    versions = checkpoint(
        splittable_join(versions, version_values, version_key, "left")
        .withColumn(name, F.coalesce(matched_value, "_newest")[name])
        .select(
            *columns,
            is_current,
            F.coalesce(first_matching_label(sources), F.lit("lost")).alias(
                "value_source"
            ),
        )
    )
    current, history = (
        Dataset.of(versions.filter(cond).select(*columns))
        for cond in (is_current, ~is_current)
    )
    backup_max_length = {
        n: length for n, length in backup.spec.max_length.items() if n == name
    }
    table = table.with_spec(max_length={**table.spec.max_length, **backup_max_length})
    return replace(table, current_data=current, history_data=history), versions


def reduce_precision(table: VersionedTable, precision: int) -> VersionedTable:
    """Truncate the period columns to fewer fractional digits and drop zero-duration history."""
    if precision > table.spec.precision:
        raise SchemaError(
            f"the period has only {table.spec.precision} fractional digits"
        )
    truncated = {name: truncate(name, precision) for name in PERIOD}
    table = _apply_schema_change(
        table, lambda df: df.withColumns(truncated), precision=precision
    )
    return table.with_history(table.history.filter(has_duration()))


def _apply_schema_change(
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
    **spec_changes: Any,
) -> VersionedTable:
    updated = replace(
        table.with_spec(**spec_changes),
        current_data=Dataset.of(transform(table.current)),
        history_data=Dataset.of(transform(table.history)),
    )
    try:
        updated.with_computed(updated.current)
    except AnalysisException as error:
        raise SchemaError(
            "a computed column depends on the column as it was"
        ) from error
    return updated


def _require_data_column(table: VersionedTable, name: str, action: str) -> None:
    if name not in table.data_columns:
        raise SchemaError(
            f"cannot {action} {name}: it is unknown, or part of the key or period"
        )


def _omit_column(entries: Mapping[str, Any], name: str) -> dict[str, Any]:
    return {column: value for column, value in entries.items() if column != name}
