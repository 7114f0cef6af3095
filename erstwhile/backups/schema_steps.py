"""Schema changes stored as log entries, so schema evolution does not require a full table copy.

Each change is a row-wise transformation and is replayed exactly as it was computed. Any other
effect on values, such as a type narrowing that is lossy for older rows, appears as changed rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

ADD, RETYPE, DROP = "add", "retype", "drop"


class SchemaChange(NamedTuple):
    """An ``action`` on a column, with ``field`` holding its ``StructField`` in JSON form."""

    action: str
    field: Mapping[str, Any]


def schema_steps(df: DataFrame, target_schema: StructType) -> list[SchemaChange]:
    """Return the changes that migrate ``df`` to ``target_schema``, ignoring column order.

    A column that Spark cannot cast to its new type is treated as a new column.
    """
    current_types = dict(df.dtypes)
    changes = [
        SchemaChange(DROP, f.jsonValue())
        for f in df.schema
        if f.name not in target_schema.names
    ]
    for field in target_schema.toNullable():
        if current_types.get(field.name) != field.dataType.simpleString():
            action = (
                RETYPE if field.name in current_types and _can_cast(df, field) else ADD
            )
            changes.append(SchemaChange(action, field.jsonValue()))
    return changes


def apply_schema_changes(df: DataFrame, changes: Iterable[SchemaChange]) -> DataFrame:
    """Apply schema changes to ``df``. New columns and values that fail to cast are null."""
    for action, field_json in changes:
        field = StructField.fromJson(field_json)
        if action == DROP:
            df = df.drop(field.name)
        else:
            value = F.col(field.name) if action == RETYPE else F.lit(None)
            df = df.withColumn(field.name, value.try_cast(field.dataType))
    return df


def _can_cast(df: DataFrame, field: StructField) -> bool:
    try:
        df.select(F.col(field.name).try_cast(field.dataType))
    except AnalysisException:
        return False
    return True
