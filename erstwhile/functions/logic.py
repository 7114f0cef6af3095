"""Null-safe helpers for building conditions and labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Treat a null ``condition`` as false, so every row matches either it or its negation."""
    return condition.isNotNull() & condition


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(*[F.when(condition, label) for label, condition in cases.items()])


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(cond, label) for label, cond in cases.items()])
    )


def has_map(data_type: DataType) -> bool:
    return "map<" in data_type.simpleString()


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Make ``value`` comparable in Spark by recursively converting maps to sorted entry arrays."""
    if not has_map(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized = F.transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return F.array_sort(F.map_entries(normalized))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType)
        )
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return F.when(value.isNotNull(), F.struct(*fields))


def structs_differ(left: Column, right: Column, data_type: StructType) -> Column:
    """Check whether two structs differ in any field, using null-safe equality."""
    return ~to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))
