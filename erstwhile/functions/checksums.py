"""Checksums that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from erstwhile.functions.logic import to_comparable
from erstwhile.functions.time import format_timestamp

SEPARATOR = "|"
NULL_TEXT = "<null>"

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Serialize a value of any type to a session-independent string, preserving nulls."""
    if isinstance(data_type, TimestampNTZType):
        return format_timestamp(value)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(to_comparable(value, data_type), _LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def row_crc(fields: Iterable[StructField]) -> Column:
    """Return the unsigned CRC-32 of ``fields`` serialized as UTF-8 and joined by ``|``."""
    parts = [
        F.coalesce(to_canonical_string(F.col(f.name), f.dataType), F.lit(NULL_TEXT))
        for f in fields
    ]
    return F.crc32(F.concat_ws(SEPARATOR, *parts).cast("binary"))


def row_hash(
    fields: Iterable[StructField], hash_fn: Callable[..., Column] = F.xxhash64
) -> Column:
    """Return a hash of ``fields`` (64-bit by default) that is sensitive to null positions."""
    parts = []
    for field in fields:
        value = F.col(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        parts += [
            value.isNull(),
            value if is_atomic else to_canonical_string(value, field.dataType),
        ]
    return hash_fn(*parts)


def checksum(crc: Column) -> Column:
    """Aggregate ``row_crc`` values into their sum, or 0 if there are no rows.

    The sum is a ``decimal(38,0)`` because a long can overflow after two billion rows.
    """
    return F.coalesce(F.sum(crc.cast("decimal(18,0)")), F.lit(0)).cast("decimal(38,0)")
