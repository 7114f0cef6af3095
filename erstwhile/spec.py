"""Specification of a versioned table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column

from erstwhile.errors import SchemaError
from erstwhile.functions import time
from erstwhile.functions.periods import RETENTION_UNITS
from erstwhile.functions.time import MAX_PRECISION, Instant

# Capped because a release lists every bucket and a write collects the affected bucket IDs.
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class Identity:
    """An identity column. ``last`` is the high-water mark of IDs used so far, if known."""

    column: str
    seed: int = 1
    step: int = 1
    last: int | None = None

    def __post_init__(self) -> None:
        if self.step == 0:
            raise SchemaError("an identity cannot have a step of 0")


@dataclass(frozen=True)
class Retention:
    """History retention policy: ``period`` units of DAY, WEEK, MONTH or YEAR, else unlimited."""

    period: int | None
    unit: str | None
    enabled: bool = True

    @property
    def removes_history(self) -> bool:
        is_finite = (
            self.unit in RETENTION_UNITS
            and self.period is not None
            and self.period >= 0
        )
        return self.enabled and is_finite


@dataclass(frozen=True)
class TableSpec:
    """Configuration of a versioned table, in addition to its schema.

    Attributes:
        key: Primary key columns.
        precision: Fractional-second digits of the period columns, from 0 to 6.
        hidden: Whether reads omit the period columns unless they are selected by name.
        not_null: Data columns that must not be null.
        max_length: Maximum length in code points for each listed string column.
        computed: SQL expressions by column name. They are evaluated on read and never
            stored, so they always stay consistent with their inputs.
        identity: Optional auto-generated key column.
        retention: Optional history retention policy.
        history_grain: Whether stored history is partitioned by ``"year"`` or by ``"month"``.
        buckets: Number of buckets for stored current rows, assigned by key hash. A write then
            rewrites only the affected buckets. Aim for about one file of data per bucket.
        key_filters: Whether to write Bloom filters on the key, so key lookups can skip row
            groups that do not contain the requested keys.
    """

    key: tuple[str, ...]
    precision: int = MAX_PRECISION
    hidden: bool = False
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    identity: Identity | None = None
    retention: Retention | None = None
    history_grain: str = "year"
    buckets: int | None = None
    key_filters: bool = True

    def __post_init__(self) -> None:
        if not self.key or isinstance(self.key, str):
            raise SchemaError("the key must be a tuple of one or more column names")
        if not 0 <= self.precision <= MAX_PRECISION:
            raise SchemaError(f"the precision must lie between 0 and {MAX_PRECISION}")
        if self.history_grain not in ("year", "month"):
            raise SchemaError("history is partitioned by 'year' or by 'month'")
        if self.buckets is not None and not 1 <= self.buckets <= MAX_BUCKETS:
            raise SchemaError(
                f"the number of buckets must lie between 1 and {MAX_BUCKETS}"
            )

    @property
    def open_end(self) -> Column:
        """The sentinel end timestamp of current rows."""
        return time.open_end(self.precision)

    def stamp(self, at: Instant | None = None) -> Column:
        """Return the write timestamp ``at`` (default: now), truncated to the table's precision."""
        return time.truncate(
            time.instant(time.utc_now() if at is None else at), self.precision
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> TableSpec:
        parsed_fields = {
            "key": tuple(values["key"]),
            "not_null": tuple(values["not_null"]),
            "identity": values["identity"] and Identity(**values["identity"]),
            "retention": values["retention"] and Retention(**values["retention"]),
        }
        return cls(**{**values, **parsed_fields})
