"""A versioned table: current rows paired with their history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from erstwhile.columns import IS_CURRENT, PERIOD
from erstwhile.errors import SchemaError, VersioningError
from erstwhile.functions.time import Instant
from erstwhile.sources.dataset import PruningBounds, Dataset
from erstwhile.spec import TableSpec

CURRENT = "current"
HISTORY = "history"


@dataclass(frozen=True)
class VersionedTable:
    """An immutable table; every write returns a new instance and nothing is persisted until saved.

    Current rows and history share one schema: the key, data and period columns. A version is valid
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). When ``versioned`` is false, the
    two datasets are plain tables that can be edited freely but reject versioned writes. When
    ``guarded`` is false, writes do not validate the periods they close (see ``writes``).
    """

    spec: TableSpec
    current_data: Dataset
    history_data: Dataset
    versioned: bool = True
    guarded: bool = True

    def __post_init__(self) -> None:
        current = self.schema.simpleString()
        history = self.history_data.schema.simpleString()
        if current != history:
            raise SchemaError(f"current rows are {current} but history is {history}")
        if missing := [
            name for name in (*self.key, *PERIOD) if name not in self.schema.names
        ]:
            raise SchemaError(f"the table lacks the columns {missing}")
        if any(self.schema[name].dataType != TimestampNTZType() for name in PERIOD):
            raise SchemaError("the period must be UTC times of type timestamp_ntz")

    @classmethod
    def empty(
        cls, spark: SparkSession, schema: StructType, spec: TableSpec
    ) -> VersionedTable:
        """Create an empty table, adding the period columns to ``schema`` if they are missing."""
        period = [
            StructField(n, TimestampNTZType()) for n in PERIOD if n not in schema.names
        ]
        empty_dataset = Dataset(spark, StructType(schema.fields + period))
        return cls(spec, empty_dataset, empty_dataset.emptied())

    @property
    def spark(self) -> SparkSession:
        return self.current_data.spark

    @property
    def schema(self) -> StructType:
        return self.current_data.schema

    @property
    def key(self) -> list[str]:
        return list(self.spec.key)

    @property
    def data_columns(self) -> list[str]:
        """The stored columns, excluding the key and period columns."""
        return [name for name in self.schema.names if name not in (*self.key, *PERIOD)]

    @property
    def current(self) -> DataFrame:
        """The current rows as stored, including the period columns."""
        return self.current_data.rows

    @property
    def history(self) -> DataFrame:
        """The closed versions as stored, including the period columns."""
        return self.history_data.rows

    def versions(
        self,
        ending_from: Instant | None = None,
        ending_by: Instant | None = None,
        starting_from: Instant | None = None,
        starting_by: Instant | None = None,
    ) -> DataFrame:
        """Return the union of current rows and history as stored, flagged by ``is_current``.

        The bounds are pruning hints, not row filters. They declare that the caller does not need
        versions that end or start outside them, which lets the scan skip stored history.
        """
        bounds = PruningBounds(ending_from, ending_by, starting_from, starting_by)
        history = self.history_data.within(bounds)
        return self.current.withColumn(IS_CURRENT, F.lit(True)).union(
            history.withColumn(IS_CURRENT, F.lit(False))
        )

    def with_computed(self, df: DataFrame) -> DataFrame:
        """Add this table's computed columns to ``df``."""
        return df.withColumns(
            {name: F.expr(sql) for name, sql in self.spec.computed.items()}
        )

    def conformed(self, df: DataFrame) -> DataFrame:
        """Cast the key and data columns of ``df`` to the table's types."""
        types = {
            name: self.schema[name].dataType for name in (*self.key, *self.data_columns)
        }
        return df.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in types.items()}
        )

    def with_spec(self, **changes: Any) -> VersionedTable:
        return replace(self, spec=replace(self.spec, **changes))

    def with_current(self, df: DataFrame) -> VersionedTable:
        return replace(self, current_data=Dataset.of(df.select(*self.schema.names)))

    def with_history(self, df: DataFrame) -> VersionedTable:
        return replace(self, history_data=Dataset.of(df.select(*self.schema.names)))

    def with_versions(self, versions: DataFrame) -> VersionedTable:
        """Replace the current rows and history with ``versions``, split on ``is_current``."""
        is_current = F.col(IS_CURRENT)
        return self.with_current(versions.filter(is_current)).with_history(
            versions.filter(~is_current)
        )

    def append_current(self, df: DataFrame) -> VersionedTable:
        return replace(self, current_data=self.current_data.append(df))

    def append_history(self, df: DataFrame) -> VersionedTable:
        return replace(self, history_data=self.history_data.append(df))

    def without_history(
        self,
        delete_condition: Column,
        get_retained_rows: Callable[[Dataset], DataFrame],
        ending_by: Instant | None = None,
    ) -> VersionedTable:
        """Rewrite history partitions matching ``delete_condition`` using ``get_retained_rows``."""
        unaffected, affected = self.history_data.divided(
            lambda df: self.with_computed(df).filter(delete_condition), latest=ending_by
        )
        if affected.is_blank:
            return self
        return replace(
            self, history_data=unaffected.append(get_retained_rows(affected))
        )

    def copy(self) -> VersionedTable:
        """Return a copy detached from the stored files, so that saving rewrites every row."""
        return self.with_current(self.current).with_history(self.history)

    def require_versioning(self, action: str, *, on: bool) -> None:
        """Raise ``VersioningError`` for ``action`` unless the versioning state matches ``on``."""
        if self.versioned != on:
            raise VersioningError(
                f"cannot {action} while versioning is {'off' if on else 'on'}"
            )
