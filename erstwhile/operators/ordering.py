"""Skew-aware window functions for keys that may be too large for one task.

Regular keys use a standard window. A hot key is split into slices (see ``slicing``), each slice is
its own window partition, and state from the other slices is joined in as one summary row per
slice. Results are exact, and the rows are shuffled once however many functions are chained.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from erstwhile.functions.logic import as_column
from erstwhile.operators.slicing import SLICE, Slices

_POSITION = "_place"
_CARRY_IN = "_carried"
_NEIGHBOUR = "_neighbour"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Methods add window columns; ``rows`` returns the DataFrame.

    An aggregate over an empty frame is null, as is a lag or lead past the key's first or last row.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _slices: Slices

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        measure: DataFrame | None = None,
    ) -> OrderedRows:
        """Order ``rows``, which must be unique on ``keys`` and ``order_by``.

        Hot keys are detected from ``rows`` or, if given, from ``measure``, a proxy DataFrame that
        is cheaper to scan.
        """
        slices = Slices.measure(rows if measure is None else measure, keys, order_by)
        return cls(slices.assign(rows) if slices.cuts else rows, keys, order_by, slices)

    @classmethod
    def grouped(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        measure: DataFrame | None = None,
        **aggregates: Column,
    ) -> OrderedRows:
        """Aggregate ``rows`` by ``keys`` and ``order_by``, and order the resulting groups.

        The aggregation shares a shuffle with the windows, unless one group is large enough to
        need map-side aggregation first.
        """
        ordered = cls.of(rows, keys, order_by, measure)
        rows = ordered._rows
        partition_by = ordered._partition
        if partition_by and not ordered._slices.crowded:
            rows = rows.repartition(*partition_by)
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return replace(
            ordered, _rows=rows.groupBy(*partition_by, *order_by).agg(*agg_exprs)
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(SLICE)

    @property
    def has_hot_keys(self) -> bool:
        return bool(self._slices.cuts)

    def before(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add running aggregates over the key's preceding rows, excluding the current row."""
        return self._running(aggregates, F.asc, last_row=-1)

    def through(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add running aggregates over the key's preceding rows and the current row."""
        return self._running(aggregates, F.asc, last_row=Window.currentRow)

    def after(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add running aggregates over the key's following rows, excluding the current row."""
        return self._running(aggregates, F.desc, last_row=-1)

    def preceding(self, **values: Column | str) -> OrderedRows:
        """Add values from the key's previous row, like ``lag``."""
        return self._neighbour(values, F.lag, F.max_by)

    def following(self, **values: Column | str) -> OrderedRows:
        """Add values from the key's next row, like ``lead``."""
        return self._neighbour(values, F.lead, F.min_by)

    @property
    def _partition(self) -> list[str]:
        return [*self._keys, SLICE] if self._slices.cuts else list(self._keys)

    def _running(
        self,
        aggregates: Mapping[str, RunningAggregate],
        direction: Callable[[str], Column],
        last_row: int,
    ) -> OrderedRows:
        def build_window(
            partition_by: Sequence[str], order_by: Sequence[str], end: int
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, end)

        slice_window = build_window(self._partition, self._order, last_row)
        rows = self._rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        if self._slices.cuts:
            key_window = build_window(self._keys, [SLICE], -1)
            rows = self._join_slice_summaries(
                rows,
                {name: agg.aggregate(agg.value) for name, agg in aggregates.items()},
                {
                    name: agg.aggregate(name).over(key_window)
                    for name, agg in aggregates.items()
                },
            ).withColumns(
                {
                    name: agg.combine(F.col(name), F.col(_CARRY_IN)[name])
                    for name, agg in aggregates.items()
                }
            )
        return replace(self, _rows=rows.drop(_CARRY_IN))

    def _neighbour(
        self,
        values: Mapping[str, Column | str],
        offset_fn: Callable[[Column | str], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        # Wrap the values in a struct to distinguish a neighbour with null values from no neighbour.
        value_struct = F.struct(
            *[as_column(value).alias(name) for name, value in values.items()]
        )
        slice_window = Window.partitionBy(*self._partition).orderBy(*self._order)
        rows = self._rows.withColumn(
            _NEIGHBOUR, offset_fn(value_struct).over(slice_window)
        )
        neighbour = F.col(_NEIGHBOUR)
        if self._slices.cuts:
            key_window = Window.partitionBy(*self._keys).orderBy(SLICE)
            rows = self._join_slice_summaries(
                rows,
                {_NEIGHBOUR: boundary_agg(value_struct, F.struct(*self._order))},
                {_NEIGHBOUR: offset_fn(_NEIGHBOUR).over(key_window)},
            )
            neighbour = F.coalesce(neighbour, F.col(_CARRY_IN)[_NEIGHBOUR])
        rows = rows.withColumns({name: neighbour[name] for name in values})
        return replace(self, _rows=rows.drop(_NEIGHBOUR, _CARRY_IN))

    def _join_slice_summaries(
        self,
        rows: DataFrame,
        summaries: Mapping[str, Column],
        carry_in_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Join each hot-key row to a struct of the values carried in from the key's other slices.

        The broadcast side has one row per slice, so ``MAX_SLICES`` bounds it at any data size.
        Using a struct as the join key makes the join null-safe.
        """
        join_key = F.struct(*self._partition)
        carry_in_df = (
            self._rows.filter(self._slices.is_hot)
            .groupBy(*self._partition)
            .agg(*[summary.alias(name) for name, summary in summaries.items()])
            .withColumns(dict(carry_in_exprs))
            .select(
                join_key.alias(_POSITION), F.struct(*carry_in_exprs).alias(_CARRY_IN)
            )
        )
        joined_df = rows.withColumn(_POSITION, join_key).join(
            F.broadcast(carry_in_df), _POSITION, "left"
        )
        return joined_df.drop(_POSITION)
