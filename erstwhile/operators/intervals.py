"""Merge half-open intervals and find the gaps between them (gaps and islands).

Intervals may be duplicated, overlapping or nested. Empty and inverted intervals are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import PERIOD
from erstwhile.functions.logic import holds
from erstwhile.operators.ordering import OrderedRows, RunningAggregate, running_max


def merge_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str] = PERIOD,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Merge adjacent or overlapping intervals per key, computing ``aggregates`` for each island."""
    start, end = bounds
    is_island_start = ~holds(F.col("_reach") >= F.col(start))
    return (
        _with_max_prior_end(rows, keys, bounds, **aggregates)
        .through(_run=running_max(F.when(is_island_start, F.col(start))))
        .rows.groupBy(*keys, F.col("_run").alias(start))
        .agg(
            F.max(end).alias(end),
            *[agg.aggregate(name).alias(name) for name, agg in aggregates.items()],
        )
    )


def find_interval_gaps(
    rows: DataFrame, keys: Sequence[str], bounds: tuple[str, str] = PERIOD
) -> DataFrame:
    """Return the gaps between each key's intervals as ``gap_from`` and ``gap_to``."""
    return (
        _with_max_prior_end(rows, keys, bounds)
        .rows.select(
            *keys, F.col("_reach").alias("gap_from"), F.col(bounds[0]).alias("gap_to")
        )
        .filter(F.col("gap_from") < F.col("gap_to"))
    )


def _with_max_prior_end(
    rows: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    **aggregates: RunningAggregate,
) -> OrderedRows:
    """Group by key and start, adding ``_reach``: the max end of intervals that start earlier."""
    start, end = bounds
    agg_exprs = {end: F.max(end)} | {
        name: agg.aggregate(agg.value) for name, agg in aggregates.items()
    }
    valid_df = rows.filter(F.col(start) < F.col(end))
    return OrderedRows.grouped(valid_df, keys, [start], **agg_exprs).before(
        _reach=running_max(end)
    )
