"""Stateful folds over each key's ordered rows, for logic that window functions cannot express.

Use these when each row's result depends on the results of earlier rows, as in the steps of a
restore. The step function builds a Spark expression, so no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.operators.rows import latest_per_key, union_all
from erstwhile.operators.slicing import SLICE, Slices
from erstwhile.sources.workspace import checkpoint, materialize

STATE = "state"

StepFunction = Callable[[Column, Column], Column]

# A key's slices run sequentially, so they are larger than the slices used for windows.
_SLICE_SIZE_FACTOR = 5

# Appending to an array copies it, so states are accumulated in small chunks.
_FOLD_CHUNK_SIZE = 64


def fold_in_order(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: StepFunction,
    initial_state: Column,
) -> DataFrame:
    """Add a ``state`` column to each row, computed as ``step(previous_state, row_struct)``.

    Each key starts from ``initial_state``, evaluated on its first row. ``step`` must return the
    same type.

    Keys are processed in parallel. A hot key is folded one slice at a time, each in a task of
    bounded size, and only the final state is passed to the next slice.
    """
    slices = Slices.measure(df, [key], order_by, scale=_SLICE_SIZE_FACTOR)
    if not slices.cuts:
        return fold_small_keys(df, key, order_by, step, initial_state)

    sliced = materialize(slices.assign(df).sortWithinPartitions(SLICE))
    latest_states = df.select(key, *order_by, initial_state.alias(STATE)).limit(0)
    results = []
    for slice_ids in slices.waves():
        # Safe to broadcast: there is one state per hot key, and the number of hot keys is bounded.
        prior_states = F.broadcast(
            latest_states.select(F.col(key).alias("_key"), F.col(STATE).alias("_from"))
        )
        batch = sliced.filter(F.col(SLICE).isin(slice_ids))
        batch = batch.join(prior_states, F.col(key).eqNullSafe(F.col("_key")), "left")
        batch = fold_small_keys(
            batch, key, order_by, step, F.coalesce("_from", initial_state)
        )
        results.append(checkpoint(batch.select(*df.columns, STATE)))
        hot_key_states = latest_states.union(
            results[-1].filter(slices.is_hot).select(*latest_states.columns)
        )
        latest_states = checkpoint(latest_per_key(hot_key_states, [key], order_by))
    return union_all(results)


def fold_small_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: StepFunction,
    initial_state: Column,
) -> DataFrame:
    """Compute ``fold_in_order`` when each key's rows are known to fit in a single task."""
    other_columns = [name for name in df.columns if name not in order_by]
    row = F.struct(*order_by, *other_columns, initial_state.alias("_start"))
    sorted_rows = F.col("_rows")

    def get_last(values: Column) -> Column:
        return F.element_at(values, -1)

    def append_next_state(states: Column, next_row: Column) -> Column:
        return F.array_append(states, step(get_last(states), next_row))

    def fold_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk = F.slice(sorted_rows, chunk_start, _FOLD_CHUNK_SIZE)
        states = F.aggregate(
            chunk, _nullable_array(get_last(get_last(acc))), append_next_state
        )
        return F.array_append(acc, F.slice(states, 2, _FOLD_CHUNK_SIZE))

    chunk_starts = F.sequence(F.lit(1), F.size(sorted_rows), F.lit(_FOLD_CHUNK_SIZE))
    states = F.aggregate(
        chunk_starts,
        _nullable_array(_nullable_array(sorted_rows[0]["_start"])),
        fold_chunk,
    )
    states = F.slice(F.flatten(states), 2, F.size(sorted_rows)).alias(STATE)
    return (
        df.groupBy(key)
        .agg(F.sort_array(F.collect_list(row)).alias("_rows"))
        .select(F.inline(F.arrays_zip(sorted_rows, states)))
        .select(*[sorted_rows[name].alias(name) for name in df.columns], STATE)
    )


def _nullable_array(value: Column) -> Column:
    """Wrap ``value`` in an array with nullable elements, matching the type of ``array_append``."""
    return F.array_append(F.slice(F.array(value), 1, 0), value)
