"""Skew-resistant joins that keep tasks balanced and avoid quadratic work on hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.operators.hot_keys import HotKeys, get_slice_rows
from erstwhile.operators.rows import union_all, union_with_label
from erstwhile.operators.sieves import BloomFilter
from erstwhile.sources.workspace import checkpoint

PLAIN_JOIN_ROWS_SETTING = "spark.erstwhile.plainJoinRows"
DEFAULT_PLAIN_JOIN_ROWS = 128

# The inclusive endpoints of a range of longs, in either order.
Span = tuple[Column, Column]

# The maximum key count for which a broadcast hint is applied.
MAX_BROADCAST_KEYS = 500_000

_MAX_SALTED_KEYS = 128
_MAX_SALTS = 1024
_KEY_HASH = "_key_hash"
_SALT = "_salt"

# Cells at grid level n are 2**n wide. The top level has one cell for each sign.
_LEVEL_STEP = 4
_TOP_LEVEL = 63
_CELL_COLUMNS = ["_level", "_left_is_longer", "_cell"]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of a large ``left`` across many tasks.

    The salt is derived from the source partition ID, which spreads even duplicate rows and is
    stable across task retries. Matching rows in ``right`` are replicated for every salt. Any
    remaining skew is handled by ``splittable_join``.

    Hot keys are detected on ``left``. If ``left`` is expensive to compute twice, pass ``hot``
    measured on its source, for all or a subset of ``keys``.
    """
    hot = (hot or HotKeys.measure(left, keys)).largest(_MAX_SALTED_KEYS)
    if not hot.sizes:
        return splittable_join(left, right, keys, how)
    num_salts = min(
        _MAX_SALTS, max(hot.sizes.values()) // get_slice_rows(left.sparkSession) + 1
    )
    salt = F.when(
        hot.is_hot(), F.pmod(F.spark_partition_id(), F.lit(num_salts))
    ).otherwise(0)
    # Cast to the left side's types so that equal keys hash identically on both sides.
    cast_keys = [
        F.col(name).try_cast(left.schema[name].dataType) for name in hot.columns
    ]
    max_salt = F.when(
        replace(hot, columns=cast_keys).is_hot(), num_salts - 1
    ).otherwise(0)
    replicated = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    return splittable_join(
        left.withColumn(_SALT, salt), replicated, [*keys, _SALT], how
    ).drop(_SALT)


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join that leaves skew to adaptive query execution (AQE), without sampling.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the partitioning. A side that was just aggregated by the join key, which
    is the usual case, silently prevents this. Adding the key hash to the join keys forces
    dedicated shuffles and gives Spark the actual size of ``right`` in time to broadcast it.
    """
    key_hash = _key_hash(left, right, keys)
    left, right = (side.withColumn(_KEY_HASH, key_hash) for side in (left, right))
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def sparse_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left join where few rows of ``left`` match, avoiding a shuffle of the rest.

    ``right`` should be narrow; it is counted and broadcast if small enough. Otherwise, a
    ``BloomFilter`` on its keys selects the rows to shuffle. Both sides should be cheap to re-read.
    """
    if right.count() <= MAX_BROADCAST_KEYS:
        return left.join(F.broadcast(right), list(keys), "left")
    candidates, unmatched = BloomFilter.of(right, _key_hash(left, right, keys)).split(
        left
    )
    return union_all(
        [checkpoint(splittable_join(candidates, right, keys, "left")), unmatched]
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
) -> DataFrame:
    """Join rows that have equal keys and overlapping spans (an interval join).

    The two sides must share no columns other than the join keys. Rows with a null key or
    endpoint never match.

    A key with few rows on either side uses a regular join, at a bounded cost per row. A key with
    many on both would need a Cartesian product, so its spans are binned on grids of several cell
    widths. Two spans are matched at the longer span's grid level, in the cell where their overlap
    starts. This emits each pair once, compares only nearby spans, and distributes the key across
    many tasks, regardless of span length.
    """
    left = _with_span(left, keys, left_span, "_left")
    right = _with_span(right, keys, right_span, "_right")
    overlap_start = F.greatest("_left.low", "_right.low")

    dense_keys = checkpoint(_find_dense_keys(left, right, keys))
    if dense_count := dense_keys.count():
        if dense_count <= MAX_BROADCAST_KEYS:
            dense_keys = F.broadcast(dense_keys)
        pairs = (
            _explode_to_grid_cells(left, dense_keys, keys, "_left", "_right")
            .join(
                _explode_to_grid_cells(right, dense_keys, keys, "_right", "_left"),
                [*keys, *_CELL_COLUMNS],
            )
            .filter(_cell_index(overlap_start) == F.col("_cell"))
        )
    else:
        pairs = salted_join(left, right, keys)
    overlapping = pairs.filter(overlap_start <= F.least("_left.high", "_right.high"))
    return overlapping.drop("_left", "_right", *_CELL_COLUMNS)


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to common types, so both sides hash identically."""
    common_types = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_types]
    )


def _with_span(
    rows: DataFrame, keys: Sequence[str], span: Span, side: str
) -> DataFrame:
    """Add the span's endpoints and the finest grid level at which it covers at most 5 cells."""
    low = F.least(*span)
    high = F.greatest(*span)
    bits = F.log2(high.cast("double") - low.cast("double") + 1)
    level = F.least(F.ceil((bits - 2) / _LEVEL_STEP) * _LEVEL_STEP, F.lit(_TOP_LEVEL))
    span_struct = F.struct(
        low.alias("low"), high.alias("high"), level.cast("int").alias("level")
    )
    bounded = rows.filter(span[0].isNotNull() & span[1].isNotNull())
    return bounded.dropna(subset=list(keys)).withColumn(side, span_struct)


def _find_dense_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys with many rows on both sides, and the grid levels (at most 17) each side uses."""
    conf = left.sparkSession.conf
    row_threshold = int(conf.get(PLAIN_JOIN_ROWS_SETTING, str(DEFAULT_PLAIN_JOIN_ROWS)))
    sides = {
        True: left.select(*keys, "_left.level"),
        False: right.select(*keys, "_right.level"),
    }
    is_left = F.col("_is_left")
    level_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level"))

    def collect_levels(condition: Column) -> Column:
        mask = F.bit_or(F.when(condition, level_bit))
        return F.filter(
            F.sequence(F.lit(0), F.lit(_TOP_LEVEL)), lambda n: F.getbit(mask, n) == 1
        )

    return (
        union_with_label("_is_left", sides)
        .groupBy(*keys)
        .agg(
            F.least(F.count_if(is_left), F.count_if(~is_left)).alias("_smaller_side"),
            collect_levels(is_left).alias("_left_levels"),
            collect_levels(~is_left).alias("_right_levels"),
        )
        .filter(F.col("_smaller_side") > row_threshold)
        .drop("_smaller_side")
    )


def _explode_to_grid_cells(
    rows: DataFrame,
    dense_keys: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Replicate each row for every grid cell in which it could match the other side."""
    span = F.col(side)
    other_levels = F.col(f"{other_side}_levels")
    level = span["level"]

    def build_grid_key(other_level: Column) -> Column:
        left_is_longer = level > other_level if side == "_left" else other_level > level
        return F.struct(
            F.greatest(level, other_level).alias("_level"),
            (other_levels.isNotNull() & left_is_longer).alias("_left_is_longer"),
        )

    grid_keys = F.transform(
        F.coalesce(other_levels, F.lit([_TOP_LEVEL])), build_grid_key
    )
    return (
        splittable_join(rows, dense_keys, keys, "left")
        .select(*rows.columns, F.inline(F.array_distinct(grid_keys)))
        .withColumn(
            "_cell",
            F.explode(F.sequence(_cell_index(span["low"]), _cell_index(span["high"]))),
        )
    )


def _cell_index(point: Column) -> Column:
    return F.call_function("shiftright", point.cast("long"), F.col("_level"))
