"""Multi-column clustering that co-locates rows with similar values.

This is a Z-order with data-dependent split points, as in a k-d tree. Rows are split at the median
of the first column, each half at its own median of the second, and so on, cycling through the
columns. Each split contributes one bit of a row's cell ID. Cells stay balanced even when columns
are skewed or correlated, as a version's start and end always are. With 8**k cells over three
columns, at most 4**k cells straddle any given value.

Medians are computed from a bounded sample and embedded as literals, so cell assignment is
deterministic across task retries. Ties within a column are broken by a hash.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from erstwhile.errors import SchemaError
from erstwhile.functions.checksums import to_canonical_string
from erstwhile.functions.time import to_epoch_micros
from erstwhile.operators.hot_keys import SAMPLE_SEED

BLOCK_NO = "block_no"
CELL = "_cell"

NUM_BLOCKS = 64
MAX_LEVELS = 14

# Target roughly one Parquet page per cell and one file per task.
_ROWS_PER_CELL = 20_000
_ROWS_PER_TASK = 2_000_000
_MIN_SAMPLE_SIZE = 1 << 15
_SAMPLES_PER_CELL = 32


def cluster_rows(
    df: DataFrame, columns: Sequence[str], blocks: int = NUM_BLOCKS
) -> DataFrame:
    """Add ``_cell`` and ``block_no`` columns and repartition to co-locate adjacent cells.

    A block is a contiguous range of cells; ``blocks`` must be a power of two. Large blocks span
    several partitions, so parallelism does not depend on the block count. ``df`` is counted,
    sampled and shuffled once each.
    """
    block_levels = blocks.bit_length() - 1
    if blocks.bit_count() != 1 or not 0 < blocks <= 1 << MAX_LEVELS:
        raise SchemaError(
            f"the number of blocks must be a power of two up to {1 << MAX_LEVELS}"
        )
    row_count = df.count()
    levels = min(
        max(block_levels, (row_count // _ROWS_PER_CELL).bit_length()), MAX_LEVELS
    )
    tiebreaker = F.xxhash64(*columns, F.spark_partition_id()).alias("tie")
    sort_keys = [
        F.struct(_to_sort_key(df.schema[name]).alias("value"), tiebreaker)
        for name in columns
    ]
    sort_columns = [f"_point{i}" for i in range(len(columns))]
    clustered = df.withColumns({**dict(zip(sort_columns, sort_keys)), CELL: F.lit(0)})

    sample_size = max(_MIN_SAMPLE_SIZE, _SAMPLES_PER_CELL << levels)
    sample = (
        clustered.select(*sort_columns)
        .sample(min(1.0, sample_size / max(row_count, 1)), SAMPLE_SEED)
        .toArrow()
    )
    for name, medians in _compute_split_points(sample, levels):
        split_points = F.from_json(
            F.lit(json.dumps(medians)), ArrayType(clustered.schema[name].dataType)
        )
        is_upper = F.when(F.col(name) >= F.get(split_points, CELL), 1).otherwise(0)
        clustered = clustered.withColumn(CELL, 2 * F.col(CELL) + is_upper)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(max(parallelism, row_count // _ROWS_PER_TASK), 1 << levels)
    clustered = clustered.drop(*sort_columns).withColumn(
        BLOCK_NO, F.shiftright(CELL, levels - block_levels)
    )
    return clustered.repartitionById(
        num_partitions, F.shiftright(F.col(CELL) * num_partitions, levels)
    )


def _compute_split_points(
    sample: pa.Table, levels: int
) -> Iterator[tuple[str, list[dict | None]]]:
    """Yield each level's split column and the median of each cell (``None`` for empty cells)."""
    spark_ordering = [("value", "ascending"), ("tie", "ascending")]
    sort_orders = [
        pc.sort_indices(c, spark_ordering, null_placement="at_start").to_numpy()
        for c in sample
    ]
    cell_ids = np.zeros(sample.num_rows, np.int64)
    for level in range(levels if sample.num_rows else 0):
        axis = level % sample.num_columns
        order = sort_orders[axis][
            np.argsort(cell_ids[sort_orders[axis]], kind="stable")
        ]
        cell_sizes = np.bincount(cell_ids, minlength=1 << level)
        midpoints = np.cumsum(cell_sizes) - (cell_sizes + 1) // 2
        median_indices = pa.array(
            order.take(midpoints, mode="clip"), mask=cell_sizes == 0
        )
        yield sample.column_names[axis], sample[axis].take(median_indices).to_pylist()
        cell_ids[order] = 2 * cell_ids[order] + (
            np.arange(len(order)) >= midpoints[cell_ids[order]]
        )


def _to_sort_key(field: StructField) -> Column:
    """Convert a column to a long, double or string that approximately preserves its sort order."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return to_epoch_micros(value)
    if isinstance(field.dataType, NumericType):
        return value.cast(
            "long" if isinstance(field.dataType, IntegralType) else "double"
        )
    return to_canonical_string(value, field.dataType)
