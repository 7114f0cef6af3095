"""Range partitioning of hot keys into ordered slices.

A window partitioned by key sends all rows of a key to one task. ``Slices`` detects the keys that
are too large for that and picks cut points along their sort order, so that work can be
partitioned by key and slice instead. The cut points are sampled and then fixed as literals: a
poor sample can leave skew but never affects correctness, and a retried task assigns its rows to
the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructField, TimestampNTZType

from erstwhile.errors import SchemaError
from erstwhile.functions.time import to_epoch_micros
from erstwhile.operators.hot_keys import (
    MAX_HOT_KEYS,
    SAMPLE_SEED,
    SAMPLES_PER_SLICE,
    HotKeys,
    constant_array_literal,
    get_slice_rows,
)

# The slice size grows to keep the slice count within this limit, which caps the collected sample
# at about 130,000 points. A hot key too small to be among those measured then fits in one slice.
MAX_SLICES = MAX_HOT_KEYS

SLICE = "_slice"

_POINT = "_point"
_MIN_LONG = -(2**63)

# The hash of a key followed by its values in the sort columns, all as longs.
Point = tuple[int, ...]


@dataclass(frozen=True)
class Slices:
    """Cut points for the hot keys of a DataFrame.

    Attributes:
        point: Expression that computes a row's ``Point``.
        is_hot: Whether a row's key is hot.
        cuts: The sorted lower bounds of the slices. Each key's first bound is its hash alone,
            which sorts before all of the key's rows.
        crowded: Whether the rows at a single point fill at least one slice, as duplicates can. No
            cut point can split those rows, so they must be aggregated before the shuffle.
    """

    point: Column
    is_hot: Column
    cuts: Sequence[Point] = ()
    crowded: bool = False

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scale: int = 1
    ) -> Slices:
        """Compute cut points by sampling ``df``. Runs one job, plus a second if any key is hot.

        A slice holds about ``scale`` times ``spark.erstwhile.sliceRows`` rows, or more if the
        slice count would exceed ``MAX_SLICES``. Without ``keys``, all rows form one hot key.
        """
        spark = df.sparkSession
        slice_size = scale * get_slice_rows(spark)
        key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
        point = F.array(
            key_hash, *[_to_sortable_long(df.schema[name]) for name in order_by]
        )
        if keys:
            hot_keys = HotKeys.measure(df, keys, scale)
            hot_row_count = sum(hot_keys.sizes.values())
            is_hot = hot_keys.is_hot()
        else:
            hot_row_count = df.count()
            is_hot = F.lit(True)
            slice_size = min(
                slice_size, hot_row_count // spark.sparkContext.defaultParallelism + 1
            )
        if not hot_row_count:
            return cls(point, is_hot)

        slice_size = max(slice_size, hot_row_count // MAX_SLICES)
        stride = min(slice_size, SAMPLES_PER_SLICE)
        sample_df = df.select(*keys, *order_by).sample(stride / slice_size, SAMPLE_SEED)
        points = sample_df.filter(is_hot).select(point).collect()
        cuts = _select_cut_points(sorted(tuple(row[0]) for row in points), stride)
        distinct_cuts = sorted(set(cuts))
        return cls(point, is_hot, distinct_cuts, crowded=len(distinct_cuts) < len(cuts))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` ID: 0 for regular keys, increasing with the sort order for hot keys.

        The binary search over the cut points is a single expression. With one column per step,
        the plan would grow exponentially when the optimizer traces a join key back to its source.
        """
        cuts = constant_array_literal(self.cuts)
        point = F.col(_POINT)

        def advance_search(index: Column, step: Column) -> Column:
            return F.when(
                point >= F.get(cuts, index + step - 1), index + step
            ).otherwise(index)

        step_sizes = [2**bit for bit in reversed(range(len(self.cuts).bit_length()))]
        insertion_index = F.aggregate(F.lit(step_sizes), F.lit(0), advance_search)
        slice_id = F.when(point.isNotNull(), insertion_index).otherwise(0)
        with_point_df = df.withColumn(_POINT, F.when(self.is_hot, self.point))
        return with_point_df.withColumn(SLICE, slice_id).drop(_POINT)

    def waves(self) -> list[list[int]]:
        """Group slice IDs into batches: each key's first slice, then each key's second, etc."""
        batches = [[0]]
        batch_index = 0
        for slice_id, cut in enumerate(self.cuts, start=1):
            batch_index = 0 if len(cut) == 1 else batch_index + 1
            if batch_index == len(batches):
                batches.append([])
            batches[batch_index].append(slice_id)
        return batches


def _select_cut_points(points: Sequence[Point], stride: int) -> list[Point]:
    cuts = []
    for key_hash, key_points in groupby(points, key=lambda point: point[0]):
        cuts += [(key_hash,), *list(key_points)[stride::stride]]
    return cuts


def _to_sortable_long(field: StructField) -> Column:
    """Convert a column to a long that preserves its sort order, with nulls first."""
    if isinstance(field.dataType, TimestampNTZType):
        value = to_epoch_micros(field.name)
    elif isinstance(field.dataType, (IntegralType, BooleanType)):
        value = F.col(field.name).cast("long")
    else:
        raise SchemaError(
            f"sort column {field.name} must be an integer, boolean or timestamp_ntz"
        )
    return F.coalesce(value, F.lit(_MIN_LONG))
