"""Detect hot keys: skewed keys with too many rows for a single task."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_ROWS_SETTING = "spark.erstwhile.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

MAX_HOT_KEYS = 8192
SAMPLES_PER_SLICE = 16
SAMPLE_SEED = 1

_MAX_LITERALS = 128


def get_slice_rows(spark: SparkSession) -> int:
    """Return the number of rows per slice. A key is hot if it fills at least two slices."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts for the hot keys in ``columns``, indexed by key hash.

    The estimates only guide partitioning. Errors affect load balance, never correctness.
    """

    columns: Sequence[Column | str]
    sizes: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, columns: Sequence[str], scale: int = 1) -> HotKeys:
        """Detect hot keys from a small sample, keeping the ``MAX_HOT_KEYS`` largest.

        This runs one job over ``columns``, so ``df`` should be cheap to recompute. ``scale``
        multiplies the row count threshold at which a key is considered hot.
        """
        return cls.measure_each(df, [columns], scale)[0]

    @classmethod
    def measure_each(
        cls, df: DataFrame, keys: Sequence[Sequence[str]], scale: int = 1
    ) -> list[HotKeys]:
        """Run ``measure`` for several sets of key columns in a single job."""
        slice_rows = scale * get_slice_rows(df.sparkSession)
        fraction = min(1.0, SAMPLES_PER_SLICE / slice_rows)
        sample = df.select(*dict.fromkeys(chain(*keys))).sample(fraction, SAMPLE_SEED)
        hashes = F.posexplode(F.array(*[F.xxhash64(*key) for key in keys])).alias(
            "key", "hash"
        )
        counts = sample.select(hashes).groupBy("key", "hash").count()
        hot_counts = counts.filter(F.col("count") >= 2 * slice_rows * fraction)
        sizes = [{} for _ in keys]
        for key_index, key_hash, count in (
            hot_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
        ):
            sizes[key_index][key_hash] = int(count / fraction)
        return list(map(cls, keys, sizes))

    def largest(self, count: int) -> HotKeys:
        return replace(self, sizes=dict(Counter(self.sizes).most_common(count)))

    def is_hot(self) -> Column:
        key_hash = F.xxhash64(*self.columns)
        if len(self.sizes) <= _MAX_LITERALS:
            return key_hash.isin(list(self.sizes))
        buckets = [[] for _ in self.sizes]
        for hot_hash in self.sizes:
            buckets[hot_hash % len(buckets)].append(hot_hash)
        bucket_index = F.pmod(key_hash, F.lit(len(buckets))).cast("int")
        return F.array_contains(
            F.get(constant_array_literal(buckets), bucket_index), key_hash
        )


def constant_array_literal(values: Sequence[Sequence[int]]) -> Column:
    """Return ``values`` as a single ``array<array<bigint>>`` constant.

    Thousands of separate literals would be traversed on every plan change, which takes minutes.
    """
    return F.from_json(F.lit(json.dumps(values)), "array<array<bigint>>")
