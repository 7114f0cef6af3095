"""Partitioning, bucketing and clustering layouts that let reads and writes skip most data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import VALID_FROM, VALID_TO
from erstwhile.errors import SchemaError
from erstwhile.functions.time import trunc_to_date
from erstwhile.operators.clustering import BLOCK_NO, CELL, cluster_rows
from erstwhile.sources.files import FileSystem, unique_name
from erstwhile.sources.workspace import COMPRESSION

# Stored history includes helper date columns. Spark uses the first for partition pruning and the
# other two to skip row groups and pages, which it cannot do with a timestamp_ntz.
END_PARTITION = "end_partition"
END_DATE = "end_date"
START_DATE = "valid_from_date"

KEY_BUCKET = "key_bucket"

# The grain for history that is clustered into blocks instead of partitioned by time.
BLOCK = "block"

# Folders use Hive-style partition names with a value that is never numeric, so that Spark can
# read several partitioned folders in one scan.
FOLDER_PREFIX = "write_id=w"

# Number of candidate Bloom filter sizes, from 1 MB down. Parquet keeps the smallest sufficient one.
_BLOOM_FILTER_SIZE_COUNT = 11


def key_bucket(key_columns: Sequence[Column | str], num_buckets: int) -> Column:
    """Compute a row's hash bucket. The key column types must match the table schema."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))


@dataclass(frozen=True)
class Folder:
    """An immutable Parquet folder or file, or one partition of such a folder.

    If ``grain`` is set, it is partitioned by the ``"month"`` or ``"year"`` in which versions end,
    or by ``"block"``. If ``buckets`` is set, it is hash-partitioned by key into that many buckets.
    """

    path: str
    grain: str | None = None
    buckets: int | None = None

    @property
    def location(self) -> str:
        """The parent folder of this write and its siblings."""
        return self.path.rpartition(f"/{FOLDER_PREFIX}" if self.write else "/")[0]

    @property
    def write(self) -> str:
        """The write id plus any partition subpath; empty for files not written by a store."""
        _, separator, write_path = self.path.rpartition(f"/{FOLDER_PREFIX}")
        return write_path if separator else ""

    @property
    def bucket(self) -> int | None:
        """The bucket id, or ``None`` if the folder is not a bucket."""
        _, separator, bucket_id = self.write.partition(f"/{KEY_BUCKET}=")
        return int(bucket_id) if separator else None

    def partitions(self, spark: SparkSession) -> list[Folder]:
        if not (self.grain or self.buckets) or "/" in self.write:
            return [self]
        names = FileSystem(spark, self.path).names(self.path)
        return [replace(self, path=f"{self.path}/{name}") for name in names]


@dataclass(frozen=True)
class Layout:
    """The output location and physical layout for a dataset's new folders.

    At most one partitioning scheme applies: by period end at the given ``grain``, by the
    ``partition_by`` columns, into ``buckets`` by the hash of ``key``, or into ``blocks`` clustered
    on the key and both period bounds. With ``key_filters``, each row group gets a Bloom filter
    for every key column.
    """

    location: str
    sort_by: tuple[str, ...] = ()
    grain: str | None = None
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    key_filters: bool = False
    buckets: int | None = None
    blocks: int | None = None

    def holds(self, folder: Folder) -> bool:
        """Return whether a stored folder can be reused without being rewritten."""
        is_same_location = bool(folder.write) and folder.location == self.location
        return is_same_location and folder.buckets == self.buckets

    def write(self, df: DataFrame) -> Folder:
        """Write ``df`` to a new folder as compressed Parquet. Only buckets and blocks need a shuffle."""
        path = f"{self.location}/{unique_name(FOLDER_PREFIX)}"
        grain = BLOCK if self.blocks else self.grain
        partition_by = self.partition_by
        sort_by = self.sort_by
        if grain:
            date_sources = {END_DATE: VALID_TO, START_DATE: VALID_FROM}
            df = _with_helper_columns(
                df,
                {
                    name: F.col(source).cast("date")
                    for name, source in date_sources.items()
                },
            )
        if self.blocks:
            df = _with_helper_columns(df, {BLOCK_NO: F.lit(None)})
            df = cluster_rows(df, (self.key[0], VALID_FROM, VALID_TO), self.blocks)
            partition_by = (BLOCK_NO,)
            sort_by = (CELL, *sort_by)
        elif grain:
            df = _with_helper_columns(
                df, {END_PARTITION: trunc_to_date(VALID_TO, grain)}
            )
            partition_by = (END_PARTITION,)
            sort_by = (END_DATE, *sort_by)
        elif self.buckets:
            df = _with_helper_columns(
                df, {KEY_BUCKET: key_bucket(self.key, self.buckets)}
            )
            df = df.hint("rebalance", KEY_BUCKET)
            partition_by = (KEY_BUCKET,)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by).drop(CELL)
        writer = df.write.partitionBy(*partition_by).options(**self._filter_options())
        writer.parquet(path, compression=COMPRESSION)
        return Folder(path, grain, self.buckets)

    def _filter_options(self) -> dict[str, int]:
        if not self.key_filters:
            return {}
        options = {"adaptive.enabled": True}
        for name in self.key:
            options |= {
                f"enabled#{name}": True,
                f"candidates.number#{name}": _BLOOM_FILTER_SIZE_COUNT,
            }
        return {
            f"parquet.bloom.filter.{option}": value for option, value in options.items()
        }


def _with_helper_columns(df: DataFrame, helper_columns: dict[str, Column]) -> DataFrame:
    if conflicting_columns := [
        name for name in df.columns if name.lower() in helper_columns
    ]:
        raise SchemaError(
            f"the names {conflicting_columns} are needed to store the table; rename those columns"
        )
    return df.withColumns(helper_columns)
