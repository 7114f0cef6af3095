"""Datasets that track stored and unsaved rows separately to support incremental writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Container
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import filterfalse
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from erstwhile.columns import VALID_FROM, VALID_TO
from erstwhile.errors import SchemaError
from erstwhile.functions.time import Instant, trunc_to_date, instant
from erstwhile.operators.clustering import BLOCK_NO
from erstwhile.operators.rows import empty_dataframe, union_all
from erstwhile.sources.layouts import (
    BLOCK,
    END_DATE,
    END_PARTITION,
    FOLDER_PREFIX,
    START_DATE,
    Folder,
    Layout,
)
from erstwhile.sources.workspace import run_concurrently

_FILE = "_file"


class PruningBounds(NamedTuple):
    """Pruning hints for a read: versions that start or end outside these ranges may be skipped."""

    ending_from: Instant | None = None
    ending_by: Instant | None = None
    starting_from: Instant | None = None
    starting_by: Instant | None = None


@dataclass(frozen=True)
class Dataset:
    """Stored ``folders`` and ``unsaved`` rows that share a schema."""

    spark: SparkSession
    schema: StructType
    folders: tuple[Folder, ...] = ()
    unsaved: DataFrame | None = None

    @classmethod
    def of(cls, data: DataFrame | Dataset) -> Dataset:
        """Wrap a DataFrame as an unsaved dataset, or return an existing dataset unchanged."""
        return (
            data
            if isinstance(data, Dataset)
            else cls(data.sparkSession, data.schema, (), data)
        )

    @cached_property
    def rows(self) -> DataFrame:
        return self._read(PruningBounds())

    @property
    def is_blank(self) -> bool:
        """Whether the dataset has no folders and no unsaved DataFrame. Does not read any data."""
        return not self.folders and self.unsaved is None

    def ending_within(
        self, earliest: Instant | None, latest: Instant | None
    ) -> DataFrame:
        """Return a superset of the versions that end in the range, pruning stored data."""
        return self.within(PruningBounds(earliest, latest))

    def within(self, bounds: PruningBounds) -> DataFrame:
        """Return a superset of the versions within ``bounds``, pruning stored data."""
        return (
            self.rows if all(bound is None for bound in bounds) else self._read(bounds)
        )

    def partitions(self) -> list[Folder]:
        """List the stored folders, expanding each into its partitions or buckets if it has any."""
        return [
            partition
            for folder in self.folders
            for partition in folder.partitions(self.spark)
        ]

    def by_buckets(
        self, num_buckets: int, bucket_ids: Container[int]
    ) -> tuple[Dataset, tuple[Folder, ...]]:
        """Return the data that may contain keys in ``bucket_ids``, and the pruned folders."""
        affected, pruned = [], []
        for partition in self.partitions():
            is_pruned = (
                partition.buckets == num_buckets and partition.bucket not in bucket_ids
            )
            (pruned if is_pruned else affected).append(partition)
        return replace(self, folders=tuple(affected)), tuple(pruned)

    def without(self, other: Dataset) -> Dataset:
        """Return the dataset without the stored partitions it shares with ``other``."""
        shared = set(self.folders) & set(other.folders)
        own_partitions, other_partitions = (
            replace(
                dataset, folders=tuple(f for f in dataset.folders if f not in shared)
            ).partitions()
            for dataset in (self, other)
        )
        shared = set(other_partitions)
        return replace(
            self,
            folders=tuple(
                partition for partition in own_partitions if partition not in shared
            ),
        )

    def newest(self) -> DataFrame:
        """Return the most recently added rows."""
        if self.unsaved is not None:
            return self.unsaved
        return replace(self, folders=self.folders[-1:]).rows

    def append(self, df: DataFrame) -> Dataset:
        """Append ``df``, projected to the dataset's columns. The column types must match."""
        df = df.select(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise SchemaError(f"cannot add {df.schema} to a dataset of {self.schema}")
        return replace(
            self, unsaved=df if self.unsaved is None else self.unsaved.union(df)
        )

    def emptied(self) -> Dataset:
        return Dataset(self.spark, self.schema)

    def divided(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        earliest: Instant | None = None,
        latest: Instant | None = None,
    ) -> tuple[Dataset, Dataset]:
        """Split into stored partitions with no rows matching ``filter_rows``, and all other data.

        Modifying the matching rows only requires rewriting the second dataset. The caller must
        ensure that those rows end between ``earliest`` and ``latest``.
        """
        stored = replace(
            self, folders=tuple(f for f in self.folders if f.write), unsaved=None
        )
        if stored.is_blank:
            return stored, self
        write_path = F.regexp_extract(_FILE, f".*/{FOLDER_PREFIX}(.*)/", 1)
        matched_paths_df = (
            filter_rows(stored._read(PruningBounds(earliest, latest), (_FILE,)))
            .select(write_path)
            .distinct()
        )
        matched_paths = {row[0] for row in matched_paths_df.collect()}
        matched_write_ids = {path.partition("/")[0] for path in matched_paths}
        partitions = [
            partition
            for folder in self.folders
            for partition in (
                folder.partitions(self.spark)
                if folder.write in matched_write_ids
                else [folder]
            )
        ]
        unaffected = tuple(
            partition
            for partition in partitions
            if partition.write and partition.write not in matched_paths
        )
        affected = tuple(
            partition
            for partition in partitions
            if not partition.write or partition.write in matched_paths
        )
        return replace(stored, folders=unaffected), replace(self, folders=affected)

    def with_helpers(self, *names: str) -> DataFrame:
        """Return the rows with the given ``layouts`` helper columns, deriving any not stored."""
        return self._read(PruningBounds(), names)

    def saved(self, layout: Layout) -> Dataset:
        """Save the dataset to the layout's location, reusing folders already stored there."""
        reusable_folders = tuple(filter(layout.holds, self.folders))
        to_rewrite = Dataset(
            self.spark, self.schema, tuple(filterfalse(layout.holds, self.folders))
        )
        pending_dfs = (None if to_rewrite.is_blank else to_rewrite.rows, self.unsaved)
        write_tasks = [
            partial(layout.write, df) for df in pending_dfs if df is not None
        ]
        if not write_tasks:
            return self
        return Dataset(
            self.spark,
            self.schema,
            (*reusable_folders, *run_concurrently(self.spark, write_tasks)),
        )

    def _read(
        self, bounds: PruningBounds, helper_names: tuple[str, ...] = ()
    ) -> DataFrame:
        # Sibling folders share a scan, so the query plan does not grow with the number of appends.
        paths_by_parent = defaultdict(list)
        for folder in self.folders:
            paths_by_parent[replace(folder, path=folder.location)].append(folder.path)
        dfs = [
            self._scan(parent, paths, bounds)
            for parent, paths in paths_by_parent.items()
        ]
        if self.unsaved is not None:
            dfs.append(self.unsaved)

        def select_output_columns(df: DataFrame) -> DataFrame:
            helper_columns = [
                _derive_helper_column(name) if name not in df.columns else name
                for name in helper_names
            ]
            return df.select(*self.schema.names, *helper_columns)

        return union_all(
            map(
                select_output_columns, dfs or [empty_dataframe(self.spark, self.schema)]
            )
        )

    def _scan(
        self, parent: Folder, paths: list[str], bounds: PruningBounds
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", parent.path)
        if parent.grain is None:
            return reader.schema(self.schema).parquet(*paths)
        is_date_partitioned = parent.grain != BLOCK
        helper_names = (
            (END_DATE, START_DATE, END_PARTITION)
            if is_date_partitioned
            else (END_DATE, START_DATE)
        )
        helper_fields = [StructField(name, DateType()) for name in helper_names]
        df = reader.schema(StructType(self.schema.fields + helper_fields)).parquet(
            *paths
        )
        date_bounds = PruningBounds(
            *(
                None if bound is None else instant(bound).cast("date")
                for bound in bounds
            )
        )
        df = _filter_helper_range(
            df, END_DATE, date_bounds.ending_from, date_bounds.ending_by
        )
        df = _filter_helper_range(
            df, START_DATE, date_bounds.starting_from, date_bounds.starting_by
        )
        if is_date_partitioned:
            first_partition = (
                None
                if date_bounds.ending_from is None
                else trunc_to_date(date_bounds.ending_from, parent.grain)
            )
            df = _filter_helper_range(
                df, END_PARTITION, first_partition, date_bounds.ending_by
            )
        return df


def _filter_helper_range(
    df: DataFrame, helper_name: str, lower: Column | None, upper: Column | None
) -> DataFrame:
    """Filter to a date range, keeping nulls so files without the helper column are never skipped."""
    date_column = F.col(helper_name)
    if lower is not None:
        df = df.filter(date_column.isNull() | (date_column >= lower))
    return (
        df
        if upper is None
        else df.filter(date_column.isNull() | (date_column <= upper))
    )


def _derive_helper_column(name: str) -> Column:
    """Derive a helper column for rows that do not store it."""
    expressions = {
        _FILE: F.col("_metadata.file_path"),
        BLOCK_NO: F.lit(None).cast("int"),
        START_DATE: F.col(VALID_FROM).cast("date"),
    }
    return expressions.get(name, F.col(VALID_TO).cast("date")).alias(name)
