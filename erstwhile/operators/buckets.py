"""Bucket pruning: limit a write to the buckets of current rows that it touches.

A table whose spec sets ``buckets`` stores its current rows bucketed by key hash. A write operates
on a table pruned to the touched buckets. The other buckets are then restored as references to their
existing folders, so saving does not rewrite them. For unbucketed tables, pruning is a no-op.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.operators.identities import advance_identity
from erstwhile.sources.layouts import Folder, key_bucket
from erstwhile.table import VersionedTable

# A table with a subset of its current rows, and the pruned folders that hold the rest.
PrunedTable = tuple[VersionedTable, tuple[Folder, ...]]


def touched_buckets(table: VersionedTable) -> Column:
    """Return an aggregate expression that collects the bucket IDs the input keys hash to."""
    key = [F.col(name).try_cast(table.schema[name].dataType) for name in table.key]
    return F.collect_set(key_bucket(key, table.spec.buckets or 1))


def prune_buckets_by_keys(
    table: VersionedTable, keys: DataFrame, bucket_ids: set[int] | None = None
) -> PrunedTable:
    """Keep only the buckets that ``keys`` hash to. No stored rows are read to find them.

    Pass ``bucket_ids``, precomputed with ``touched_buckets``, to avoid scanning the keys.
    """
    if not _is_bucketed(table):
        return table, ()
    table = advance_identity(table)
    if bucket_ids is None:
        bucket_ids = set(keys.agg(touched_buckets(table)).first()[0])
    current, pruned_folders = table.current_data.by_buckets(
        table.spec.buckets, bucket_ids
    )
    return replace(table, current_data=current), pruned_folders


def prune_buckets_by_condition(table: VersionedTable, condition: Column) -> PrunedTable:
    """Keep only the buckets with a row matching ``condition``, scanning just the needed columns."""
    if not _is_bucketed(table):
        return table, ()
    unaffected, affected = table.current_data.divided(
        lambda df: table.with_computed(df).filter(condition)
    )
    return replace(table, current_data=affected), unaffected.folders


def restore_pruned_buckets(
    table: VersionedTable, pruned_folders: tuple[Folder, ...]
) -> VersionedTable:
    """Add ``pruned_folders`` back to a pruned table after a write."""
    current = replace(
        table.current_data, folders=(*pruned_folders, *table.current_data.folders)
    )
    return replace(table, current_data=current)


def _is_bucketed(table: VersionedTable) -> bool:
    buckets = table.spec.buckets
    return bool(buckets) and any(
        folder.buckets == buckets for folder in table.current_data.folders
    )
