"""History maintenance: purging, retention, archiving, compaction and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, VALID_TO
from erstwhile.functions.logic import to_comparable, has_map, holds
from erstwhile.functions.periods import retention_cutoff
from erstwhile.functions.time import Instant
from erstwhile.operators.identities import advance_identity
from erstwhile.operators.intervals import merge_intervals
from erstwhile.operators.joins import salted_join
from erstwhile.operators.ordering import RunningAggregate, running_max, total
from erstwhile.operators.versioning import (
    disable_versioning,
    enable_versioning,
    truncate,
)
from erstwhile.operators.writes import delete_where
from erstwhile.table import HISTORY, VersionedTable


def purge_history(
    table: VersionedTable, condition: Column | None = None
) -> VersionedTable:
    """Delete history rows matching ``condition``, or all history if no condition is given."""
    table.require_versioning("purge history", on=False)
    if condition is None:
        return truncate(table, HISTORY)
    return advance_identity(table).without_history(
        condition,
        lambda affected: table.with_computed(affected.rows).filter(~holds(condition)),
    )


def purge_deleted_keys(table: VersionedTable) -> VersionedTable:
    """Delete all history for keys that have no current row."""
    table.require_versioning("purge history", on=False)
    retained_history = salted_join(table.history, table.current, table.key, "left_semi")
    return advance_identity(table).with_history(retained_history)


def apply_retention(
    table: VersionedTable, now: Instant | None = None
) -> VersionedTable:
    """Delete history that ended before the table's retention cutoff, if retention is enabled.

    For stored history, expired partitions are dropped and only the boundary partition is rewritten.
    """
    retention = table.spec.retention
    if retention is None or not retention.removes_history:
        return table
    cutoff = retention_cutoff(
        table.spec.stamp(now), F.lit(retention.period), F.lit(retention.unit)
    )
    is_expired = F.col(VALID_TO) < cutoff
    return advance_identity(table).without_history(
        is_expired,
        lambda affected: affected.ending_within(cutoff, None).filter(~is_expired),
        cutoff,
    )


def archive_rows(
    table: VersionedTable, condition: Column, at: Instant | None = None
) -> VersionedTable:
    """Bulk-move current rows matching ``condition`` to history, closing their period at ``at``."""
    table.require_versioning("move rows between the two tables", on=False)
    return disable_versioning(
        delete_where(enable_versioning(table, check=False), condition, at)
    )


def compact_versions(table: VersionedTable) -> DataFrame:
    """Merge versions with equal values and adjacent or overlapping periods, preserving gaps.

    ``merged_rows`` counts the versions merged into each row. Pass the result to ``with_versions``.
    """
    aggregates = {IS_CURRENT: running_max(IS_CURRENT), "merged_rows": total(F.lit(1))}
    map_fields = [field for field in table.schema if has_map(field.dataType)]
    map_entries = {
        f"_{f.name}_entries": to_comparable(F.col(f.name), f.dataType)
        for f in map_fields
    }
    map_aggregates = {
        field.name: RunningAggregate(field.name, F.first, F.coalesce)
        for field in map_fields
    }
    value_columns = [
        *(name for name in table.data_columns if name not in map_aggregates),
        *map_entries,
    ]
    versions = table.versions().withColumns(map_entries)
    merged = merge_intervals(
        versions, [*table.key, *value_columns], **aggregates, **map_aggregates
    )
    return merged.select(*table.schema.names, *aggregates)


def sample_keys(
    table: VersionedTable, fraction: float, seed: int = 0
) -> VersionedTable:
    """Sample keys with probability ``fraction``, keeping all versions of each sampled key.

    Sampling is based on the key's hash, so it is deterministic and needs no shuffle.
    """
    normalized_hash = F.xxhash64(F.lit(seed), *table.key) / 2.0**64 + 0.5
    is_sampled = normalized_hash < fraction
    return table.with_current(table.current.filter(is_sampled)).with_history(
        table.history.filter(is_sampled)
    )
