"""Change analysis for versioned tables: change logs, column and snapshot diffs, and bulk writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import (
    CHANGED_AT,
    DELETE,
    INSERT,
    IS_CURRENT,
    OP,
    UPDATE,
    VALID_FROM,
    VALID_TO,
)
from erstwhile.functions.checksums import to_canonical_string
from erstwhile.functions.logic import to_comparable, first_matching_label
from erstwhile.functions.periods import is_valid_at, has_duration
from erstwhile.functions.time import Instant, instant, is_closed
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.ordering import OrderedRows, total
from erstwhile.operators.rows import distinct_rows, top_n_ranked, union_all
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable


def get_distinct_versions(
    table: VersionedTable, min_valid_to: Instant | None = None
) -> DataFrame:
    """Return the deduplicated versions, excluding those with no duration."""
    return distinct_rows(
        table.versions(min_valid_to).filter(has_duration()).drop(IS_CURRENT)
    )


def change_log(table: VersionedTable) -> DataFrame:
    """Derive a replayable change feed of inserts, updates and deletes from the table's versions."""
    join_keys = [*table.key, CHANGED_AT]
    version_ends = _count_version_boundaries(table).filter(F.col("ended") > 0)
    version_starts = get_distinct_versions(table).withColumnRenamed(
        VALID_FROM, CHANGED_AT
    )
    upserts = splittable_join(
        version_starts, version_ends, join_keys, "left"
    ).withColumn(OP, F.when(F.col("ended").isNull(), INSERT).otherwise(UPDATE))
    deletes = version_ends.filter((F.col("started") == 0) & is_closed(CHANGED_AT))
    changes = union_all([upserts, deletes.withColumn(OP, F.lit(DELETE))])
    return changes.select(*table.key, OP, CHANGED_AT, *table.data_columns)


def get_column_changes(table: VersionedTable, at: Instant | None = None) -> DataFrame:
    """Return the old and new value, as strings, of each column changed by an update.

    An update is a pair of adjacent versions; versions separated by a gap are not compared. If
    ``at`` is given, only updates at that timestamp are returned.
    """
    versions = get_distinct_versions(table, at)

    def select_row_image(boundary_col: str, alias: str) -> DataFrame:
        values = F.struct(*table.data_columns).alias(alias)
        return versions.select(
            *table.key, F.col(boundary_col).alias(CHANGED_AT), values
        )

    def diff_column(name: str) -> Column:
        old = F.col("_old")[name]
        new = F.col("_new")[name]
        data_type = table.schema[name].dataType
        diff = F.struct(
            F.lit(name).alias("column_name"),
            to_canonical_string(old, data_type).alias("old_value"),
            to_canonical_string(new, data_type).alias("new_value"),
        )
        return F.when(
            ~to_comparable(old, data_type).eqNullSafe(to_comparable(new, data_type)),
            diff,
        )

    join_keys = [*table.key, CHANGED_AT]
    updates = splittable_join(
        select_row_image(VALID_TO, "_old"),
        select_row_image(VALID_FROM, "_new"),
        join_keys,
    )
    if at is not None:
        updates = updates.filter(F.col(CHANGED_AT) == instant(at))
    changes = updates.select(
        *join_keys, F.inline(F.array(*map(diff_column, table.data_columns)))
    )
    return changes.filter(F.col("column_name").isNotNull())


def diff_snapshots(table: VersionedTable, before: Instant, after: Instant) -> DataFrame:
    """Return the distinct rows in only one of two snapshots, with ``side`` and ``change_type``."""
    in_before = F.col("_before")
    in_after = F.col("_after")
    snapshot_times = {"_before": before, "_after": after}
    presence_flags = [
        F.bool_or(is_valid_at(at)).alias(name) for name, at in snapshot_times.items()
    ]
    versions = table.versions(F.least(instant(before), instant(after)))
    snapshot_rows = versions.filter(is_valid_at(before) | is_valid_at(after))
    unmatched_rows = (
        snapshot_rows.groupBy(*table.key, *table.data_columns)
        .agg(*presence_flags)
        .filter(in_before != in_after)
        .withColumn("side", F.when(in_before, "before").otherwise("after"))
    )
    change_type = first_matching_label(
        {"added": ~in_before, "removed": ~in_after, "changed": F.lit(True)}
    )
    keys = snapshot_rows.groupBy(*table.key).agg(*presence_flags)
    keys = keys.select(*table.key, change_type.alias("change_type"))
    differences = splittable_join(unmatched_rows, keys, table.key)
    return differences.select(*table.key, "side", "change_type", *table.data_columns)


def mass_changes(table: VersionedTable, one_in: int) -> DataFrame:
    """Return the timestamps at which a write closed at least ``1 / one_in`` of the active rows."""
    counts_by_timestamp = checkpoint(
        _count_version_boundaries(table)
        .filter(is_closed(CHANGED_AT))
        .groupBy(CHANGED_AT)
        .agg(
            F.sum(F.col("started") - F.col("ended")).alias("growth"),
            F.sum("closed").alias("closed_rows"),
            F.sum(F.when(F.col("started") > 0, 0).otherwise(F.col("closed"))).alias(
                "deleted_rows"
            ),
        )
    )
    closed_rows = F.col("closed_rows")
    return (
        OrderedRows.of(counts_by_timestamp, [], [CHANGED_AT])
        .before(live_rows=total("growth"))
        .rows.filter((closed_rows > 0) & (closed_rows * one_in >= F.col("live_rows")))
        .select(CHANGED_AT, "closed_rows", "live_rows", "deleted_rows")
    )


def get_most_versioned_keys(table: VersionedTable, n: int) -> DataFrame:
    """Return the top ``n`` keys by version count, with rank (``place``) and ``total_versions``."""
    versions = table.versions()
    version_counts = versions.groupBy(*table.key).agg(
        F.count("*").alias("version_count"), F.bool_or(IS_CURRENT).alias("is_live")
    )
    top_keys = top_n_ranked(version_counts, [F.desc("version_count"), *table.key], n)
    return top_keys.withColumn("total_versions", versions.agg(F.count("*")).scalar())


def _count_version_boundaries(table: VersionedTable) -> DataFrame:
    """Count the versions ``started``, ``ended`` and ``closed`` per key and timestamp.

    ``closed`` counts only the ended versions that are in the history table.
    """
    is_end = F.col("_end") == 1
    boundaries = F.posexplode(F.array(VALID_FROM, VALID_TO)).alias("_end", CHANGED_AT)
    return (
        table.versions()
        .filter(has_duration())
        .select(*table.key, IS_CURRENT, boundaries)
        .groupBy(*table.key, CHANGED_AT)
        .agg(
            F.count_if(~is_end).alias("started"),
            F.count_if(is_end).alias("ended"),
            F.count_if(is_end & ~F.col(IS_CURRENT)).alias("closed"),
        )
    )
