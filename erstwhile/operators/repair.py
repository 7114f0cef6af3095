"""Recovery from bad writes using the table's history.

A repair takes ``good_df``: one known-good earlier version per key, from ``state_before`` or
``versions_closed_by``. Call ``materialize`` on it first to keep a record of what was restored.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, VALID_FROM, VALID_TO
from erstwhile.functions.periods import is_valid_at, is_valid_just_before, has_duration
from erstwhile.functions.time import Instant, instant, is_closed
from erstwhile.operators import writes
from erstwhile.operators.identities import advance_identity
from erstwhile.operators.joins import salted_join
from erstwhile.operators.rows import latest_per_key
from erstwhile.sources.dataset import Dataset
from erstwhile.table import VersionedTable


def state_before(table: VersionedTable, incident_at: Instant) -> DataFrame:
    """Return the version of each key that was valid one tick before ``incident_at``."""
    return _latest_version_per_key(
        table, table.versions(incident_at).filter(is_valid_just_before(incident_at))
    )


def versions_closed_by(table: VersionedTable, incident_at: Instant) -> DataFrame:
    """Return the version of each key that the write at ``incident_at`` replaced or deleted."""
    history_df = table.history_data.ending_within(incident_at, incident_at)
    closed_df = history_df.filter(
        has_duration() & (F.col(VALID_TO) == instant(incident_at))
    )
    return latest_per_key(closed_df, table.key, [VALID_FROM])


def revert_keep_history(
    table: VersionedTable, good_df: DataFrame, at: Instant | None = None
) -> VersionedTable:
    """Write the known-good values back as new versions, so that the bad write stays auditable.

    Rows inserted since then are kept, and rows deleted since then are not restored.
    """
    return writes.update_from(table, good_df, table.data_columns, at, check_keys=False)


def find_erasure_candidates(
    table: VersionedTable, good_df: DataFrame, incident_at: Instant
) -> DataFrame:
    """Return the known-good rows of keys that still exist, with a ``blocked`` flag.

    A row is blocked if erasing the incident would create overlapping periods, which happens when
    a version left in history ends after the known-good version starts.
    """
    remaining_df = table.history.filter(~_starts_or_ends_at(incident_at))
    max_valid_to_df = remaining_df.groupBy(*table.key).agg(
        F.max(VALID_TO).alias("_reach")
    )
    return (
        good_df.join(table.current, table.key, "left_semi")
        .join(max_valid_to_df, table.key, "left")
        .withColumn(
            "blocked", F.coalesce(F.col("_reach") > F.col(VALID_FROM), F.lit(False))
        )
        .drop("_reach")
    )


def revert_erase_history(
    table: VersionedTable, good_df: DataFrame, incident_at: Instant
) -> VersionedTable:
    """Erase the incident and make the known-good versions current, with their original start.

    History rows of those keys that start or end at the incident are removed. Deleted keys stay
    deleted and keep their history. Stored partitions without such a row are not rewritten.
    """
    table.require_versioning("erase history", on=False)
    keys = table.key
    restored_df = good_df.join(table.current, keys, "left_semi").withColumn(
        VALID_TO, table.spec.open_end
    )
    unaffected_df = table.current.join(good_df, keys, "left_anti")

    def get_retained_rows(affected: Dataset) -> DataFrame:
        unmatched_df = salted_join(
            affected.rows.filter(_starts_or_ends_at(incident_at)),
            restored_df,
            keys,
            "left_anti",
        )
        return affected.rows.filter(~_starts_or_ends_at(incident_at)).unionByName(
            unmatched_df
        )

    cleaned_table = table.without_history(
        _starts_or_ends_at(incident_at), get_retained_rows
    )
    return cleaned_table.with_current(unaffected_df).append_current(restored_df)


def find_damaged_values(
    table: VersionedTable, good_df: DataFrame, column: str, bad_value: Any
) -> DataFrame:
    """Return the key and known-good value of current rows whose ``column`` became ``bad_value``.

    Pass the result to ``update_from`` to repair that column and keep all other later edits.
    """
    is_bad = F.col(column).eqNullSafe(F.lit(bad_value))
    corrupted_df = table.current.filter(is_bad)
    return (
        good_df.filter(~is_bad)
        .join(corrupted_df, table.key, "left_semi")
        .select(*table.key, column)
    )


def deleted_since(table: VersionedTable, since: Instant) -> DataFrame:
    """Return the last version of each key deleted at or after ``since`` that is still absent."""
    deleted_df = salted_join(table.history, table.current, table.key, "left_anti")
    latest_df = latest_per_key(deleted_df, table.key, [VALID_FROM, VALID_TO])
    return latest_df.filter((F.col(VALID_TO) >= instant(since)) & is_closed(VALID_TO))


def rollback(
    table: VersionedTable, restore_point: Instant, at: Instant | None = None
) -> tuple[VersionedTable, DataFrame]:
    """Roll back to ``restore_point`` with the fewest writes, and return the table and the diff."""
    snapshot_df = _latest_version_per_key(
        table, table.versions(restore_point).filter(is_valid_at(restore_point))
    )
    return writes.merge(table, snapshot_df, at, deletes=True)


def restore_to_point_in_time(
    table: VersionedTable, restore_point: Instant
) -> VersionedTable:
    """Restore both the current and history tables to their state at ``restore_point``.

    Unlike ``rollback``, this discards all later versions. Retention is disabled so that the next
    cleanup does not purge the old history that the restore was meant to recover.
    """
    table.require_versioning("forget later versions", on=False)
    snapshot_df = _latest_version_per_key(
        table, table.versions(restore_point).filter(is_valid_at(restore_point))
    )
    history_df = table.history_data.ending_within(None, restore_point)
    retention = table.spec.retention and replace(table.spec.retention, enabled=False)
    return (
        advance_identity(table)
        .with_current(snapshot_df.withColumn(VALID_TO, table.spec.open_end))
        .with_history(
            history_df.filter(
                F.greatest(VALID_FROM, VALID_TO) <= instant(restore_point)
            )
        )
        .with_spec(retention=retention)
    )


def _latest_version_per_key(table: VersionedTable, versions_df: DataFrame) -> DataFrame:
    """Deduplicate overlapping versions, preferring the latest start and then the current row."""
    return latest_per_key(versions_df, table.key, [VALID_FROM, IS_CURRENT]).drop(
        IS_CURRENT
    )


def _starts_or_ends_at(incident_at: Instant) -> Column:
    return (F.col(VALID_FROM) == instant(incident_at)) | (
        F.col(VALID_TO) == instant(incident_at)
    )
