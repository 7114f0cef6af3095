"""Exactly-once change data capture (CDC) for a stored versioned table.

The streaming source is the table's releases folder. Consecutive releases share all unmodified
partitions and buckets, so only the modified ones are read. Changes are derived from the new
period starts and ends found in them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.backups.schema_steps import apply_schema_changes, schema_steps
from erstwhile.columns import CHANGED_AT, IS_CURRENT, VALID_FROM, VALID_TO
from erstwhile.errors import StoreError
from erstwhile.functions.logic import first_matching_label
from erstwhile.functions.periods import has_duration
from erstwhile.functions.time import is_closed
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.multisets import COPIES, net, repeated
from erstwhile.operators.rows import union_with_label
from erstwhile.sources.files import FileSystem
from erstwhile.sources.store import RELEASES, Store
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.workspace import checkpoint
from erstwhile.streaming.sink import StoreSink
from erstwhile.table import CURRENT, HISTORY, VersionedTable

CHANGES = "changes"
CHANGE_TYPE = "change_type"
RELEASES_PER_BATCH = 16

_SOURCE = "source"
_CAPTURED = "captured_release"
_OUTPUT_DATASET = "output_dataset"


def read_releases(
    spark: SparkSession, table_dir: str, releases_per_batch: int = RELEASES_PER_BATCH
) -> DataFrame:
    """Return a stream of the ``release`` numbers published by the store in ``table_dir``."""
    reader = spark.readStream.option("maxFilesPerTrigger", releases_per_batch)
    files_df = reader.text(f"{table_dir}/{RELEASES}", wholetext=True)
    release_number = F.substring_index(F.col("_metadata.file_name"), ".", 1).cast(
        "long"
    )
    return files_df.select(release_number.alias("release"))


def changes_between(old: VersionedTable | None, new: VersionedTable) -> DataFrame:
    """Return the key, ``change_type``, ``changed_at`` and data of changes between two snapshots.

    A version's start is an ``update_after`` if another version of the same key ends at that time,
    otherwise an ``insert``. Likewise, its end is an ``update_before`` or a ``delete``. A current
    row replaced or deleted at its own start time is treated as ending then, even though it is not
    recorded in history. Purging, merging or reorganizing history produces no change records, and
    neither do schema changes.
    """
    event_key = [*new.key, CHANGED_AT]
    copies = F.col(COPIES)
    is_start = F.col("_is_start")
    is_new_start = is_start & (copies > 0)
    is_new_end = ~is_start & (copies > 0)
    zero_duration_count = F.when(
        is_start & (copies < 0), F.least(-copies, -F.col("_live"))
    ).otherwise(0)
    bounds_df = checkpoint(_diff_period_bounds(old, new))
    flags_df = bounds_df.groupBy(*event_key).agg(
        F.bool_or(is_new_start).alias("_starts"),
        F.bool_or(is_new_end | (zero_duration_count > 0)).alias("_ends"),
        F.bool_or(~is_start & (copies < 0)).alias("_is_undone"),
    )
    change_type = first_matching_label(
        {
            "update_after": is_new_start & F.col("_ends"),
            "insert": is_new_start,
            "update_before": F.col("_starts"),
            "delete": F.lit(True),
        }
    )
    changes_df = splittable_join(
        bounds_df.filter(is_start | is_closed(CHANGED_AT)), flags_df, event_key
    )
    repeat_count = F.greatest(copies, F.when(~F.col("_is_undone"), zero_duration_count))
    output_cols = [
        *new.key,
        change_type.alias(CHANGE_TYPE),
        CHANGED_AT,
        *new.data_columns,
    ]
    return repeated(changes_df, repeat_count).select(*output_cols)


class CaptureSink(StoreSink):
    """Appends change records for the table in ``table_dir`` to the ``changes`` dataset.

    Consumes that table's ``read_releases`` stream. Each release's changes are published atomically
    with its release number, so restarts produce no duplicates and an update's before and after
    rows always appear together. A schema change starts a new dataset, ``changes_<release>``.
    Folders superseded by a release must be retained until that release has been captured.
    """

    def __init__(
        self, store: Store, table_dir: str, checkpoint_dir: str | None = None
    ) -> None:
        super().__init__(store, checkpoint_dir)
        self._source = FileSystem(store.spark, table_dir).root
        if store.notes.get(_SOURCE, self._source) != self._source:
            raise StoreError(f"{store.path} follows {store.notes[_SOURCE]}")

    def changes(self) -> DataFrame:
        """Return the changes published since the table's last schema change."""
        return self.store.read(self.store.notes.get(_OUTPUT_DATASET, CHANGES))

    def absorb(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        """Capture all pending releases up to the latest one in the batch.

        Progress is tracked by release rather than by batch, so losing the checkpoint is safe.
        """
        latest_release = batch_df.agg(F.zeroifnull(F.max("release"))).first()[0]
        for release in range(
            self.store.notes.get(_CAPTURED, 0) + 1, latest_release + 1
        ):
            if (table := self._table_at(release)) is not None:
                self._publish(release, table)

    def _publish(self, release: int, table: VersionedTable) -> None:
        store = self.store
        previous_table = self._table_at(self.store.notes.get(_CAPTURED, 0))
        name = store.notes.get(_OUTPUT_DATASET, CHANGES)
        if (
            previous_table is not None
            and previous_table.current.dtypes != table.current.dtypes
        ):
            name = f"{CHANGES}_{release}"
        notes = {_SOURCE: self._source, _CAPTURED: release, _OUTPUT_DATASET: name}
        store.publish(
            {name: store.extended(name, changes_between(previous_table, table))}, notes
        )

    def _table_at(self, release: int) -> VersionedTable | None:
        source = TableStore(self.store.spark, self._source, release=release)
        return source.load() if {CURRENT, HISTORY} <= source.datasets.keys() else None


def _diff_period_bounds(old: VersionedTable | None, new: VersionedTable) -> DataFrame:
    """Return period starts and ends with their version's values and net change in count."""
    snapshots_by_sign = {1: new.versions()}
    if old is not None:
        old_df = _exclude_shared_folders(old, new).versions()
        new_df = _exclude_shared_folders(new, old).versions()
        snapshots_by_sign = {
            1: new_df,
            -1: apply_schema_changes(old_df, schema_steps(old_df, new_df.schema)),
        }
    period_end = F.when(F.col(VALID_TO) < new.spec.open_end, F.col(VALID_TO))
    stacked_bounds = F.stack(
        F.lit(2), F.lit(True), VALID_FROM, F.lit(False), period_end
    )
    current_copies = (F.col(COPIES) * F.col(IS_CURRENT).cast("int")).alias("_live")
    versions_df = union_with_label(COPIES, snapshots_by_sign).filter(has_duration())
    record_cols = [*new.key, *new.data_columns]
    bounds_df = versions_df.select(
        *record_cols,
        stacked_bounds.alias("_is_start", CHANGED_AT),
        COPIES,
        current_copies,
    )
    return net(bounds_df.dropna(subset=CHANGED_AT), also=["_live"])


def _exclude_shared_folders(
    table: VersionedTable, other: VersionedTable
) -> VersionedTable:
    current = table.current_data.without(other.current_data)
    history = table.history_data.without(other.history_data)
    return replace(table, current_data=current, history_data=history)
