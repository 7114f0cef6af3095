"""Incrementally load a change feed into a versioned table, by micro-batch or by month."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, CHANGED_AT, IS_CURRENT, REASON, RECEIVED_AT
from erstwhile.errors import ArrivalOrderError
from erstwhile.functions.logic import first_matching_label
from erstwhile.functions.time import trunc_to_date
from erstwhile.operators import bitmaps, feed
from erstwhile.operators.buckets import touched_buckets
from erstwhile.operators.constraints import get_valid_rows, refused
from erstwhile.operators.rows import empty_dataframe, collect_examples
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.files import FileSystem
from erstwhile.sources.table_store import DELETIONS, TableStore
from erstwhile.sources.workspace import COMPRESSION, checkpoint, resolve_output_folder
from erstwhile.streaming.sink import StoreSink
from erstwhile.table import VersionedTable

REJECTS = "rejects"
LOADS = "loads"
SEEN = "seen"

REDELIVERED = "redelivered"
OUT_OF_ORDER = "out_of_order"

_LAST_SEQ = "last_change_seq"
_LAST_MONTH = "last_month"
_MONTH = "load_month"
_MAX_FOLDERS = 16
_LOAD_METRICS = ("accepted", "late", "unusable", "current", "history")


def seed_table(store: TableStore, table: VersionedTable) -> TableStore:
    """Initialize a store with ``table``, unless it already contains a table.

    The store also tracks when keys were deleted, so that late changes can be detected without
    scanning history.
    """
    if DELETIONS not in store.datasets:
        table = store.load() if store.release else table
        last_writes = Dataset.of(feed.get_last_history_writes(table))
        store.save(
            table,
            **{
                DELETIONS: (
                    last_writes.emptied()
                    if table.history_data.is_blank
                    else last_writes
                )
            },
        )
    return store


class VersioningSink(StoreSink):
    """Applies a stream of changes, arriving in ``change_seq`` order, to a seeded table.

    Invalid changes, late changes and duplicates from earlier batches go to ``rejects``. A batch
    rewrites the current rows, or only the affected buckets if the table is bucketed. It appends to
    history and to ``seen``, a compressed bitmap of the sequence numbers received so far.

    A change that first arrives after a batch with a higher sequence number is out of order. It
    fails the stream, unless ``reject_disorder`` routes it to ``rejects`` as ``out_of_order``.
    ``as_given`` is forwarded to ``apply_changes``.
    """

    store: TableStore

    def __init__(
        self, store: TableStore, as_given: bool = False, reject_disorder: bool = False
    ) -> None:
        super().__init__(store)
        self._as_given = as_given
        self._reject_disorder = reject_disorder

    def absorb(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        store, table = self.store, self.store.load()
        last_seq = F.lit(store.notes.get(_LAST_SEQ)).cast("long")
        is_stale = F.col(CHANGE_SEQ) <= last_seq
        row_count, max_seq, min_stale_seq, bucket_ids = batch.agg(
            F.count("*"),
            F.greatest(F.max(CHANGE_SEQ), last_seq),
            F.min(F.when(is_stale, F.col(CHANGE_SEQ))),
            touched_buckets(table),
        ).first()
        if min_stale_seq is not None:
            batch = self._screen_latecomers(batch, is_stale, min_stale_seq)
        bucket_ids = set(bucket_ids)
        deleted, _ = store.dataset(DELETIONS).by_buckets(
            table.spec.buckets or 1, bucket_ids
        )
        table, classified = feed.apply_batch(
            table, batch, deleted.rows, row_count, self._as_given, bucket_ids
        )
        outputs = _build_side_outputs(store, classified, table.key)
        seen = store.extended(SEEN, bitmaps.build_bitmap(batch, CHANGE_SEQ))
        outputs[SEEN] = (
            bitmaps.compact_bitmaps(seen.rows)
            if len(seen.folders) >= _MAX_FOLDERS
            else seen
        )
        store.save(table, {**progress, _LAST_SEQ: max_seq}, **outputs)

    def _screen_latecomers(
        self, batch: DataFrame, is_stale: Column, min_seq: int
    ) -> DataFrame:
        flagged = bitmaps.with_membership(
            batch, CHANGE_SEQ, self.store.read(SEEN), "_seen", min_seq
        )
        reason = first_matching_label(
            {REDELIVERED: F.col("_seen"), OUT_OF_ORDER: is_stale}
        )
        classified = checkpoint(flagged.select(*batch.columns, reason.alias(REASON)))
        out_of_order = classified.filter(F.col(REASON) == OUT_OF_ORDER).select(
            CHANGE_SEQ
        )
        if not self._reject_disorder and (examples := collect_examples(out_of_order)):
            raise ArrivalOrderError(f"change {examples[0][0]} arrived after later ones")
        return classified


def pending_months(changes: DataFrame, store: TableStore) -> dict[date, DataFrame]:
    """Return the changes for each arrival month that the store has not loaded yet, in order.

    The feed is read once and partitioned by month, so each load reads only its own partition.
    """
    spark = changes.sparkSession
    monthly = changes.withColumn(_MONTH, trunc_to_date(RECEIVED_AT, "month"))
    if _LAST_MONTH in store.notes:
        monthly = monthly.filter(
            F.col(_MONTH) > date.fromisoformat(store.notes[_LAST_MONTH])
        )
    folder = resolve_output_folder(spark)
    monthly.write.partitionBy(_MONTH).parquet(folder, compression=COMPRESSION)
    reader = spark.read.schema(changes.schema)
    return {
        date.fromisoformat(name.partition("=")[2]): reader.parquet(f"{folder}/{name}")
        for name in FileSystem(spark, folder).names(folder)
    }


def load_month(
    store: TableStore, month: date, changes: DataFrame, as_given: bool = False
) -> None:
    """Merge a completed month's changes into a seeded table, unless they are already loaded.

    The table, its rejects and the month's row in ``loads`` are published atomically, so a failure
    never leaves a month partially loaded.
    """
    if month.isoformat() <= store.notes.get(_LAST_MONTH, ""):
        return
    deleted = store.read(DELETIONS)
    table, classified = feed.apply_changes(
        store.load(), changes, deleted, as_given=as_given
    )
    outputs = _build_side_outputs(store, classified, table.key)
    outputs[LOADS] = store.extended(LOADS, _build_load_report(month, classified, table))
    store.save(table, {_LAST_MONTH: month.isoformat()}, **outputs)


def finished_loads(store: TableStore) -> DataFrame:
    """Return each loaded month's distinct change counts by outcome and the resulting table size."""
    if LOADS in store.datasets:
        return store.read(LOADS)
    metrics_ddl = ", ".join(f"{metric}_rows bigint" for metric in _LOAD_METRICS)
    return empty_dataframe(store.spark, f"{_MONTH} date, {metrics_ddl}")


def _build_side_outputs(
    store: TableStore, classified: DataFrame, key: list[str]
) -> dict[str, Dataset]:
    deleted = store.extended(DELETIONS, feed.deletions(get_valid_rows(classified), key))
    if len(deleted.folders) >= _MAX_FOLDERS:
        deleted = Dataset.of(
            deleted.rows.groupBy(*key).agg(F.max(CHANGED_AT).alias(CHANGED_AT))
        )
    return {REJECTS: store.extended(REJECTS, refused(classified)), DELETIONS: deleted}


def _build_load_report(
    month: date, classified: DataFrame, table: VersionedTable
) -> DataFrame:
    reason = F.col(REASON)
    is_current = F.col(IS_CURRENT)
    outcome = first_matching_label(
        {
            "accepted": reason.isNull(),
            "late": reason == feed.LATE,
            "unusable": F.lit(True),
        }
    )
    version_type = first_matching_label({"current": is_current, "history": ~is_current})
    labels = classified.select(outcome.alias("kind")).union(
        table.versions().select(version_type)
    )
    counts = [
        F.count_if(F.col("kind") == metric).alias(f"{metric}_rows")
        for metric in _LOAD_METRICS
    ]
    return labels.agg(F.lit(month).alias(_MONTH), *counts)
