"""Streaming sinks for log backups: publish committed changes and maintain standby replicas."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.backups.records import (
    RECORD_ORDER,
    TRANSACTION_KEY,
    get_log_records,
    get_backup_records,
    is_row_write,
)
from erstwhile.columns import COMMIT, OP, TXN_ID, WRITES
from erstwhile.errors import ArrivalOrderError
from erstwhile.functions.logic import holds
from erstwhile.operators.hot_keys import HotKeys
from erstwhile.operators.joins import salted_join, splittable_join
from erstwhile.operators.rows import collect_examples, union_all
from erstwhile.plans import chains
from erstwhile.plans.rules import FULL, GAP, LOG
from erstwhile.plans.validation import applied_steps, refused_steps
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.store import Store
from erstwhile.sources.workspace import checkpoint
from erstwhile.streaming.replica import COPY, KeyedCopy
from erstwhile.streaming.sink import StoreSink

COMMITS = "commits"
HELD = "held"
COMMITTED = "committed"
POSITIONS = "positions"
REFUSED_LOGS = "refused_logs"
WAITING = "waiting"

_CHANGE_SCHEMA = """
    record_id bigint, dataset_id bigint, txn_id bigint, seq bigint, op string, row_key string,
    payload string
"""
_SCHEMAS = {
    COMMITS: "dataset_id bigint, txn_id bigint, commit_seq bigint",
    HELD: _CHANGE_SCHEMA,
    COMMITTED: f"{_CHANGE_SCHEMA}, commit_seq bigint",
    REFUSED_LOGS: """
        dataset_id bigint, backup_id bigint, to_seq bigint, status string, position_after bigint
    """,
}
_SHIPPED_SEQ = "shipped_seq"
_LOG_COLUMNS = ["backup_id", "dataset_id", "from_seq", "to_seq"]


class _CommitResolution(NamedTuple):
    """A batch's committed changes, the state to persist, and a filter on its transaction range.

    ``revisions`` lists the transactions that received a commit record earlier than the stored one.
    """

    released: DataFrame
    revisions: DataFrame
    remembered: dict[str, Dataset]
    is_concerned: Column


class CommittedChangesSink(StoreSink):
    """Publishes each logged change once its transaction commits, regardless of arrival order."""

    def __init__(self, store: Store, manifest: DataFrame) -> None:
        super().__init__(store)
        self._manifest = manifest
        if not store.release:
            store.publish(
                {n: self._blank(_SCHEMAS[n]) for n in (COMMITS, HELD, COMMITTED)}
            )

    def absorb(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        resolution = _buffer_until_commit(
            self.store, checkpoint(get_log_records(batch, self._manifest))
        )
        published = self.store.read(COMMITTED).filter(resolution.is_concerned)
        new_changes = resolution.released.distinct().join(
            published, "record_id", "left_anti"
        )
        outputs = {COMMITTED: self._revised(resolution).append(new_changes)}
        self.store.publish(resolution.remembered | outputs, progress)

    def changes(self) -> DataFrame:
        """Return the published changes."""
        return self.store.read(COMMITTED)

    def _revised(self, resolution: _CommitResolution) -> Dataset:
        """Return the published changes, rewriting folders that contain a revised transaction."""

        def filter_stale_rows(df: DataFrame) -> DataFrame:
            in_range = df.filter(resolution.is_concerned)
            return splittable_join(
                in_range, resolution.revisions, TRANSACTION_KEY, "left_semi"
            )

        unaffected, affected = self.store.dataset(COMMITTED).divided(filter_stale_rows)
        if affected.is_blank:
            return unaffected
        df = splittable_join(
            affected.rows, resolution.revisions, TRANSACTION_KEY, "left"
        )
        return unaffected.append(
            df.withColumn("commit_seq", F.least("commit_seq", "arrived_seq"))
        )


def shipped_logs(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Build a standby's input: the records of regular logs, each with its log's sequence range.

    Every log, even an empty one, also gets a header row with no record. Its ``record_count`` is the
    number of distinct records, which the standby uses to detect when the log is complete.
    """
    logs = chains.regular_logs(manifest).select(*_LOG_COLUMNS)
    counts = records.groupBy("backup_id").agg(
        F.count_distinct("record_id").alias("record_count")
    )
    headers = logs.join(counts, "backup_id", "left").fillna(0, "record_count")
    return union_all([headers, join_records_to_logs(manifest, records)])


def join_records_to_logs(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records of regular logs, each joined to its log's sequence range."""
    return get_backup_records(
        records, chains.regular_logs(manifest).select(*_LOG_COLUMNS)
    )


class StandbySink(StoreSink):
    """Maintains a standby replica of each dataset by applying ``shipped_logs``.

    A replica is seeded from the dataset's oldest full backup. Changes are applied when their
    transaction commits, so recovery is a plain read and more logs can be applied afterwards.

    A log may span batches. Its rows, and those of later logs of the same dataset, are buffered in
    ``waiting`` until it is complete. If a log fills a gap that already caused a later log to be
    rejected, the stream fails, because the rejected log would now be missing from the replica.
    """

    def __init__(self, store: Store, manifest: DataFrame, records: DataFrame) -> None:
        super().__init__(store)
        self._copy = KeyedCopy(store, ["dataset_id", "row_key"], RECORD_ORDER)
        if not store.release:
            full_backups = chains.oldest_per_dataset(
                chains.filter_by_kind(manifest, FULL)
            )
            seed_rows = get_backup_records(records.filter(is_row_write()), full_backups)
            initial_state = {
                COPY: seed_rows.select(*self._copy.key, "payload", OP, *RECORD_ORDER),
                POSITIONS: full_backups.select(
                    "dataset_id",
                    F.col("to_seq").alias("full_seq"),
                    F.col("to_seq").alias("restored_seq"),
                ),
            }
            empty_state = {
                name: self._blank(_SCHEMAS[name])
                for name in (COMMITS, HELD, REFUSED_LOGS)
            }
            store.publish(initial_state | empty_state)

    def absorb(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        if WAITING in self.store.datasets:
            batch = batch.unionByName(self.store.read(WAITING))
        received = checkpoint(self._arrived_logs(batch))
        steps = checkpoint(
            self._assess_logs(received.filter("is_ready").select(*_LOG_COLUMNS))
        )
        applied = applied_steps(steps)
        self._require_order(chains.filter_by_kind(applied, LOG))
        pending_logs = received.filter("NOT is_ready").select("backup_id")
        logs = chains.filter_by_kind(applied, LOG).select("backup_id", "full_seq")
        needs_replay = (F.col(OP) == COMMIT) | (
            is_row_write() & (F.col("seq") > F.col("full_seq"))
        )
        records = get_backup_records(
            batch.filter(F.col(TXN_ID).isNotNull()), logs
        ).filter(needs_replay)
        resolution = _buffer_until_commit(self.store, checkpoint(records))
        outputs = {
            COPY: self._copy.upserted(resolution.released),
            POSITIONS: applied.groupBy("dataset_id", "full_seq").agg(
                F.max("position_after").alias("restored_seq")
            ),
            REFUSED_LOGS: self.store.extended(REFUSED_LOGS, refused_steps(steps)),
            WAITING: splittable_join(batch, pending_logs, ["backup_id"], "left_semi"),
        }
        self.store.publish(resolution.remembered | outputs, progress)

    def recovered(self) -> DataFrame:
        """Return the committed rows of each replica, with its log position ``restored_seq``."""
        hot_keys = HotKeys.measure(self.store.read(COPY), ["dataset_id"])
        df = salted_join(
            self._copy.rows(), self.store.read(POSITIONS), ["dataset_id"], hot=hot_keys
        )
        return df.select("dataset_id", "row_key", "payload", "restored_seq")

    def _arrived_logs(self, batch: DataFrame) -> DataFrame:
        """Return the logs with rows in the batch, flagged ``is_ready`` if they can be evaluated."""
        is_complete = holds(F.count_distinct("record_id") >= F.max("record_count"))
        logs = batch.groupBy(*_LOG_COLUMNS).agg(is_complete.alias("is_whole"))
        logs = splittable_join(logs, self.store.read(POSITIONS), ["dataset_id"], "left")
        is_pending = ~F.col("is_whole") & (F.col("to_seq") > F.col("restored_seq"))
        pending_seq = F.min(F.when(is_pending, F.col("to_seq"))).alias("awaited_seq")
        logs = splittable_join(
            logs, logs.groupBy("dataset_id").agg(pending_seq), ["dataset_id"]
        )
        return logs.withColumn(
            "is_ready", ~holds(F.col("to_seq") >= F.col("awaited_seq"))
        )

    def _require_order(self, applied: DataFrame) -> None:
        gaps = self.store.read(REFUSED_LOGS).filter(F.col("status") == GAP)
        rejected = gaps.groupBy("dataset_id").agg(F.max("to_seq").alias("refused_seq"))
        late_logs = splittable_join(applied, rejected, ["dataset_id"]).filter(
            "to_seq < refused_seq"
        )
        if examples := collect_examples(late_logs.select("backup_id")):
            raise ArrivalOrderError(
                f"log {examples[0][0]} arrived after a later log that needs it"
            )

    def _assess_logs(self, logs: DataFrame) -> DataFrame:
        """Evaluate the log chains, treating each replica as a full backup at its log position."""
        positions = self.store.read(POSITIONS)
        replicas = positions.select("dataset_id", F.col("restored_seq").alias("to_seq"))
        replicas = replicas.withColumns(
            {"kind": F.lit(FULL), "base_id": F.lit(None).cast("long")}
        )
        steps = chains.evaluate_log_chains(
            replicas, logs.withColumn("kind", F.lit(LOG))
        )
        return splittable_join(
            steps, positions.drop("restored_seq"), ["dataset_id"], "left"
        )


class StoredLogsSink(StandbySink):
    """A standby that consumes raw stored records, as complete logs in ascending ``to_seq`` order.

    Empty logs are discovered from the manifest. ``finish`` applies any trailing empty logs.
    """

    def __init__(self, store: Store, manifest: DataFrame, records: DataFrame) -> None:
        super().__init__(store, manifest, records)
        self._manifest = manifest
        self._no_records = records.limit(0)

    def absorb(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        max_seq = (
            join_records_to_logs(self._manifest, batch).agg(F.max("to_seq")).first()[0]
        )
        self._ship(batch, max_seq, progress)

    def finish(self) -> None:
        last_seq = chains.regular_logs(self._manifest).agg(F.max("to_seq")).first()[0]
        if last_seq != self.store.notes.get(_SHIPPED_SEQ):
            self._ship(self._no_records, last_seq, {})

    def _ship(
        self, records: DataFrame, max_seq: int, progress: Mapping[str, Any]
    ) -> None:
        to_seq = F.col("to_seq")
        shipped_seq = F.lit(self.store.notes.get(_SHIPPED_SEQ))
        pending = self._manifest.filter(
            ~holds(to_seq <= shipped_seq) & (to_seq <= max_seq)
        )
        super().absorb(
            checkpoint(shipped_logs(pending, records)),
            {**progress, _SHIPPED_SEQ: max_seq},
        )


def _buffer_until_commit(store: Store, log_records: DataFrame) -> _CommitResolution:
    """Emit the changes whose transaction has committed and buffer the rest.

    ``held`` stores only uncommitted changes. Stored commits are filtered to the batch's range of
    transaction IDs, which lets Parquet skip most older data.
    """
    min_txn_id, max_txn_id = log_records.agg(F.min(TXN_ID), F.max(TXN_ID)).first()
    in_txn_range = F.col(TXN_ID).between(F.lit(min_txn_id), F.lit(max_txn_id))
    batch_commits = log_records.filter(F.col(OP) == COMMIT).select(
        *TRANSACTION_KEY, "seq"
    )
    commits = (
        union_all([store.read(COMMITS).filter(in_txn_range), batch_commits])
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min("commit_seq").alias("known_seq"), F.min("seq").alias("arrived_seq"))
        .withColumn("commit_seq", F.least("known_seq", "arrived_seq"))
    )
    is_committed = F.col("commit_seq").isNotNull()
    new_commits = commits.filter(~holds(F.col("commit_seq") == F.col("known_seq")))
    revisions = new_commits.filter(F.col("known_seq").isNotNull()).select(
        *TRANSACTION_KEY, "arrived_seq"
    )

    buffered = store.read(HELD)
    changes = buffered.union(
        log_records.filter(F.col(OP).isin(*WRITES)).select(*buffered.columns)
    )
    changes = checkpoint(salted_join(changes, commits, TRANSACTION_KEY, "left"))
    updated_state = {
        COMMITS: store.extended(COMMITS, new_commits),
        HELD: store.dataset(HELD).emptied().append(changes.filter(~is_committed)),
    }
    committed_changes = changes.filter(is_committed).select(
        *buffered.columns, "commit_seq"
    )
    return _CommitResolution(committed_changes, revisions, updated_state, in_txn_range)
