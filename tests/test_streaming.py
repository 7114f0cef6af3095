"""Tests for streaming sinks and monthly loads: failures, restarts and out-of-order data."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from erstwhile import Store, TableStore
from erstwhile.errors import ArrivalOrderError, StoreError
from erstwhile.sources.tables import TABLE_SCHEMAS
from erstwhile.streaming import versioning
from erstwhile.streaming.alarms import MassChangeAlarmSink
from erstwhile.streaming.backfill import (
    backfill,
    drain_inbox,
    read_inbox,
    stream_in_place,
    with_source_file,
)
from erstwhile.streaming.log_shipping import (
    CommittedChangesSink,
    StandbySink,
    shipped_logs,
)
from erstwhile.streaming.replica import KeyedCopy, ReplicaSink
from erstwhile.streaming.validation import ValidationSink
from erstwhile.streaming.versioning import VersioningSink, seed_table
from tests.support import bag, day, make_df, item_changes, item_table, parts

CHANGES = [
    (1, "I", 1, 1, "a"),
    (2, "D", 9, 2, None),
    (3, "U", 40, 1, "b"),
    (4, "I", 8, 2, "older than the delete"),
    (5, "U", 40, 1, "c"),
    (6, "X", 70, 1, "unknown op"),
]


def make_fail_once_sink(sink_cls, moment):
    """Return a sink subclass that fails once, ``before`` or ``after`` publishing its second batch."""
    pending_failures = [moment]

    class FailOnceSink(sink_cls):
        def absorb(self, batch, progress):
            failure_point = (
                pending_failures.pop()
                if pending_failures and 1 in progress.values()
                else None
            )
            if failure_point != "before":
                super().absorb(batch, progress)
            if failure_point:
                raise RuntimeError("power cut")

    return FailOnceSink


@pytest.mark.parametrize("moment", ["before", "after"])
def test_versioning_sink_recovers_from_failure(spark, moment):
    path = seed_table(TableStore(spark), item_table(spark)).path
    sink_cls = make_fail_once_sink(VersioningSink, moment)

    def run_backfill():
        changes_df = item_changes(spark, CHANGES)
        return backfill(
            changes_df, lambda: sink_cls(TableStore(spark, path)), 2, "change_seq"
        ).store

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_backfill()
    store = run_backfill()
    assert parts(store.load()) == ([(1, "c", 40)], [(1, "a", 1, 40)])
    rejects_df = store.read("rejects").select("change_seq", "reason")
    assert bag(rejects_df) == bag([(4, "late"), (6, "bad_op")])


@pytest.mark.parametrize("moment", ["before", "after"])
def test_validation_sink_writes_exactly_once_despite_duplicates_and_failure(
    spark, moment
):
    path = Store(spark).path
    sink_cls = make_fail_once_sink(ValidationSink, moment)
    changes_df = item_changes(spark, CHANGES * 3)
    spec = item_table(spark).spec

    def run_backfill():
        sink = backfill(
            changes_df, lambda: sink_cls(Store(spark, path), spec, changes_df.schema), 3
        )
        return sink.store

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_backfill()
    store = run_backfill()
    assert bag(store.read("change_log")) == bag(item_changes(spark, CHANGES[:5]))
    assert bag(store.read("quarantine").select("name", "reason")) == bag(
        [("unknown op", "bad_op")]
    )


def test_seeded_table_rejects_late_and_redelivered_changes(spark):
    initial_table = item_table(spark, [(1, "a", 5)], [(2, "gone", 1, 5)])
    sink = VersioningSink(seed_table(TableStore(spark), initial_table))
    first_batch = [(1, "U", 6, 1, "b"), (2, "U", 6, 1, "c")]
    sink.process_batch(item_changes(spark, first_batch), 0)
    sink.process_batch(item_changes(spark, [first_batch[0], (3, "I", 4, 2, "late")]), 1)
    assert parts(sink.store.load()) == (
        [(1, "c", 6)],
        [(1, "a", 5, 6), (2, "gone", 1, 5)],
    )
    rejects_df = sink.store.read("rejects").select("change_seq", "reason")
    assert bag(rejects_df) == bag([(1, "redelivered"), (3, "late")])


def create_inbox(inbox_dir, *batches):
    """Write one Parquet file per batch, in order, and return the inbox path."""
    for batch_df in batches:
        batch_df.coalesce(1).write.parquet(str(inbox_dir), mode="append")
    return str(inbox_dir)


def test_one_file_per_batch_produces_same_table(spark, tmp_path):
    batches = [
        item_changes(spark, rows) for rows in (CHANGES[:2], CHANGES[1:4], CHANGES[4:])
    ]
    sink = VersioningSink(seed_table(TableStore(spark), item_table(spark)))
    drain_inbox(
        sink, create_inbox(tmp_path, *batches), batches[0].schema, batch_bytes=1
    )
    assert sink.store.notes["last_batch"] == 2
    assert parts(sink.store.load()) == ([(1, "c", 40)], [(1, "a", 1, 40)])


def test_out_of_order_change_fails_stream_or_goes_to_rejects(spark, tmp_path):
    batches = [item_changes(spark, rows) for rows in (CHANGES[2:3], CHANGES[:1])]
    store = seed_table(TableStore(spark), item_table(spark))
    inbox = create_inbox(tmp_path, *batches)
    with pytest.raises(StreamingQueryException, match="change 1 arrived after"):
        drain_inbox(VersioningSink(store), inbox, batches[0].schema, batch_bytes=1)
    drain_inbox(
        VersioningSink(store, reject_disorder=True),
        inbox,
        batches[0].schema,
        batch_bytes=1,
    )
    assert bag(store.read("rejects").select("change_seq", "reason")) == bag(
        [(1, "out_of_order")]
    )


def test_backfill_splits_large_table_into_more_batches(spark, tmp_path):
    source_df = spark.read.parquet(create_inbox(tmp_path, item_changes(spark, CHANGES)))
    file_size = next(tmp_path.glob("*.parquet")).stat().st_size
    path = Store(spark).path

    def create_sink():
        return ReplicaSink(Store(spark, path), item_table(spark))

    sink = backfill(
        source_df, create_sink, 1, "change_seq", batch_bytes=file_size * 2 // 5
    )
    assert sink.store.notes["last_batch"] == 2


@pytest.mark.parametrize("moment", ["before", "after"])
def test_stream_in_place_orders_files_by_range_and_resumes_after_failure(
    spark, tmp_path, moment
):
    batches = [
        item_changes(spark, rows) for rows in (CHANGES[4:], CHANGES[:2], CHANGES[2:4])
    ]
    source_path = create_inbox(tmp_path, *batches)
    sink_cls = make_fail_once_sink(VersioningSink, moment)
    source_df = spark.read.parquet(source_path)
    store_path = seed_table(TableStore(spark), item_table(spark)).path

    def run_stream(num_batches):
        sink = sink_cls(TableStore(spark, store_path))
        source_args = (source_path, source_df.schema, with_source_file(source_df))
        return stream_in_place(sink, *source_args, "change_seq", deliveries=num_batches)

    assert not run_stream(4)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream(3)
    assert (
        run_stream(3)
        and (store := TableStore(spark, store_path)).notes["last_batch"] == 2
    )
    assert parts(store.load()) == ([(1, "c", 40)], [(1, "a", 1, 40)])
    assert bag(store.read("rejects").select("change_seq")) == bag([(4,), (6,)])


def test_compact_bitmap_distinguishes_redelivered_from_out_of_order_after_restart(
    spark, monkeypatch
):
    monkeypatch.setattr(versioning, "_MAX_FOLDERS", 1)
    path = seed_table(TableStore(spark), item_table(spark)).path
    batches = [[seq for seq in range(20_000) if seq != 7_000], [6_999, 7_000, 20_000]]
    for batch_id, batch in enumerate(batches):
        sink = VersioningSink(TableStore(spark, path), reject_disorder=True)
        sink.process_batch(
            item_changes(spark, [(seq, "U", 1, seq % 9, "a") for seq in batch]),
            batch_id,
        )
        assert sink.store.read("seen").count() == (4, 2)[batch_id]
    rejects_df = sink.store.read("rejects").select("change_seq", "reason")
    assert bag(rejects_df) == bag([(6_999, "redelivered"), (7_000, "out_of_order")])


def test_stream_starts_from_existing_stored_table(spark):
    store = TableStore(spark)
    store.save(item_table(spark, [(1, "a", 5)], [(2, "gone", 1, 5)]))
    sink = VersioningSink(seed_table(store, item_table(spark)))
    sink.process_batch(
        item_changes(spark, [(1, "I", 4, 2, "late"), (2, "D", 6, 1, None)]), 0
    )
    assert parts(store.load()) == ([], [(1, "a", 5, 6), (2, "gone", 1, 5)])


def test_stream_fails_to_start_when_store_checkpoint_is_missing(spark, tmp_path):
    changes_df = item_changes(spark, CHANGES)
    sink = ReplicaSink(Store(spark), item_table(spark))
    sink.process_batch(changes_df, 0)
    with pytest.raises(StoreError):
        sink.start(read_inbox(spark, str(tmp_path), changes_df.schema))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    sink = ReplicaSink(Store(spark), item_table(spark))
    inbox = str(tmp_path)
    query = sink.start(
        read_inbox(spark, inbox, item_changes(spark, []).schema), "100 milliseconds"
    )
    try:
        for change in (CHANGES[0], CHANGES[2]):
            item_changes(spark, [change]).write.parquet(inbox, mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert bag(sink.copy.rows().select("id", "name")) == bag([(1, "b")])


def test_replica_compaction_preserves_tombstones(spark):
    store = Store(spark)
    store.publish({"copy": item_changes(spark, CHANGES[:1])})
    replica = KeyedCopy(store, ["id"], ["changed_at", "change_seq"], max_folders=2)
    for change in CHANGES[1:5]:
        store.publish({"copy": replica.upserted(item_changes(spark, [change]))})
        assert len(store.dataset("copy").folders) <= 2
    assert bag(replica.rows().select("id", "name")) == bag([(1, "c")])


def test_monthly_loads_are_resumable_and_idempotent(spark):
    changes_df = item_changes(spark, [CHANGES[0], CHANGES[2]])
    store = seed_table(TableStore(spark), item_table(spark))
    january, month_df = next(iter(versioning.pending_months(changes_df, store).items()))
    versioning.load_month(store, january, month_df)

    resumed_store = TableStore(spark, store.path)
    versioning.load_month(resumed_store, january, month_df)
    assert resumed_store.release == store.release
    [(month, month_df)] = versioning.pending_months(changes_df, resumed_store).items()
    versioning.load_month(resumed_store, month, month_df)
    assert parts(resumed_store.load()) == ([(1, "b", 40)], [(1, "a", 1, 40)])
    assert bag(versioning.finished_loads(resumed_store)) == bag(
        [(date(2020, 1, 1), 1, 0, 0, 1, 0), (date(2020, 2, 1), 1, 0, 0, 1, 1)]
    )


def test_alarm_counts_distinct_keys_across_batches(spark):
    sink = MassChangeAlarmSink(Store(spark), ["id"], min_keys=3)
    first_batch = [(1, "U", 1, 1, "a"), (2, "U", 1, 1, "b"), (3, "D", 1, 2, None)]
    batches = [
        first_batch,
        [(4, "U", 99, 1, "much later")],
        [*first_batch, (5, "I", 1, 3, "late")],
    ]
    for batch_id, batch in enumerate(batches):
        assert sink.store.read("alarms").isEmpty()
        sink.process_batch(sink.transform(item_changes(spark, batch)), batch_id)
    assert bag(sink.store.read("alarms")) == bag([(day(1), 3, 4, 1, day(1))])


def manifest(spark, *backups):
    rows = [
        (backup_id, 1, kind, False, from_seq, to_seq, None, day(1))
        for backup_id, kind, from_seq, to_seq in backups
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["backup_sets"])


def records(spark, *entries):
    rows = [
        (seq, backup_id, backup_id, seq, day(1), txn, op, key, None)
        for backup_id, seq, txn, op, key in entries
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["backup_rows"])


def test_changes_are_buffered_until_commit_and_published_once(spark):
    sink = CommittedChangesSink(Store(spark), manifest(spark, (1, "log", 0, 99)))
    early_insert = (1, 1, 7, "I", "a")
    uncommitted_insert = (1, 2, 8, "I", "never committed")
    sink.process_batch(records(spark, early_insert, uncommitted_insert), 0)
    assert sink.changes().isEmpty()
    sink.process_batch(records(spark, early_insert, (1, 9, 7, "C", None)), 1)
    assert bag(sink.changes().select("row_key", "commit_seq")) == bag([("a", 9)])
    sink.process_batch(
        records(spark, early_insert, (1, 3, 7, "D", "b"), (1, 5, 7, "C", None)), 2
    )
    assert bag(sink.changes().select("row_key", "commit_seq")) == bag(
        [("a", 5), ("b", 5)]
    )
    assert bag(Store(spark, sink.store.path).read("committed")) == bag(sink.changes())
    assert bag(sink.store.read("held").select("row_key")) == bag([("never committed",)])


def test_standby_accepts_empty_logs_and_records_rejected_logs(spark):
    logs = [(2, "log", 0, 5), (3, "log", 5, 20), (4, "log", 20, 30), (5, "log", 30, 40)]
    manifest_df = manifest(spark, (1, "full", 10, 10), *logs, (6, "log", 45, 50))
    records_df = records(
        spark, (1, 10, None, "I", "a"), (3, 15, 7, "I", "b"), (5, 35, 7, "C", None)
    )
    sink = StandbySink(Store(spark), manifest_df, records_df)
    shipped_df = shipped_logs(manifest_df, records_df)
    sink.process_batch(shipped_df.filter("to_seq <= 30"), 0)
    assert bag(sink.recovered()) == bag([(1, "a", None, 30)])
    sink.process_batch(shipped_df.filter("to_seq > 30"), 1)
    assert bag(sink.recovered()) == bag([(1, "a", None, 40), (1, "b", None, 40)])
    rejected_logs_df = sink.store.read("refused_logs").select("backup_id", "status")
    assert bag(rejected_logs_df) == bag([(2, "stale"), (6, "gap")])


@pytest.fixture
def standby(spark):
    manifest_df = manifest(
        spark, (1, "full", 10, 10), (2, "log", 10, 20), (3, "log", 20, 30)
    )
    entries = [(2, 11, 7, "I", "a"), (2, 12, 7, "I", "b"), (3, 21, 7, "C", None)]
    records_df = records(spark, *entries, entries[0])
    return StandbySink(Store(spark), manifest_df, records_df), shipped_logs(
        manifest_df, records_df
    )


def test_standby_buffers_partial_log_until_complete(standby):
    sink, shipped_df = standby
    sink.process_batch(shipped_df.filter("seq IS DISTINCT FROM 12"), 0)
    assert sink.recovered().isEmpty()
    sink.process_batch(shipped_df.filter("seq = 12"), 1)
    assert bag(sink.recovered()) == bag([(1, "a", None, 30), (1, "b", None, 30)])
    assert (
        sink.store.read("waiting").isEmpty()
        and sink.store.read("refused_logs").isEmpty()
    )


def test_standby_raises_on_out_of_order_log(standby):
    sink, shipped_df = standby
    sink.process_batch(shipped_df.filter("backup_id = 3"), 0)
    with pytest.raises(ArrivalOrderError):
        sink.process_batch(shipped_df.filter("backup_id = 2"), 1)
