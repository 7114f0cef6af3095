"""Tests for online backups with in-flight transactions and for standby restores."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from erstwhile import TableStore
from erstwhile.backups.open_copies import StandbyRestore, TransactionLogBackupChain
from erstwhile.backups.transactions import get_committed_state, transaction_log
from erstwhile.errors import BackupError
from erstwhile.jobs.backups.tables import recover_to_time
from erstwhile.operators.evolution import alter_column, drop_column
from tests.support import bag, day, item_changes, item_table, parts

CURRENT = [(1, "b", 3), (2, None, 1)]

# txn_id is change_seq div 10. Transaction 1 runs from day 4 to day 13, and 2 updates one of its
# keys later but commits first. 3 and 4 insert and delete a key before the second full backup, and
# 6 commits after the last log backup.
CHANGE_FEED = [
    (10, "U", 4, 1, "slow"),
    (20, "U", 5, 1, "fast"),
    (30, "I", 6.5, 5, "brief"),
    (40, "D", 7, 5, None),
    (50, "U", 9, 1, "later"),
    (11, "D", 13, 2, None),
    (60, "I", 7.5, 6, "lost"),
    (61, "I", 20, 7, "lost"),
]
EXPECTED_RECOVERED_ROWS = (
    [(1, "later", 9)],
    [
        (1, "b", 3, 4),
        (1, "slow", 4, 5),
        (1, "fast", 5, 9),
        (2, None, 1, 13),
        (5, "brief", 6.5, 7),
    ],
)


def build_transaction_log(spark, table, feed):
    changes = item_changes(spark, feed).withColumn(
        "txn_id", F.expr("change_seq div 10")
    )
    return transaction_log(table, changes)


@pytest.fixture(scope="module")
def logs(spark):
    """Build a chain of one full backup and two log backups.

    Transaction 1 spans both logs, 2 updates one of its keys later but commits first, and 3 commits
    after the last log backup.
    """
    table = item_table(spark, CURRENT)
    feed = [(10, "U", 4, 1, "c"), (20, "U", 5, 1, "d"), (11, "D", 7, 2, None)]
    feed += [(30, "U", 8, 1, "lost"), (40, "U", 8.5, 1, "e"), (31, "I", 12, 4, "lost")]
    records = build_transaction_log(
        spark, table, [*feed, (50, "U", 3, 1, "already known")]
    )
    chain = TransactionLogBackupChain(spark, None)
    chain.take_full("full", table, day(3))
    for name, end in (("log1", 6), ("log2", 9)):
        chain.take_log(name, records, day(end))
    return chain


@pytest.mark.parametrize("sittings", [[["log1", "log2"]], [["log1"], ["log2"]]])
def test_restore_result_is_independent_of_log_batching(spark, logs, sittings):
    path = TableStore(spark).path
    StandbyRestore(TableStore(spark, path), logs).restore("full")
    for names in sittings:
        StandbyRestore(TableStore(spark, path), logs).apply(names)
    standby = StandbyRestore(TableStore(spark, path), logs)
    history = [(1, "b", 3, 4), (1, "c", 4, 5), (1, "d", 5, 8.5), (2, None, 1, 7)]
    assert parts(standby.recover()) == ([(1, "e", 8.5)], history)
    assert bag(standby.store.read("rolled_back")) == bag([(3, None, 1)])
    assert standby.store.read("errors").isEmpty()


def test_standby_rejects_gaps_stale_logs_and_logs_after_recovery(spark, logs):
    standby = StandbyRestore(TableStore(spark), logs)
    standby.restore("full")
    for names, reason in (
        (["log2"], "gap"),
        (["log1", "log1"], "stale"),
        (["lost"], "missing"),
    ):
        with pytest.raises(BackupError, match=reason):
            standby.apply(names)
    assert parts(standby.recover()) == (CURRENT, [])
    with pytest.raises(BackupError, match="closed"):
        standby.apply(["log1"])


@pytest.fixture(scope="module")
def online(spark):
    table = item_table(spark, CURRENT)
    chain = TransactionLogBackupChain(spark, None)
    records = build_transaction_log(spark, table, CHANGE_FEED)
    chain.take_full("full1", table, day(3))
    chain.take_log("log1", records, day(6))
    chain.take_full(
        "full2", get_committed_state(table, records, day(8)), day(8), records=records
    )
    chain.take_diff(
        "diff", get_committed_state(table, records, day(10)), day(10), records
    )
    chain.take_log("copy", records, day(11), copy_only=True)
    chain.take_log("log2", records, day(14))
    return TransactionLogBackupChain(spark, chain.path)


def test_all_restore_sequences_recover_the_same_table(spark, online):
    def restore_in_batches(batches):
        path = TableStore(spark).path
        for names in batches.split(","):
            StandbyRestore(TableStore(spark, path), online).apply(names.split())
        standby = StandbyRestore(TableStore(spark, path), online)
        return parts(standby.recover()), *(
            bag(standby.store.read(n)) for n in ("rolled_back", "errors")
        )

    sequences = [
        "full1 log1 log2",
        "full2, log2",
        "full2, diff, log2",
        "full2 diff copy log2",
    ]
    with ThreadPoolExecutor() as pool:
        assert (
            list(pool.map(restore_in_batches, sequences))
            == [(EXPECTED_RECOVERED_ROWS, bag([(6, None, 1)]), bag([]))] * 4
        )


def test_online_full_backup_contains_committed_rows_and_pending_changes(spark, online):
    committed = ([(1, "fast", 5), (2, None, 1)], [(1, "b", 3, 5), (5, "brief", 6.5, 7)])
    standby = StandbyRestore(TableStore(spark), online)
    standby.restore("full2")
    assert parts(online.restore_full("full2")) == parts(standby.recover()) == committed
    pending = online.read("full2", "pending").select("change_seq", "is_committed")
    assert bag(pending) == bag([(10, False), (20, True), (60, False)])
    assert online.exports["diff"].row_count == 3 and online.errors("diff").isEmpty()


@pytest.mark.parametrize(
    "steps, reason",
    [
        ("full1 diff", "wrong_base"),
        ("full2 log2 diff", "wrong_base"),
        ("full2 log1", "stale"),
    ],
)
def test_invalid_restore_sequence_publishes_nothing(spark, online, steps, reason):
    standby = StandbyRestore(TableStore(spark), online)
    with pytest.raises(BackupError, match=reason):
        standby.restore(*steps.split())
    assert standby.store.release == 0


@pytest.mark.parametrize(
    "at, avoid, way",
    [
        (5, "", "full1 log1"),
        (7, "", "full1 log1 copy"),
        (8, "", "full2"),
        (10.5, "", "full2 diff copy"),
        (14, "", "full2 diff log2"),
        (14, "diff", "full2 log2"),
        (14, "full2", "full1 log1 log2"),
        (11, "log2 diff", "full2 copy"),
    ],
)
def test_restore_plan_uses_latest_base_and_skips_excluded_backups(
    online, at, avoid, way
):
    assert online.way_to(day(at), avoid.split()) == way.split()


@pytest.mark.parametrize("at, avoid", [(2, ""), (15, ""), (7, "log1"), (12, "log2")])
def test_restore_plan_rejects_unreachable_target_time(online, at, avoid):
    with pytest.raises(BackupError, match="no backups lead"):
        online.way_to(day(at), avoid.split())


def test_standby_stopped_mid_log_is_readable_and_resumable(spark, online):
    table = item_table(spark, CURRENT)
    path = TableStore(spark).path
    records = build_transaction_log(spark, table, CHANGE_FEED)
    for names, stop_day in (
        ("full1 log1 log2", 5),
        ("log1 log2", 7),
        ("log2", 13),
        ("copy", 13),
    ):
        standby = StandbyRestore(TableStore(spark, path), online)
        standby.apply(names.split(), day(stop_day))
        assert parts(standby.committed()) == parts(
            get_committed_state(table, records, day(stop_day))
        )
    with pytest.raises(BackupError, match="past it"):
        standby.apply(["log2"], day(12))
    standby.apply(["log2"])
    assert (
        parts(standby.committed())
        == parts(standby.recover())
        == parts(standby.committed())
        == EXPECTED_RECOVERED_ROWS
    )


@pytest.mark.parametrize("snapshot", ["full1", "full2", "diff"])
def test_committed_state_can_be_rebuilt_from_any_snapshot(spark, online, snapshot):
    records = build_transaction_log(spark, item_table(spark, CURRENT), CHANGE_FEED)
    assert (
        parts(online.state_after(online.exports[snapshot], records, day(14)))
        == EXPECTED_RECOVERED_ROWS
    )


def test_rejects_snapshot_past_stop_time_or_after_partial_log_replay(spark, online):
    standby = StandbyRestore(TableStore(spark), online)
    with pytest.raises(BackupError, match="past it"):
        standby.restore("full2", "diff", "log2", stop_at=day(9))
    standby.restore("full2", "log2", stop_at=day(9))
    with pytest.raises(BackupError, match="wrong_base"):
        standby.apply(["diff"])


def test_transaction_committed_at_stop_time_is_rolled_back(spark, online):
    path = TableStore(spark).path
    long_txn = online.commits().filter("txn_id = 1").first()
    assert long_txn == (1, day(13), 2)
    recover_to_time(spark, online.path, path, long_txn.committed_at, avoid="diff")
    store = TableStore(spark, path)
    history = [(1, "b", 3, 5), (1, "fast", 5, 9), (5, "brief", 6.5, 7)]
    assert parts(store.load()) == ([(1, "later", 9), (2, None, 1)], history)
    assert bag(store.read("rolled_back")) == bag([(1, None, 1), (6, None, 1)])
    assert store.notes["steps"] == ["full2", "log2"]


def test_full_backup_without_log_records_requires_no_in_flight_transactions(spark):
    def backup_and_restore(feed):
        table = item_table(spark, CURRENT)
        chain = TransactionLogBackupChain(spark, None)
        records = build_transaction_log(spark, table, feed)
        standby = StandbyRestore(TableStore(spark), chain)
        chain.take_full("full1", table, day(3))
        chain.take_full(
            "full2", item_table(spark, CURRENT, [(5, "brief", 6.5, 7)]), day(8)
        )
        chain.take_log("log", records, day(14))
        standby.restore("full2", "log")
        return parts(standby.store.load())

    assert backup_and_restore(CHANGE_FEED[2:4]) == (CURRENT, [(5, "brief", 6.5, 7)])
    with pytest.raises(BackupError, match="do not hold all of transaction"):
        backup_and_restore([*CHANGE_FEED[2:4], CHANGE_FEED[0], CHANGE_FEED[5]])


def test_log_chain_continues_across_column_type_change_and_drop(spark):
    table = item_table(spark, CURRENT)
    chain = TransactionLogBackupChain(spark, None)
    records = build_transaction_log(spark, table, CHANGE_FEED)
    standby = StandbyRestore(TableStore(spark), chain)
    chain.take_full("full", table, day(3))
    chain.take_log("log1", records, day(6))
    binary_records = records.withColumn("name", F.col("name").cast("binary"))
    chain.take_log(
        "log2", binary_records, day(8), table=alter_column(table, "name", "binary")
    )
    chain.take_log(
        "log3", records.drop("name"), day(14), table=drop_column(table, "name")
    )

    standby.restore("full", "log1", "log2")
    assert parts(standby.store.load()) == (
        [(1, b"b", 3), (2, None, 1)],
        [(5, b"brief", 6.5, 7)],
    )
    standby.apply(["log3"])
    history = [
        (key, day(start), day(end)) for key, _, start, end in EXPECTED_RECOVERED_ROWS[1]
    ]
    assert bag(standby.recover().history) == bag(history)
