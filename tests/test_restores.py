"""Tests for backup store recovery, using a chain small enough to verify by hand."""

import random

import pytest

from erstwhile.backups import restores
from erstwhile.plans import chains
from erstwhile.plans.validation import applied_steps
from erstwhile.sources.tables import TABLE_SCHEMAS
from tests.support import bag, day, executed_plan, make_df

# Dataset 1 has a complete chain, 2 is missing a log backup, and 3 is missing its full backup.
BACKUPS = [
    (1, 1, "full", False, 10, 10, None, day(1)),
    (2, 1, "log", False, 5, 20, None, day(2)),
    (3, 1, "log", False, 20, 30, None, day(3)),
    (4, 2, "full", False, 10, 10, None, day(1)),
    (5, 2, "log", False, 15, 20, None, day(2)),
    (6, 3, "diff", False, 1, 20, 99, day(2)),
]
# Fields: backup, seq, transaction, op, key, payload. Transaction 2 spans both logs, 3 rolls back,
# and 4 stays open; transaction 1 is already included in the full backup.
LOG_RECORDS = [
    (1, 10, None, "I", "a", "full"),
    (1, 10, None, "I", "b", "full"),
    (2, 8, 1, "I", "gone", "before the full"),
    (2, 9, 1, "C", None, None),
    (2, 11, 2, "U", "a", "committed"),
    (2, 12, 3, "D", "b", None),
    (3, 21, 3, "R", None, None),
    (3, 22, 2, "C", None, None),
    (3, 23, 4, "I", "c", "open"),
    (4, 10, None, "I", "x", "full"),
    (5, 16, 5, "D", "x", None),
    (5, 17, 5, "C", None, None),
]


@pytest.fixture
def backup_store(spark):
    records = [
        (n, r[0], r[0], r[1], day(r[1] / 10), *r[2:]) for n, r in enumerate(LOG_RECORDS)
    ]
    manifest = make_df(spark, BACKUPS, TABLE_SCHEMAS["backup_sets"])
    return manifest, make_df(spark, records, TABLE_SCHEMAS["backup_rows"])


def test_recovery_keeps_committed_changes_and_reports_broken_chains(backup_store):
    df, report = restores.recover_latest(*backup_store)
    assert bag(df) == bag(
        [(1, "a", "committed", 30), (1, "b", "full", 30), (2, "x", "full", 10)]
    )
    assert bag(report) == bag(
        [
            (1, 30, day(3), None, None),
            (2, 10, day(1), "gap", 15),
            (3, None, None, "no_full", None),
        ]
    )


def test_replay_without_recovery_marks_uncommitted_changes_as_pending(backup_store):
    df = restores.replay_without_recovery(*backup_store).rows.filter("dataset_id = 1")
    pending = dict(df.select("row_key", "is_pending").collect())
    assert pending == {"a": False, "b": False, "c": True}


def test_point_in_time_recovery_excludes_writes_committed_after_target(backup_store):
    df = restores.recover_to_point_in_time(*backup_store, day(2))
    expected = [(1, "a", "full", True), (1, "b", "full", True), (2, "x", "full", False)]
    assert bag(df) == bag(expected)


def test_diff_backup_with_missing_base_is_reported(backup_store):
    df, report = restores.restore_diff_backups(*backup_store)
    assert df.isEmpty() and bag(report.select("backup_id")) == bag([(6,)])


def test_restore_plan_rejects_steps_after_recovery(spark, backup_store):
    steps = [(7, 1, 1, False), (7, 2, 3, True), (7, 3, 2, True), (7, 4, 3, False)]
    plans = make_df(spark, steps, TABLE_SCHEMAS["restore_steps"])
    df, rejected_steps = restores.run_restore_plans(plans, *backup_store)
    assert bag(df) == bag([(7, "a", "full"), (7, "b", "full")])
    assert bag(rejected_steps) == bag([(7, 2, 3, "gap"), (7, 4, 3, "closed")])


def test_recovery_scans_records_twice_excluding_sampling(spark, backup_store, tmp_path):
    manifest, records = backup_store
    records.write.parquet(str(tmp_path / "records"))
    df, _ = restores.recover_latest(
        manifest, spark.read.parquet(str(tmp_path / "records"))
    )
    assert executed_plan(df).count("/records]") == 2


def validate_long_backup_chains(session, bridged):
    """Return step statuses and applied steps for chains with overlapping, nested or missing logs."""
    rng, rows = random.Random(3), []
    for dataset in range(5):
        rows += [(dataset, "full", 20, 20, None)] if dataset else []
        rows += [(dataset, "diff", 20, 45, len(rows) - 1)] if dataset == 2 else []
        for end in range(10, 900, 10):
            span = rng.choice([10, 10, 15, 40] + [200] * bridged)
            if dataset < 3 or not 400 <= end < 460:
                rows.append((dataset, "log", end - span, end, None))
    rows = [(n, row[0], row[1], False, *row[2:], day(1)) for n, row in enumerate(rows)]
    manifest = make_df(session, rows, TABLE_SCHEMAS["backup_sets"])
    steps = chains.evaluate_log_chains(
        chains.latest_bases(manifest), chains.regular_logs(manifest)
    )
    return bag(steps.select("backup_id", "status", "position_after")), bag(
        applied_steps(steps)
    )


@pytest.mark.parametrize("bridged", [False, True])
def test_sliced_chain_validation_matches_unsliced(
    spark, strained_spark, monkeypatch, bridged
):
    if not bridged:
        monkeypatch.delattr("erstwhile.operators.slicing.Slices.waves")
    statuses, applied = validate_long_backup_chains(strained_spark, bridged)
    assert (statuses, applied) == validate_long_backup_chains(spark, bridged)
    assert {status for _, status, _ in statuses} == {"ok", "gap", "stale", "wrong_base"}
