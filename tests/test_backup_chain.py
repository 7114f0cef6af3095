"""Tests for backing up a single table and restoring it from the exported files."""

from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from erstwhile.backups.exports import BackupChain
from erstwhile.backups.fingerprints import fingerprint, restore_errors
from erstwhile.backups.schedules import ScheduledBackup, run_schedule
from erstwhile.errors import BackupError
from erstwhile.operators.diffs import apply_diff, diff_states
from erstwhile.operators.feed import build_received_snapshots
from erstwhile.plans.validation import refused_steps, validate_plans
from erstwhile.sources.tables import TABLE_SCHEMAS
from erstwhile.sources.workspace import materialize
from tests.support import ITEM_SCHEMA, bag, day, executed_plan, make_df, item_changes

INITIAL_ROWS = [(1, "a"), (2, "b"), (3, None)]
CHANGES = [
    (1, "I", 1, 4, "d"),
    (2, "U", 2, 1, "A\n"),
    (3, "D", 3, 2, None),
    (4, "U", 5, 3, ""),
    (5, "I", 6, 2, "back"),
    (6, "D", 7, 4, None),
]
SCHEDULE = [
    ScheduledBackup("full", "full", day(1)),
    ScheduledBackup("log1", "log", day(1)),
    ScheduledBackup("full_copy", "full", day(2), copy_only=True),
    ScheduledBackup("log_copy", "log", day(3), copy_only=True),
    ScheduledBackup("log2", "log", day(4)),
    ScheduledBackup("diff", "diff", day(4)),
    ScheduledBackup("full2", "full", day(6)),
    ScheduledBackup("log3", "log", day(9)),
]
INTERMEDIATE_ROWS = [(1, "A\n"), (3, None), (4, "d")]
FINAL_ROWS = [(1, "A\n"), (2, "back"), (3, "")]


def create_backup_chain(spark, path, schedule):
    changes = item_changes(spark, CHANGES + CHANGES[:2])
    snapshots = build_received_snapshots(
        make_df(spark, INITIAL_ROWS, ITEM_SCHEMA),
        changes,
        ["id"],
        [s.at for s in schedule],
    )
    run_schedule(BackupChain(spark, str(path), ["id"]), schedule, snapshots, changes)
    return BackupChain(spark, str(path), ["id"])


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    return create_backup_chain(spark, tmp_path_factory.mktemp("chain"), SCHEDULE)


@pytest.mark.parametrize(
    "steps, refused, rows",
    [
        ("full", [], INITIAL_ROWS),
        ("full log3", [("log3", "gap")], INITIAL_ROWS),
        ("full log3 log1 log2 log3", [("log3", "gap")], FINAL_ROWS),
        ("full diff", [], INTERMEDIATE_ROWS),
        (
            "full diff log1 log2 log3",
            [("log1", "stale"), ("log2", "stale")],
            FINAL_ROWS,
        ),
        ("full_copy log2 log3", [], FINAL_ROWS),
        ("full log1 log_copy log2", [], INTERMEDIATE_ROWS),
        ("full2 log3", [], FINAL_ROWS),
        (
            "log1 full2 diff log3",
            [("log1", "wrong_base"), ("diff", "wrong_base")],
            FINAL_ROWS,
        ),
        ("full lost diff", [("lost", "missing")], INTERMEDIATE_ROWS),
    ],
)
def test_restore(chain, steps, refused, rows):
    plan = chain.plan(steps.split())
    assert plan.refused == refused
    assert bag(chain.restore(plan.applied)) == bag(rows)


def test_copy_only_exports_do_not_advance_chain(chain):
    manifest = {row.name: row for row in chain.manifest().collect()}
    assert manifest["diff"].base_id == manifest["full"].backup_id
    assert (
        manifest["log2"].from_seq
        == manifest["log_copy"].from_seq
        == manifest["log1"].to_seq
    )
    row_counts = {
        name: row.row_count for name, row in manifest.items() if row.kind == "log"
    }
    assert row_counts == {"log1": 0, "log_copy": 2, "log2": 3, "log3": 3}
    assert manifest["log3"].taken_at == day(9)


def test_chain_and_restore_must_start_with_full_backup(spark, chain):
    with pytest.raises(BackupError):
        BackupChain(spark, None, ["id"]).take_diff(
            "diff", make_df(spark, INITIAL_ROWS, ITEM_SCHEMA), day(1)
        )
    with pytest.raises(BackupError):
        chain.restore(chain.plan(["log1"]).applied)


def test_rerun_keeps_completed_exports_and_omits_failed_ones(spark, tmp_path):
    interrupted_chain = create_backup_chain(spark, tmp_path, SCHEDULE[:2])
    failing_df = make_df(spark, INITIAL_ROWS, ITEM_SCHEMA).filter(
        F.raise_error("disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        interrupted_chain.take_full("full_copy", failing_df, day(2))
    assert list(BackupChain(spark, str(tmp_path), ["id"]).exports) == ["full", "log1"]
    resumed_chain = create_backup_chain(spark, tmp_path, SCHEDULE[:3])
    assert (
        resumed_chain.exports["full"] == interrupted_chain.exports["full"]
        and len(resumed_chain.exports) == 3
    )


def test_log_replay_does_not_overwrite_newer_change_in_full_backup(spark):
    changes = item_changes(spark, [(9, "D", 1, 1, None), (8, "U", 3, 1, "overtaken")])
    chain = BackupChain(spark, None, ["id"], verify=True)
    chain.take_full("full", make_df(spark, INITIAL_ROWS[1:], ITEM_SCHEMA), day(2))
    assert chain.take_log("log", changes, day(4)).row_count == 1
    assert bag(chain.restore(chain.plan(["full", "log"]).applied)) == bag(
        INITIAL_ROWS[1:]
    )


def test_log_backup_scans_earlier_ranges_only_for_out_of_order_changes(
    spark, monkeypatch
):
    feed = [
        (9, "D", 1, 1, None),
        (10, "U", 3, 2, "c"),
        (11, "U", 5, 2, "d"),
        (8, "U", 7, 1, "old"),
    ]
    changes = materialize(item_changes(spark, feed))
    chain = BackupChain(spark, None, ["id"])
    chain.take_full("full", make_df(spark, INITIAL_ROWS[1:], ITEM_SCHEMA), day(2))
    chain.take_log("log1", changes, day(4))

    query_plans, original_export = [], chain._export

    def spy_on_export(name, kind, df, *args, **kwargs):
        query_plans.append(executed_plan(df))
        return original_export(name, kind, df, *args, **kwargs)

    monkeypatch.setattr(chain, "_export", spy_on_export)
    chain.take_log("log2", changes, day(6))
    (scan,) = [line for line in query_plans[0].splitlines() if "FileScan" in line]
    assert "GreaterThanOrEqual(received_at" in scan and "LessThan(received_at" in scan
    chain.take_log("log3", changes, day(8))
    assert bag(chain.restore(chain.plan(list(chain.exports)).applied)) == bag(
        [(2, "d"), (3, None)]
    )


def test_chain_plan_validation_matches_backup_store_validation(spark, chain):
    plans = list(permutations(chain.exports, 3))
    backup_ids = [[chain.exports[name].backup_id for name in plan] for plan in plans]
    steps = [
        (n, *step, False)
        for n, plan in enumerate(backup_ids)
        for step in enumerate(plan)
    ]
    manifest = chain.manifest().withColumn("dataset_id", F.lit(1))
    validation_results = validate_plans(
        make_df(spark, steps, TABLE_SCHEMAS["restore_steps"]), manifest
    )
    rejections = [
        (n, reason)
        for n, plan in enumerate(plans)
        for _, reason in chain.plan(plan).refused
    ]
    assert bag(refused_steps(validation_results).select("plan_id", "status")) == bag(
        rejections
    )


def test_detects_corrupt_export(spark, tmp_path):
    chain = create_backup_chain(spark, tmp_path, SCHEDULE[:1])
    assert chain.errors("full").isEmpty()
    extra_row_df = make_df(spark, [(9, "made up to damage the export")], ITEM_SCHEMA)
    extra_row_df.write.parquet(
        str(Path(tmp_path, chain.exports["full"].folder)), mode="append"
    )
    assert bag(chain.errors("full")) == bag([("row_count", 1), ("checksum", 1)])


def test_restore_validation_reports_only_errors(spark):
    expected = fingerprint(make_df(spark, INITIAL_ROWS, ITEM_SCHEMA))
    assert restore_errors(
        make_df(spark, INITIAL_ROWS[::-1], ITEM_SCHEMA), ["id"], expected
    ).isEmpty()
    errors = restore_errors(
        make_df(spark, [(1, "a"), (1, "b"), (None, "c")], ITEM_SCHEMA), ["id"], expected
    )
    assert bag(errors) == bag([("repeated_key", 1), ("null_key", 1), ("checksum", 1)])


def test_diff_handles_table_with_only_key_columns(spark):
    old, new = spark.range(0, 3), spark.range(1, 4)
    diff = diff_states(old, new, ["id"])
    assert bag(diff) == bag([(0, "D"), (3, "I")])
    assert bag(apply_diff(old, diff, ["id"])) == bag(new)


def test_diff_compares_maps_by_content(spark):
    old = spark.sql("VALUES (1, map('a', 1, 'b', 2)), (2, map('a', 1)) AS t (id, tags)")
    new = spark.sql("VALUES (1, map('b', 2, 'a', 1)), (2, map('a', 2)) AS t (id, tags)")
    assert bag(diff_states(old, new, ["id"]).select("id", "op")) == bag([(2, "U")])
