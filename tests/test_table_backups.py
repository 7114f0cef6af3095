"""Tests for backing up a versioned table as one unit, including across schema changes."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erstwhile import Retention, TableSpec, TableStore
from erstwhile.backups.tables import TableBackupChain
from erstwhile.cli import main
from erstwhile.operators import evolution, reads, writes
from erstwhile.operators.maintenance import purge_history
from erstwhile.operators.versioning import (
    add_period,
    disable_versioning,
    enable_versioning,
)
from tests.support import bag, day, make_df, corrupt_data_files, item_table, parts

CURRENT = [(1, "b", 3), (2, None, 1)]
HISTORY = [(1, "a", 1, 3), (3, "twice", 1, 2), (3, "twice", 1, 2)]


@pytest.fixture(scope="module")
def states(spark):
    initial = item_table(spark, CURRENT, HISTORY, hidden=True)
    updated = writes.update_where(initial, {"name": "c"}, F.col("id") == 1, day(4))
    purged = purge_history(
        disable_versioning(writes.delete_all(updated, day(6))), F.col("id") == 3
    )
    return [initial, updated, purged.with_spec(retention=Retention(1, "YEAR"))]


@pytest.fixture(scope="module")
def backups(spark, states):
    chain = TableBackupChain(spark, None)
    chain.take_full("full", states[0], day(3))
    chain.take_diff("diff", states[1], day(5))
    chain.take_full("copy", states[1], day(5), copy_only=True)
    chain.take_log("log1", states[2], day(7))
    chain.take_log("log2", states[0], day(8))
    return TableBackupChain(spark, chain.path)


@pytest.mark.parametrize(
    "steps, state",
    [
        ("full", 0),
        ("full diff", 1),
        ("full log1", 2),
        ("full diff log1", 2),
        ("copy log1 log2", 0),
    ],
)
def test_restore_preserves_versions_and_table_spec(backups, states, steps, state):
    applied = backups.plan(steps.split()).applied
    restored = backups.restore(applied)
    assert parts(restored) == parts(states[state])
    assert (restored.spec, restored.versioned) == (
        states[state].spec,
        states[state].versioned,
    )
    assert bag(reads.as_of(restored, day(3))) == bag(reads.as_of(states[state], day(3)))
    assert bag(backups.restore_errors(restored, applied)) == bag(
        [("overlap", 1)] * (state < 2)
    )


def test_diff_backup_stores_only_changes_and_restore_mismatch_is_detected(
    backups, states
):
    assert backups.exports["diff"].row_count == 3
    purged_years = [
        backups.exports[name].notes["thinned_years"] for name in ("diff", "log1")
    ]
    assert purged_years == [[], [2020]]
    errors_df = backups.restore_errors(states[2], backups.plan(["full"]).applied)
    assert bag(errors_df) == bag([("row_count", 1), ("checksum", 1)])


def test_log_backup_of_stored_table_skips_unchanged_history_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    chain = TableBackupChain(spark, None)
    history = [(1, "a", 1, 3), (3, "gone", 1, 400), (4, "kept", 1, 401)]
    chain.take_full("full", store.save(item_table(spark, CURRENT, history)), day(402))
    corrupt_data_files(next(tmp_path.glob("history/*/end_partition=2020-01-01")))
    table = store.save(writes.delete_where(store.load(), F.col("id") == 2, day(403)))
    chain.take_diff("diff", table, day(404))
    unchanged, recent = table.history_data.divided(lambda df: df, earliest=day(400))
    table = store.save(
        replace(table, history_data=unchanged.append(recent.rows.filter("id != 3")))
    )
    assert chain.take_log("log", table, day(405)).row_count == 3

    for steps in (["full", "log"], ["full", "diff", "log"]):
        restored = chain.restore(applied := chain.plan(steps).applied)
        assert parts(restored) == (
            CURRENT[:1],
            [history[0], (2, None, 1, 403), history[2]],
        )
        assert chain.restore_errors(restored, applied).isEmpty()


def test_cli_backs_up_and_restores_stored_table(spark, states, tmp_path):
    table_dir, backup_dir, restore_dir = (
        str(tmp_path / name) for name in ("table", "saved", "restored")
    )
    for state, kind in zip(states, ("full", "log")):
        TableStore(spark, table_dir).save(state)
        assert (
            main(
                ["back_up_table", table_dir, "--backup-dir", backup_dir, "--kind", kind]
            )
            == 0
        )
    assert (
        main(
            [
                "restore_table",
                backup_dir,
                "--output-dir",
                restore_dir,
                "--steps",
                "full1,log2",
            ]
        )
        == 0
    )
    assert parts(TableStore(spark, restore_dir).load()) == parts(states[1])


def create_price_table(spark, rows, columns_ddl):
    df = make_df(spark, rows, f"id bigint, {columns_ddl}")
    return enable_versioning(
        add_period(df, TableSpec(key=("id",)), day(1)), check=False
    )


@pytest.fixture(scope="module")
def evolving(spark):
    """Return a backup chain and the table state at each backup.

    The chain spans a column type change, a column drop and a column recovery.
    """
    store = TableStore(spark)
    chain = TableBackupChain(spark, None)
    snapshots = {}
    rows = [(n, Decimal(n) / 4, f"item {n}") for n in range(40)]

    def save_and_back_up(name, table):
        snapshots[name] = store.save(table)
        getattr(chain, f"take_{name[:-1]}")(name, snapshots[name], day(10))
        return snapshots[name]

    initial = save_and_back_up(
        "full1", create_price_table(spark, rows, "price decimal(4,2), name string")
    )
    table = evolution.alter_column(initial, "price", "decimal(9,4)")
    table = writes.update_where(
        table, {"price": Decimal("1.2345")}, F.col("id") == 1, day(2)
    )
    table = save_and_back_up(
        "full2",
        writes.delete_where(save_and_back_up("diff1", table), F.col("id") == 2, day(3)),
    )
    table = save_and_back_up("log1", evolution.drop_column(table, "price"))
    save_and_back_up("log2", evolution.recover_column(table, initial, "price")[0])
    return TableBackupChain(spark, chain.path), snapshots


@pytest.mark.parametrize(
    "steps",
    ["full1", "full1 diff1", "full1 log1", "full2 log1", "full1 diff1 log1 log2"],
)
def test_restore_uses_schema_at_backup_time(evolving, steps):
    chain, snapshots = evolving
    applied = chain.plan(steps.split()).applied
    restored = chain.restore(applied)
    original = snapshots[steps.split()[-1]]
    assert restored.versions().dtypes == original.versions().dtypes
    assert bag(restored.versions()) == bag(original.versions())
    assert chain.restore_errors(restored, applied).isEmpty()


def test_schema_change_is_backed_up_as_metadata_only(evolving):
    exports = evolving[0].exports
    schema_steps = [
        (*step, field["name"]) for *step, field in exports["log1"].notes["schema_steps"]
    ]
    assert schema_steps == [(1, "retype", "price"), (3, "drop", "price")]
    assert (exports["diff1"].row_count, exports["log1"].row_count) == (3, 5)


@pytest.mark.parametrize("new_type, value", [("tinyint", 7), ("array<int>", [7])])
def test_restore_handles_type_change_incompatible_with_old_values(
    spark, new_type, value
):
    chain = TableBackupChain(spark, None)
    old_table = create_price_table(spark, [(1, 7), (2, 999)], "size int")
    new_table = create_price_table(spark, [(1, None)], f"size {new_type}")
    new_table = writes.update_all(new_table, {"size": value}, day(1))
    applied = [
        chain.take_full("full", old_table, day(2)),
        chain.take_log("log", new_table, day(3)),
    ]
    assert chain.restore(applied).versions().collect() == new_table.versions().collect()


def test_map_columns_round_trip_through_full_diff_and_log_backups(spark):
    rows = [(n, {"b": n, "a": None}, [{"x": 1}]) for n in range(3)]
    table = create_price_table(
        spark, rows, "tags map<string,int>, nested array<map<string,int>>"
    )
    chain = TableBackupChain(spark, None)
    assignments = {"tags": F.create_map(F.lit("c"), F.lit(5))}
    applied = [chain.take_full("full", table, day(2))]
    table = writes.update_where(table, assignments, F.col("id") == 1, day(3))
    applied.append(chain.take_diff("diff", table, day(3)))
    table = writes.delete_where(table, F.col("id") == 2, day(4))
    applied.append(chain.take_log("log", table, day(4)))
    restored = chain.restore(applied)
    sort_cols = ("id", "valid_from")
    assert (
        restored.versions().sort(*sort_cols).collect()
        == table.versions().sort(*sort_cols).collect()
    )
    assert chain.restore_errors(restored, applied).isEmpty()


def test_backup_chain_continues_after_history_reorganization(spark):
    store = TableStore(spark)
    chain = TableBackupChain(spark, None)
    table = store.save(item_table(spark, CURRENT, [(1, "a", 1, 3), (3, "gone", 1, 2)]))
    applied = [chain.take_full("full", table, day(5))]
    table = store.save(writes.delete_all(store.reorganized(table, blocks=2), day(6)))
    applied.append(chain.take_log("log1", table, day(6)))
    table = store.save(purge_history(disable_versioning(table), F.col("id") == 2))
    applied.append(chain.take_log("log2", table, day(7)))
    assert [export.row_count for export in applied] == [4, 4, 1]
    assert parts(chain.restore(applied)) == parts(table)


def test_recover_column_ignores_values_written_after_backup(spark):
    backup_table = item_table(spark, CURRENT, HISTORY[:1])
    modified_table = item_table(
        spark, [(1, "new", 5), (9, "new", 5)], [(1, "x", 1, 3), (1, "x", 3, 5)]
    )
    table, versions_df = evolution.recover_column(modified_table, backup_table, "name")
    assert parts(table) == (
        [(1, "b", 5), (9, None, 5)],
        [(1, "a", 1, 3), (1, "b", 3, 5)],
    )
    value_sources = [
        row.value_source for row in versions_df.orderBy("id", "valid_from").collect()
    ]
    assert value_sources == ["backup", "backup", "carried", "lost"]
