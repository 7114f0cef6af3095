"""Tests for saving, publishing and loading tables."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from erstwhile import Identity, Retention, Store, TableStore
from erstwhile.errors import SchemaError, StoreError
from erstwhile.operators import reads, repair, writes
from erstwhile.operators.maintenance import apply_retention
from erstwhile.operators.versioning import disable_versioning
from erstwhile.operators.views import register_views
from erstwhile.sources.workspace import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from tests.support import bag, day, final_plan, corrupt_data_files, item_table, parts

CURRENT = [(1, "c", 800)]
HISTORY = [(1, "a", 1, 2), (1, "b", 2, 800)]


@pytest.fixture
def store(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path / "table"))
    table_store.save(item_table(spark, CURRENT, HISTORY))
    return table_store


def test_save_and_load_preserve_spec_and_rows(spark, tmp_path):
    table = item_table(
        spark,
        CURRENT,
        HISTORY,
        hidden=True,
        not_null=("name",),
        computed={"loud": "upper(name)"},
        identity=Identity("id", last=7),
        retention=Retention(9, "MONTH"),
    )
    TableStore(spark, str(tmp_path)).save(table)
    loaded = TableStore(spark, str(tmp_path)).load()
    assert loaded.spec == table.spec and parts(loaded) == (CURRENT, HISTORY)
    assert reads.current_rows(loaded).columns == ["id", "name", "loud"]


def test_custom_history_location_persists_after_reopening(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    history_dir = str(tmp_path / "elsewhere")
    TableStore(spark, table_dir, history_dir).save(item_table(spark, CURRENT, HISTORY))
    reopened = TableStore(spark, table_dir)
    files = reopened.save(
        writes.delete_all(reopened.load(), day(801))
    ).history.inputFiles()
    assert len(files) == 3 and all(
        history_dir in name and ".zstd." in name for name in files
    )
    reopened.save(reopened.load().copy())
    assert sum(history_dir in folder for folder in reopened.unused_folders()) == 2


def test_write_does_not_read_or_rewrite_history(store, tmp_path):
    corrupt_data_files(tmp_path / "table" / "history")
    table = store.save(writes.update_all(store.load(), {"name": "d"}, day(801)))
    assert [row.name for row in reads.current_rows(table).collect()] == ["d"]
    assert [row.name for row in table.history_data.newest().collect()] == ["c"]


def test_table_saved_to_another_store_is_independent_of_source(spark, store, tmp_path):
    target_store = TableStore(spark, str(tmp_path / "other"))
    target_store.save(writes.delete_all(store.load(), day(801)))
    corrupt_data_files(tmp_path / "table")
    assert parts(target_store.load()) == ([], [*HISTORY, (1, "c", 800, 801)])


def test_retention_rewrites_only_the_boundary_partition(spark, tmp_path):
    history = [(1, "a", 1, 2), (1, "b", 2, 400), (1, "c", 400, 500), (1, "d", 500, 800)]
    store = TableStore(spark, str(tmp_path))
    store.save(item_table(spark, [], history, retention=Retention(400, "DAY")))
    recent_files = [
        name for name in store.load().history.inputFiles() if "=2022" in name
    ]
    first_run = store.save(apply_retention(store.load(), day(850)))
    assert set(recent_files) < set(first_run.history.inputFiles())
    assert [name[-10:] for name in store.superseded] == ["2020-01-01", "2021-01-01"]
    assert (
        TableStore(spark, store.path).superseded
        == store.superseded
        == store.unused_folders()
    )

    for folder in store.unused_folders():
        corrupt_data_files(folder.removeprefix("file:"))
    second_run = store.save(
        apply_retention(TableStore(spark, store.path).load(), day(850))
    )
    assert second_run.history_data.folders == first_run.history_data.folders
    assert parts(second_run) == ([], history[2:])


def test_erasure_does_not_rewrite_unaffected_partitions(store):
    table = disable_versioning(store.load())
    unaffected_files = [name for name in table.history.inputFiles() if "=2020" in name]
    erased = repair.revert_erase_history(
        table, repair.versions_closed_by(table, day(800)), day(800)
    )
    assert store.save(erased).history.inputFiles() == unaffected_files
    assert parts(store.load()) == ([(1, "b", 2)], HISTORY[:1])


def test_sql_period_functions_prune_history_partitions(spark, store, tmp_path):
    corrupt_data_files(next(tmp_path.glob("table/history/*/end_partition=2020-01-01")))
    register_views(store.load(), "pruned")
    recent = spark.sql("SELECT name FROM pruned_as_of(:at)", {"at": str(day(799))})
    assert bag(recent) == bag([("b",)])


def test_period_queries_prune_history_partitions(store, tmp_path):
    corrupt_data_files(next(tmp_path.glob("table/history/*/end_partition=2020-01-01")))
    recent = reads.as_of(store.load(), day(799))
    assert [row.name for row in recent.collect()] == ["b"]
    assert "GreaterThanOrEqual(end_date,2022-03-09)" in final_plan(recent)


def test_failed_write_publishes_nothing_and_can_be_retried(spark, store):
    deleted = writes.delete_all(store.load(), day(801))
    with pytest.raises(Exception, match="disk full"):
        store.save(
            deleted, report=spark.range(1).filter(F.raise_error("disk full").isNull())
        )
    reopened = TableStore(spark, store.path)
    assert parts(reopened.load()) == (CURRENT, HISTORY)
    assert len(reopened.unused_folders()) >= 2
    assert parts(reopened.save(deleted)) == ([], [*HISTORY, (1, "c", 800, 801)])


def test_conflicting_concurrent_write_is_rejected(spark, store):
    second_writer = TableStore(spark, store.path)
    store.save(writes.update_all(store.load(), {"name": "first"}, day(801)))
    with pytest.raises(StoreError):
        second_writer.save(writes.delete_all(second_writer.load(), day(801)))
    assert parts(TableStore(spark, store.path).load())[0] == [(1, "first", 801)]


def test_reader_snapshot_is_isolated_from_later_writes(store):
    snapshot = store.load()
    store.save(writes.delete_all(snapshot, day(801)))
    assert parts(snapshot) == (CURRENT, HISTORY)


def test_store_can_be_copied_to_another_path(spark, store, tmp_path):
    shutil.copytree(tmp_path / "table", tmp_path / "copy")
    corrupt_data_files(tmp_path / "table")
    assert parts(TableStore(spark, str(tmp_path / "copy")).load()) == (CURRENT, HISTORY)


def test_multiple_appends_are_read_in_one_scan(spark):
    store = Store(spark)
    for number in range(3):
        store.publish(
            {"numbers": store.extended("numbers", spark.range(number, number + 1))}
        )
    assert bag(store.read("numbers")) == bag([(0,), (1,), (2,)])
    assert final_plan(store.read("numbers")).count("FileScan") == 1


def test_append_history_rejects_mismatched_column_types(store):
    table = store.load()
    with pytest.raises(SchemaError):
        table.append_history(table.history.withColumn("id", F.col("id").cast("int")))


def test_load_from_empty_folder_raises(spark, tmp_path):
    with pytest.raises(StoreError):
        TableStore(spark, str(tmp_path)).load()


def test_materialize_persists_values_and_does_not_overwrite(spark, tmp_path):
    materialized = materialize(
        spark.range(3).select(F.uuid().alias("key")), str(tmp_path / "keys")
    )
    keys = bag(materialized)
    with pytest.raises(Exception, match="already exists"):
        materialize(spark.range(1), str(tmp_path / "keys"))
    assert bag(materialized.select("key")) == keys


def test_output_folder_defaults_to_shared_folder(spark):
    assert resolve_output_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
