"""Tests for change data capture (CDC) from a stored table."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from erstwhile import Store, TableStore
from erstwhile.analysis.changes import change_log
from erstwhile.errors import StoreError
from erstwhile.jobs.streams.changes import capture_changes
from erstwhile.operators import evolution, writes
from erstwhile.streaming.capture import CaptureSink, changes_between, read_releases
from tests.support import bag, day, corrupt_data_files, item_table

CURRENT = [(1, "b", 3), (2, "x", 1)]
HISTORY = [(1, "a", 1, 3)]


def changes(*rows):
    return bag(
        (key, change_type, day(change_day), name)
        for key, change_type, change_day, name in rows
    )


class FailingSink(CaptureSink):
    def _publish(self, release, table):
        super()._publish(release, table)
        if release == 2:
            raise RuntimeError("power cut")


def test_publishes_changes_exactly_once_after_failure_and_checkpoint_loss(
    spark, tmp_path
):
    store = TableStore(spark)
    output_store = Store(spark)
    table = store.save(item_table(spark, CURRENT, HISTORY, buckets=4))
    table = store.save(
        writes.update_where(table, {"name": "b"}, F.col("id") == 1, day(4))
    )
    table = store.save(writes.delete_where(table, F.col("id") == 2, day(5)))
    with pytest.raises(StreamingQueryException, match="power cut"):
        FailingSink(output_store, store.path).start(
            read_releases(spark, store.path)
        ).awaitTermination()
    assert output_store.read("changes").count() == 6
    assert capture_changes(spark, store.path, output_store.path).count() == 7

    table = store.save(writes.update_all(table, {"name": None}, day(6)))
    captured_df = capture_changes(
        spark, store.path, output_store.path, str(tmp_path), releases_per_batch=1
    )
    op = F.upper(F.left("change_type", F.lit(1)))
    name = F.when(op != "D", F.col("name"))
    feed_df = captured_df.filter("change_type != 'update_before'").select(
        "id", op, "changed_at", name
    )
    assert bag(feed_df) == bag(change_log(table))
    assert bag(captured_df.filter("change_type = 'update_before'")) == changes(
        (1, "update_before", 3, "a"),
        (1, "update_before", 4, "b"),
        (1, "update_before", 6, "b"),
    )
    with pytest.raises(StoreError, match="follows"):
        capture_changes(spark, str(tmp_path), output_store.path)


def test_does_not_read_history_shared_between_releases(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old = store.save(item_table(spark, CURRENT, HISTORY))
    corrupt_data_files(tmp_path / "history")
    new = store.save(writes.delete_where(old, F.col("id") == 1, day(4)))
    assert bag(changes_between(old, new)) == changes((1, "delete", 4, "b"))


@pytest.mark.parametrize(
    "current, history, wanted",
    [
        pytest.param(CURRENT, [], [], id="purged"),
        pytest.param([(1, "a", 1), CURRENT[1]], [], [], id="erased"),
        pytest.param(
            CURRENT[:1], HISTORY, [(2, "delete", 1, "x")], id="deleted at its start"
        ),
        pytest.param(
            [(1, "c", 3), CURRENT[1]],
            HISTORY,
            [(1, "update_before", 3, "b"), (1, "update_after", 3, "c")],
            id="replaced at its start",
        ),
    ],
)
def test_handles_versions_removed_between_releases(spark, current, history, wanted):
    old = item_table(spark, CURRENT, HISTORY)
    new = item_table(spark, current, history)
    assert bag(changes_between(old, new)) == changes(*wanted)


def test_schema_change_starts_new_dataset_without_emitting_changes(spark):
    store = TableStore(spark)
    output_path = Store(spark).path
    table = evolution.drop_column(store.save(item_table(spark, CURRENT)), "name")
    store.save(writes.delete_where(table, F.col("id") == 1, day(4)))
    assert bag(capture_changes(spark, store.path, output_path)) == bag(
        [(1, "delete", day(4))]
    )
    assert Store(spark, output_path).read("changes").count() == 2
