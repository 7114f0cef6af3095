"""Test history maintenance and schema evolution."""

import pytest
from pyspark.sql import functions as F

from erstwhile import Retention, TableSpec
from erstwhile.errors import ConstraintError, SchemaError, VersioningError
from erstwhile.operators import evolution, maintenance, reads
from erstwhile.operators.consistency import repair_history
from erstwhile.operators.versioning import (
    add_period,
    attach_history,
    disable_versioning,
)
from tests.support import bag, day, item_table, parts

CURRENT = [(1, "3", 20), (2, "4", 2)]
EXPECTED_HISTORY = [(1, "1", 1, 9), (1, None, 9, 10), (3, "2", 1, 15)]


@pytest.fixture
def table(spark):
    return item_table(spark, CURRENT, EXPECTED_HISTORY)


def test_purges_preserve_current_rows(table):
    with pytest.raises(VersioningError):
        maintenance.purge_history(table)
    table = disable_versioning(table)
    assert parts(maintenance.purge_history(table)) == (CURRENT, [])
    assert parts(maintenance.purge_history(table, F.col("name") == "1")) == (
        CURRENT,
        EXPECTED_HISTORY[1:],
    )
    assert parts(maintenance.purge_deleted_keys(table)) == (
        CURRENT,
        EXPECTED_HISTORY[:2],
    )


@pytest.mark.parametrize(
    "retention, kept",
    [
        (Retention(3, "WEEK"), EXPECTED_HISTORY[1:]),
        (Retention(0, "DAY"), []),
        (Retention(0, "DAY", enabled=False), EXPECTED_HISTORY),
        (Retention(None, "INFINITE"), EXPECTED_HISTORY),
        (None, EXPECTED_HISTORY),
    ],
)
def test_retention_keeps_versions_ending_on_or_after_cutoff(table, retention, kept):
    result = maintenance.apply_retention(table.with_spec(retention=retention), day(31))
    assert parts(result) == (CURRENT, kept)


def test_archive_rows_is_idempotent(table):
    is_before_cutoff = F.col("valid_from") < F.lit("2020-01-10").cast("timestamp_ntz")
    archived = maintenance.archive_rows(
        disable_versioning(table), is_before_cutoff, day(30)
    )
    assert parts(archived) == (
        CURRENT[:1],
        [*EXPECTED_HISTORY[:2], (2, "4", 2, 30), EXPECTED_HISTORY[2]],
    )
    assert parts(
        maintenance.archive_rows(archived, is_before_cutoff, day(31))
    ) == parts(archived)


def test_compaction_merges_contiguous_equal_versions_and_preserves_gaps(either_spark):
    history = [(1, None, n, n + 2) for n in range(1, 20)] + [
        (1, None, 22, 25),
        (1, "b", 5, 6),
    ]
    table = item_table(either_spark, [(1, None, 25)], history)
    merged_df = maintenance.compact_versions(table)
    compacted = table.with_versions(merged_df)
    assert parts(compacted) == ([(1, None, 22)], [(1, None, 1, 21), (1, "b", 5, 6)])
    assert bag(merged_df.select("merged_rows")) == bag([(19,), (2,), (1,)])


def test_compaction_and_repair_ignore_map_entry_order(either_spark):
    history = [(1, name, n, n + 1) for n in range(1, 20) for name in ("a:1,b", "b,a:1")]
    table = item_table(either_spark, [(1, "a:1,b:0", 20)], [*history, (1, "a:0", 3, 4)])
    map_col = F.str_to_map("name").cast("map<string, int>")
    dfs = (df.withColumn("name", map_col) for df in (table.current, table.history))
    table, common_map = attach_history(*dfs, table.spec, check=False), {
        "a": 1,
        "b": None,
    }
    assert parts(table.with_versions(maintenance.compact_versions(table))) == (
        [(1, {"a": 1, "b": 0}, 20)],
        [(1, common_map, 1, 20), (1, {"a": 0}, 3, 4)],
    )
    repaired_df, dropped_df = repair_history(table, day(30))
    assert parts(table.with_history(repaired_df))[1] == [
        (1, common_map, n, n + 1) for n in range(1, 20)
    ]
    dropped_counts_df = dropped_df.groupBy("reason").sum("dropped_rows")
    assert bag(dropped_counts_df) == bag([("repeated", 19), ("rival", 1)])


def test_sample_keys_selects_all_versions_of_key_regardless_of_row_order(spark):
    keys = range(2000)
    table = item_table(
        spark, [(n, "b", 2) for n in keys], [(n, "a", 1, 2) for n in reversed(keys)]
    )
    sample = maintenance.sample_keys(table, 0.25)
    assert bag(sample.current.select("id")) == bag(sample.history.select("id"))
    assert 420 < sample.current.count() < 580


def test_alter_column_changes_type_in_current_and_history(table):
    altered = evolution.alter_column(table, "name", "int")
    assert parts(altered) == (
        [(1, 3, 20), (2, 4, 2)],
        [(1, 1, 1, 9), EXPECTED_HISTORY[1], (3, 2, 1, 15)],
    )


def test_alter_column_rejects_not_null_when_history_has_nulls(table):
    with pytest.raises(ConstraintError):
        evolution.alter_column(table, "name", "int", nullable=False)


@pytest.mark.parametrize("narrower", ["decimal(4,2)", "decimal(10,1)"])
def test_alter_column_rejects_lossy_decimal_cast(spark, narrower):
    table = add_period(
        spark.sql("SELECT 1 AS id, 123.45 AS amount"), TableSpec(key=("id",))
    )
    with pytest.raises(ConstraintError):
        evolution.alter_column(table, "amount", narrower)


def test_drop_column_removes_column_from_history_and_constraints(table):
    table = table.with_spec(not_null=("name",), max_length={"name": 3})
    altered = evolution.drop_column(table, "name")
    assert reads.history_rows(altered).columns == ["id", "valid_from", "valid_to"]
    assert altered.spec == TableSpec(key=("id",))


@pytest.mark.parametrize("column", ["id", "valid_from", "unknown", "name"])
def test_drop_column_rejects_required_or_unknown_columns(table, column):
    with pytest.raises(SchemaError):
        evolution.drop_column(table.with_spec(computed={"loud": "upper(name)"}), column)


def test_computed_column_can_be_dropped(table):
    table_with_computed = table.with_spec(computed={"loud": "upper(name)"})
    assert evolution.drop_column(table_with_computed, "loud").spec == table.spec
