"""Tests for versioned inserts, updates and deletes."""

from contextlib import suppress
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from erstwhile import Identity, TableSpec, TableStore, VersionedTable
from erstwhile.errors import (
    ConsistencyError,
    ConstraintError,
    SchemaError,
    VersioningError,
)
from erstwhile.functions.time import utc_now
from erstwhile.operators import feed, reads, versioning, writes
from erstwhile.operators.consistency import find_period_violations
from erstwhile.operators.maintenance import purge_history
from erstwhile.operators.rows import generate_rows
from tests.support import (
    ITEM_SCHEMA,
    bag,
    day,
    make_df,
    item_changes,
    item_table,
    parts,
)


def test_insert_update_delete_keep_every_version(spark):
    table = writes.insert(
        item_table(spark), make_df(spark, [(1, "a")], ITEM_SCHEMA), day(1)
    )
    assert parts(table) == ([(1, "a", 1)], [])
    table = writes.update_where(table, {"name": "b"}, F.col("id") == 1, day(2))
    assert parts(table) == ([(1, "b", 2)], [(1, "a", 1, 2)])
    table = writes.delete_where(table, F.col("id") == 1, day(3))
    assert parts(table) == ([], [(1, "a", 1, 2), (1, "b", 2, 3)])


def test_null_condition_leaves_row_unchanged(spark):
    table = item_table(spark, [(1, None, 1)])
    name_is_a = F.col("name") == "a"
    assert parts(
        writes.update_where(table, {"name": "b"}, ~name_is_a, day(2))
    ) == parts(table)
    assert parts(writes.delete_where(table, name_is_a, day(2))) == parts(table)


def test_unconditional_writes_version_every_row(spark):
    table = writes.update_all(
        item_table(spark, [(1, "a", 1), (2, "b", 1)]), {"name": "a"}, day(2)
    )
    assert parts(table) == (
        [(1, "a", 2), (2, "a", 2)],
        [(1, "a", 1, 2), (2, "b", 1, 2)],
    )
    current, history = parts(writes.delete_all(table, day(3)))
    assert (current, len(history)) == ([], 4)


def test_assignments_use_pre_update_values(spark):
    df = make_df(spark, [(1, 1, "l", "r")], "a int, b int, left string, right string")
    table = versioning.enable_versioning(
        versioning.add_period(df, TableSpec(key=("a", "b")), day(1))
    )
    swapped = writes.update_all(table, {"left": F.col("right"), "right": F.col("left")})
    assert swapped.current.first()[:4] == (1, 1, "r", "l")


def test_write_defaults_to_single_current_timestamp(spark):
    earliest = utc_now() - timedelta(milliseconds=1)
    table = writes.update_all(
        item_table(spark, [(1, "a", 1)], precision=3), {"name": "b"}
    )
    latest = utc_now()
    write_time = table.current.first().valid_from
    assert earliest <= write_time <= latest and write_time.microsecond % 1000 == 0
    assert table.history.first().valid_to == write_time


@pytest.mark.parametrize("column", ["id", "valid_from", "valid_to", "loud", "unknown"])
def test_only_data_columns_can_be_assigned(spark, column):
    with pytest.raises(SchemaError):
        writes.update_all(
            item_table(spark, computed={"loud": "upper(name)"}), {column: None}
        )


def test_computed_columns_are_evaluated_per_version_and_usable_in_conditions(spark):
    table = item_table(spark, [(1, "a", 1)], computed={"loud": "upper(name)"})
    table = writes.update_where(table, {"name": "b"}, F.col("loud") == "A", day(2))
    assert bag(reads.all_versions(table).select("name", "loud")) == bag(
        [("a", "A"), ("b", "B")]
    )


@pytest.mark.parametrize("rows", [[(1, "taken")], [(2, "a"), (2, "a")], [(None, "a")]])
def test_insert_rejects_primary_key_violations(spark, rows):
    with pytest.raises(ConstraintError):
        writes.insert(
            item_table(spark, [(1, "a", 1)]), make_df(spark, rows, ITEM_SCHEMA)
        )


@pytest.mark.parametrize(
    "name, message", [(None, "cannot be null"), ("abcd", "more than 3")]
)
def test_write_fails_on_constraint_violation(spark, name, message):
    table = item_table(spark, [(1, "a", 1)], not_null=("name",), max_length={"name": 3})
    inserted = writes.insert(table, make_df(spark, [(2, name)], ITEM_SCHEMA))
    for result in (inserted, writes.update_all(table, {"name": name})):
        with pytest.raises(SparkRuntimeException, match=message):
            result.current.collect()
    assert parts(writes.update_where(table, {"name": name}, F.col("id") == 2)) == parts(
        table
    )


def test_versioned_writes_require_versioning_enabled(spark):
    with pytest.raises(VersioningError):
        writes.delete_all(versioning.disable_versioning(item_table(spark)))


def test_update_from_updates_matched_rows_without_inserting(spark):
    table = item_table(spark, [(1, "a", 1), (2, "b", 1)])
    source_df = make_df(spark, [(1, None), (3, "c"), (None, "d")], ITEM_SCHEMA)
    updated = writes.update_from(table, source_df, ["name"], day(2))
    assert parts(updated) == ([(1, None, 2), (2, "b", 1)], [(1, "a", 1, 2)])
    with pytest.raises(ConstraintError):
        writes.update_from(table, source_df.union(source_df), ["name"])


def test_merge_versions_only_changed_rows_and_is_idempotent(spark):
    table = item_table(spark, [(1, "a", 1), (2, None, 1), (4, "d", 1)])
    source_df = make_df(spark, [(1, "A"), (2, None), (3, "c")], ITEM_SCHEMA)
    merged, diff_df = writes.merge(table, source_df, day(2))
    assert bag(diff_df) == bag([(1, "U", "A"), (3, "I", "c")])
    expected_current = [(1, "A", 2), (2, None, 1), (3, "c", 2), (4, "d", 1)]
    assert parts(merged) == (expected_current, [(1, "a", 1, 2)])
    assert parts(writes.merge(merged, source_df, day(3))[0]) == parts(merged)


def test_identity_values_are_consecutive_in_sort_order(either_spark):
    table = item_table(
        either_spark, [(3, "a", 1)], [(7, "gone", 1, 2)], identity=Identity("id")
    )
    source_df = make_df(
        either_spark, [(-5 * n, f"n{n}") for n in range(200)], "place long, name string"
    )
    table, inserted_df = writes.insert_with_identity(table, source_df, "place", day(3))
    assert bag(inserted_df.select("id", "name")) == bag(
        (207 - n, f"n{n}") for n in range(200)
    )
    assert table.spec.identity.last == 207 and table.current.count() == 201


def test_identity_value_is_not_reused_after_history_purge(spark):
    spec = TableSpec(key=("id",), identity=Identity("id", seed=-10, step=-10))
    table = VersionedTable.empty(spark, spark.range(0).schema, spec)
    table, _ = writes.insert_with_identity(
        table, generate_rows(spark, 2), "row_no", day(1)
    )
    assert bag(table.current.select("id")) == bag([(-10,), (-20,)])

    purged = purge_history(
        versioning.disable_versioning(writes.delete_all(table, day(2)))
    )
    store = TableStore(spark)
    store.save(versioning.enable_versioning(purged))
    table = TableStore(spark, store.path).load()
    table, _ = writes.insert_with_identity(
        table, generate_rows(spark, 1), "row_no", day(3)
    )
    assert bag(table.versions().select("id")) == bag([(-30,)])


@pytest.mark.parametrize("way_in", ["conversion", "insert", "merge", "feed"])
def test_explicit_identity_value_is_not_reused(spark, way_in):
    source_df, table = make_df(spark, [(7, "a")], ITEM_SCHEMA), item_table(
        spark, identity=Identity("id")
    )
    operations = {
        "conversion": lambda: versioning.enable_versioning(
            versioning.add_period(source_df, table.spec, day(1))
        ),
        "insert": lambda: writes.insert(table, source_df, day(1)),
        "merge": lambda: writes.merge(table, source_df, day(1))[0],
        "feed": lambda: feed.apply_changes(
            table, item_changes(spark, [(1, "I", 1, 7, "a")])
        )[0],
    }
    deleted = writes.delete_all(operations[way_in](), day(1))
    assert parts(deleted) == ([], [])
    table, _ = writes.insert_with_identity(
        deleted, source_df.toDF("place", "name"), "place", day(2)
    )
    assert parts(table) == ([(8, "a", 2)], [])


def test_backdated_write_is_rejected_unless_write_guard_is_disabled(spark):
    table = item_table(spark, [(1, "a", 5)], [(2, "gone", 1, 5)])
    with pytest.raises(Exception, match="cannot precede the start"):
        TableStore(spark).save(writes.update_all(table, {"name": "b"}, day(4)))
    with pytest.raises(ConsistencyError):
        writes.insert(table, make_df(spark, [(2, "back")], ITEM_SCHEMA), day(4))
    assert (1, "a", 5, 4) in parts(
        writes.delete_all(writes.without_write_guard(table), day(4))
    )[1]


def test_writes_at_same_timestamp_create_no_zero_duration_version(spark):
    table = item_table(spark, [(1, "a", 1)])
    for name in "bc":
        table = writes.update_all(table, {"name": name}, day(2))
    assert parts(table) == ([(1, "c", 2)], [(1, "a", 1, 2)])


write_strategy = st.tuples(
    st.sampled_from("IUDM"), st.integers(1, 2), st.integers(-2, 1)
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(series=st.lists(write_strategy, min_size=10, max_size=12, unique=True))
def test_random_writes_are_rejected_or_preserve_period_consistency(spark, series):
    table = item_table(spark, [(1, "a", 3)], [(2, "gone", 1, 4)])
    for i, (op, key, day_offset) in enumerate(series):
        source_df, write_time = make_df(spark, [(key, f"v{i}")], ITEM_SCHEMA), day(
            4 + i // 3 + day_offset
        )
        operations = {
            "I": lambda: writes.insert(table, source_df, write_time),
            "U": lambda: writes.update_from(
                table, source_df, ["name"], write_time, check_keys=False
            ),
            "D": lambda: writes.delete_where(table, F.col("id") == key, write_time),
            "M": lambda: writes.merge(table, source_df, write_time, deletes=True)[0],
        }
        with suppress(ConsistencyError, ConstraintError, SparkRuntimeException):
            table = item_table(spark, *parts(operations[op]()))
    assert find_period_violations(table).isEmpty()
