"""Tests for enabling and disabling versioning, consistency checks and history repair."""

import pytest
from pyspark.sql import functions as F

from erstwhile import TableSpec, TableStore
from erstwhile.errors import (
    ConsistencyError,
    ConstraintError,
    SchemaError,
    VersioningError,
)
from erstwhile.operators import versioning
from erstwhile.operators.consistency import repair_history, find_period_violations
from tests.support import ITEM_SCHEMA, bag, day, make_df, item_table, parts

MESSY_HISTORY = [
    (1, "long", 1, 8),
    (1, "inner", 2, 3),
    (1, "inner", 2, 3),
    (1, "later", 4, 20),
    (1, "rival", 4, 5),
    (1, "empty", 6, 6),
    (1, "backwards", 7, 2),
    (1, "recent", 10, 11),
]


@pytest.mark.parametrize(
    "spec", [{"key": ()}, {"key": "id"}, {"key": ("id",), "precision": 7}]
)
def test_invalid_table_spec_raises_schema_error(spec):
    with pytest.raises(SchemaError):
        TableSpec(**spec)


def test_adjacent_periods_and_gaps_pass_consistency_check(spark):
    table = item_table(spark, [(1, "c", 9)], [(1, "a", 1, 2), (1, "b", 2, 3)])
    reordered_df = table.history.select(*reversed(table.history.columns))
    assert versioning.attach_history(table.current, reordered_df, table.spec).versioned


def test_detects_overlaps_between_non_consecutive_rows(spark):
    table = item_table(
        spark, history=[(1, "long", 1, 9), (1, "a", 2, 3), (1, "b", 4, 5)]
    )
    violations_df = find_period_violations(table).select("valid_from", "violation")
    assert bag(violations_df) == bag([(day(2), "overlap"), (day(4), "overlap")])
    with pytest.raises(ConsistencyError):
        versioning.enable_versioning(table)


def test_attach_history_normalizes_period_column_names_and_time_zone(strained_spark):
    df = strained_spark.sql("""
        SELECT 1 AS id, 'a' AS name, TIMESTAMP '2020-01-01 02:00:00+02:00' AS began,
            TIMESTAMP '9999-12-31 23:59:59Z' AS ended
    """)
    spec = TableSpec(key=("id",), precision=0)
    table = versioning.attach_history(df, df.limit(0), spec, period=("began", "ended"))
    assert parts(table) == ([(1, "a", 1)], [])


def test_attach_history_requires_matching_schemas(spark):
    table = item_table(spark)
    with pytest.raises(SchemaError):
        versioning.attach_history(table.current, table.history.drop("name"), table.spec)


def test_conversion_to_versioned_table_rejects_duplicate_keys(spark):
    df = make_df(spark, [(1, "a"), (1, "b")], ITEM_SCHEMA)
    with pytest.raises(ConstraintError):
        versioning.enable_versioning(versioning.add_period(df, TableSpec(key=("id",))))


@pytest.mark.parametrize("part", ["current", "history"])
def test_truncate_and_drop_require_versioning_disabled(spark, part):
    store = TableStore(spark)
    table = store.save(item_table(spark, [(1, "b", 2)], [(1, "a", 1, 2)]))
    with pytest.raises(VersioningError):
        versioning.truncate(table, part)
    with pytest.raises(VersioningError):
        store.drop(part)

    table = store.save(versioning.disable_versioning(table))
    remaining_rows = versioning.truncate(table, part).versions().collect()
    assert [row.is_current for row in remaining_rows] == [part == "history"]
    store.drop(part)
    assert part not in TableStore(spark, store.path).datasets


def test_unversioned_edit_writes_no_history(spark):
    def backdate(df):
        return df.withColumn(
            "valid_from", F.col("valid_from") - F.expr("INTERVAL 1 DAY")
        )

    table = item_table(spark, [(1, "b", 3)], [(1, "a", 1, 2)])
    with pytest.raises(VersioningError):
        versioning.edit_current(table, backdate)
    edited = versioning.enable_versioning(
        versioning.edit_current(versioning.disable_versioning(table), backdate)
    )
    assert parts(edited) == ([(1, "b", 2)], [(1, "a", 1, 2)])


def test_repair_history_accounts_for_every_row_and_is_idempotent(either_spark):
    table = item_table(either_spark, [(1, "now", 10)], MESSY_HISTORY)
    retained_df, dropped_df = repair_history(table, day(30))
    repaired = table.with_history(retained_df)
    assert parts(repaired)[1] == [
        (1, "long", 1, 2),
        (1, "inner", 2, 3),
        (1, "later", 4, 10),
    ]
    assert bag(dropped_df.select("name", "reason", "dropped_rows")) == bag(
        [
            ("inner", "repeated", 1),
            ("rival", "rival", 1),
            ("empty", "no_duration", 1),
            ("backwards", "no_duration", 1),
            ("recent", "too_recent", 1),
        ]
    )
    assert find_period_violations(repaired).isEmpty()
    assert parts(
        repaired.with_history(repair_history(repaired, day(30)).kept)
    ) == parts(repaired)
