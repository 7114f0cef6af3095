"""Tests for temporal period queries, with a focus on boundary conditions."""

from datetime import timedelta

import pytest

from erstwhile.errors import SchemaError
from erstwhile.operators import reads
from erstwhile.operators.views import register_views
from tests.support import day, make_df, item_table

CHANGE_TIME = day(5)
ONE_MICROSECOND = timedelta(microseconds=1)

PERIOD_QUERIES = [
    ("as_of", [CHANGE_TIME - ONE_MICROSECOND], ["old"]),
    ("as_of", [CHANGE_TIME], ["new"]),
    ("as_of", [day(1)], []),
    ("between", [day(1), CHANGE_TIME], ["new", "old"]),
    ("between", [CHANGE_TIME, day(9)], ["new"]),
    ("from_to", [day(1), CHANGE_TIME], ["old"]),
    ("from_to", [day(1), CHANGE_TIME + ONE_MICROSECOND], ["new", "old"]),
    ("contained_in", [day(2), CHANGE_TIME], ["old"]),
    ("contained_in", [day(2) + ONE_MICROSECOND, day(900)], []),
]


@pytest.fixture
def table(spark):
    return item_table(spark, [(1, "new", 5)], [(1, "old", 2, 5)])


def names(df):
    return sorted(row.name for row in df.collect())


def test_reads_return_current_history_or_all_versions(table):
    assert names(reads.current_rows(table)) == ["new"]
    assert names(reads.history_rows(table)) == ["old"]
    assert names(reads.all_versions(table)) == ["new", "old"]


@pytest.mark.parametrize("form, bounds, expected", PERIOD_QUERIES)
def test_period_query(table, form, bounds, expected):
    assert names(getattr(reads, form)(table, *bounds)) == expected


def test_period_queries_in_sql_with_bound_parameters(spark, table):
    register_views(table, "item")
    for query_type, bounds, expected in PERIOD_QUERIES:
        args = {f"p{n}": str(bound) for n, bound in enumerate(bounds)}
        placeholders = ", ".join(f":{name}" for name in args)
        assert (
            names(spark.sql(f"SELECT * FROM item_{query_type}({placeholders})", args))
            == expected
        )


def test_register_views_rejects_invalid_identifier(table):
    with pytest.raises(SchemaError):
        register_views(table, "item; SELECT 1")


def test_just_before_excludes_writes_at_the_exact_timestamp(table):
    assert names(reads.just_before(table, CHANGE_TIME)) == ["old"]
    assert names(reads.just_before(table, CHANGE_TIME + ONE_MICROSECOND)) == ["new"]


def test_hidden_period_columns_must_be_requested_explicitly(spark, table):
    hidden = table.with_spec(hidden=True)
    assert reads.current_rows(hidden).columns == ["id", "name"]
    assert reads.as_of(hidden, CHANGE_TIME).columns == ["id", "name"]
    assert reads.all_versions(hidden, also=["valid_to"]).columns == [
        "id",
        "name",
        "valid_to",
    ]
    assert reads.history_rows(hidden).columns == [
        "id",
        "name",
        "valid_from",
        "valid_to",
    ]
    register_views(hidden, "item")
    assert spark.sql("SELECT * FROM item_as_of('2020-01-03')").columns == ["id", "name"]


def test_audit_trail_is_sorted_and_numbers_distinct_periods(either_spark):
    history = [(1, "x", n, n + 1) for n in (*range(20, 0, -1), 3, 3)] + [
        (3, "other", 1, 2)
    ]
    table = item_table(either_spark, [(2, "y", 1), (1, "x", 21)], history)
    lookup_keys = make_df(either_spark, [(2,), (1,), (1,), (None,), (9,)], "id bigint")
    trail = [
        (row.id, row.version_no)
        for row in reads.audit_trail(table, lookup_keys).collect()
    ]
    assert trail == [(1, n) for n in sorted((*range(1, 22), 3, 3))] + [(2, 1)]
