"""Tests for locating mismatched rows in a table copy with a checksum tree. Corruption is synthetic."""

import pytest
from pyspark.sql import functions as F

from erstwhile import TableStore
from erstwhile.backups import checksum_tree
from erstwhile.backups.checksum_tree import find_corrupt_rows, find_mismatched_ranges
from erstwhile.jobs.backups.audits import compare_tables
from tests.support import bag, make_df, item_table

ROWS = 50_000
ROW_SCHEMA = "id bigint, a string, b string"
INJECTED_ROWS = [
    (2, None, "2"),
    (3, "3", None),
    (4, "garbled", None),
    (-1, "", ""),
    (None, "", ""),
]
EXPECTED_FINDINGS = [
    (1, "lost"),
    (2, "altered"),
    (3, "repeated"),
    (4, "altered"),
    (4, "repeated"),
    (-1, "extra"),
    (None, "extra"),
]


@pytest.fixture(scope="module")
def sides(spark):
    expected = spark.range(ROWS).selectExpr(
        "id", "string(id) AS a", "string(NULL) AS b"
    )
    return expected, expected.filter("id NOT IN (1, 2)").union(
        make_df(spark, INJECTED_ROWS, ROW_SCHEMA)
    )


@pytest.mark.parametrize("most_nodes", [checksum_tree.MAX_BROADCAST_KEYS, 2])
def test_reports_injected_corruption_at_any_traversal_depth(
    sides, monkeypatch, most_nodes
):
    monkeypatch.setattr(checksum_tree, "MAX_BROADCAST_KEYS", most_nodes)
    actual = find_corrupt_rows(*sides, ["id"]).select("id", "problem", "expected.a")
    assert bag(actual) == bag(
        (key, problem, None if problem == "extra" else str(key))
        for key, problem in EXPECTED_FINDINGS
    )


def test_selects_only_mismatched_ranges(sides):
    ranges = find_mismatched_ranges(*sides, ["id"], level_bits=4, leaf_rows=20)
    assert ranges.bits == 12 and ranges.nodes.count() == 6
    assert ranges.select(sides[0]).count() < ROWS / 400


def test_equal_tables_have_no_mismatched_ranges(sides):
    tagged_df = sides[0].withColumn(
        "tags", F.create_map(F.lit("x"), "a", F.lit("y"), "b")
    )
    reordered_df = tagged_df.withColumn(
        "tags", F.create_map(F.lit("y"), "b", F.lit("x"), "a")
    )
    assert (
        find_mismatched_ranges(tagged_df, reordered_df, ["id"])
        .select(tagged_df)
        .isEmpty()
    )
    actual = find_corrupt_rows(tagged_df, reordered_df.filter("id > 0"), ["id"])
    assert bag(actual.select("id", "problem")) == bag([(0, "lost")])


def test_compares_stored_tables_by_row_version(spark):
    source_store = TableStore(spark)
    replica_store = TableStore(spark)
    source_store.save(
        item_table(spark, [(1, "b", 3)], [(1, "a", 1, 3), (2, "a", 1, 2)])
    )
    replica_store.save(item_table(spark, [(1, "b", 3)], [(1, "a", 1, 2)]))
    actual = compare_tables(spark, source_store.path, replica_store.path).select(
        "id", "problem"
    )
    assert bag(actual) == bag([(1, "altered"), (2, "lost")])
