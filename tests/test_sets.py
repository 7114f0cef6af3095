"""Tests for compressed bitmaps and multiset diffs."""

import random

from pyspark.sql import functions as F

from erstwhile.operators import bitmaps, multisets
from erstwhile.operators.rows import distinct_rows
from tests.support import bag, make_df


def numbers(spark, values):
    return make_df(spark, [(value,) for value in values], "n bigint")


def test_bitmap_membership_is_exact(spark):
    rng = random.Random(0)
    members = {
        *range(-200, 700),
        *rng.sample(range(5_000), 900),
        -(2**63),
        2**63 - 1,
        2**40,
    }
    halves = [
        bitmaps.build_bitmap(numbers(spark, [None, *members][n::2]), "n")
        for n in (0, 1)
    ]
    lookup_values = [None, *range(-300, 5_100), -(2**63), 2**63 - 1, 2**63 - 2, 2**40]
    for bitmap in (
        halves[0].union(halves[1]),
        bitmaps.compact_bitmaps(halves[0].union(halves[1])),
    ):
        actual = bitmaps.with_membership(
            numbers(spark, lookup_values), "n", bitmap, "is_member"
        )
        assert bag(actual) == bag((value, value in members) for value in lookup_values)


def test_bitmap_compresses_evenly_spaced_values_to_one_row_per_million(spark):
    for step in (1, 4):
        assert bitmaps.build_bitmap(spark.range(0, 2 << 20, step), "id").count() == 2


def test_applying_multiset_diff_reproduces_new_table(spark):
    old = numbers(spark, [1, 1, 1, 2, None, 4])
    new = numbers(spark, [1, None, None, 3, 3, 4])
    changes = multisets.multiset_diff(old, new)
    assert bag(changes) == bag([(1, -2), (2, -1), (None, 1), (3, 2)])
    assert bag(multisets.apply_multiset_diff(old, changes)) == bag(new)


def test_repeated_handles_any_repeat_count(spark):
    df = multisets.repeated(
        numbers(spark, [None, -1, 0, 1, 65_536, 200_000]), F.col("n")
    )
    assert bag(df.groupBy("n").count()) == bag((n, n) for n in (1, 65_536, 200_000))


def test_map_deduplication_ignores_key_order_and_preserves_nulls(spark):
    maps = [{"a": None, "b": 1}, {"b": 1, "a": None}, {"a": 0, "b": 1}, None]
    df = distinct_rows(
        make_df(spark, [(tags,) for tags in maps], "tags map<string,int>")
    )
    actual = [row.tags for row in df.collect()]
    assert len(actual) == 3 and all(tags in actual for tags in maps)
