"""Tests that slicing skewed keys balances the data without changing window or fold results."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from erstwhile.operators.folding import fold_in_order
from erstwhile.operators.hot_keys import DEFAULT_SLICE_ROWS
from erstwhile.operators.ordering import OrderedRows, running_max, running_min, total
from erstwhile.operators.slicing import SLICE, Slices
from tests.support import bag, executed_plan, final_plan


def make_skewed_df(spark, row_count, hot_key="1"):
    """Build rows with a unique ``place`` and nullable ``value``; a third have key ``hot_key``."""
    return spark.range(row_count).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id div 4 + 2) AS key",
        "if(id % 2 = 0, id * id, -id) AS place",
        "nullif(hash(id) % 5, 0) AS value",
    )


def digest(state, row):
    return (state * 31 + row["place"] + 1009) % 1009


@pytest.mark.parametrize("keys, hot", [(["key"], "1"), (["key"], "NULL"), ([], "1")])
def test_sliced_windows_match_native_windows(strained_spark, keys, hot):
    df = make_skewed_df(strained_spark, 300, hot)
    ordered = OrderedRows.of(df, keys, ["place"])
    window = Window.partitionBy(*keys).orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    chained = ordered.before(a=running_max("value"), b=total("value")).through(
        c=total("b")
    )
    native = df.select(
        "*", F.max("value").over(preceding), F.sum("value").over(preceding).alias("b")
    )
    assert bag(chained.rows) == bag(native.select("*", F.sum("b").over(window)))
    assert bag(ordered.after(a=running_min("value")).rows) == bag(
        df.select("*", F.min("value").over(following))
    )
    assert bag(ordered.preceding(a="value").following(b="value").rows) == bag(
        df.select("*", F.lag("value").over(window), F.lead("value").over(window))
    )


def test_hot_key_is_split_into_balanced_slices(spark):
    df = make_skewed_df(spark, 900_000)
    slices = Slices.measure(df, ["key"], ["place"])
    max_slice_rows = (
        slices.assign(df).groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 2 * DEFAULT_SLICE_ROWS and not slices.crowded


def test_planning_scales_to_thousands_of_hot_keys_and_slice_boundaries(strained_spark):
    df = strained_spark.range(40_000).selectExpr("id div 20 AS key", "id AS place")
    start_time = time.monotonic()
    numbered = (
        OrderedRows.of(df, ["key"], ["place"]).through(number=total(F.lit(1))).rows
    )
    assert SLICE in executed_plan(numbered) and time.monotonic() - start_time < 90
    assert numbered.filter("number = place % 20 + 1").count() == 40_000


def test_duplicate_rows_are_aggregated_before_the_shuffle(spark):
    df = make_skewed_df(spark, 300_000).withColumn("place", F.lit(0))
    assert Slices.measure(df, ["key"], ["place"]).crowded
    counts = OrderedRows.grouped(
        df, ["key"], ["place"], copies=F.count("*")
    ).rows.filter("key = 1")
    plan = final_plan(counts)
    assert plan.index("Exchange") < plan.index("partial_count")
    assert counts.first().copies == 100_000


def test_without_hot_keys_grouping_and_windows_share_one_shuffle(spark):
    grouped = OrderedRows.grouped(
        make_skewed_df(spark, 300), ["key"], ["place"], value=F.max("value")
    )
    df = grouped.before(a=total("value")).following(b="value").rows
    assert final_plan(df).count("Exchange") == 1


def test_fold_propagates_state_across_slices(either_spark):
    df = make_skewed_df(either_spark, 900)
    expected, states = [], {}
    for row in df.orderBy("place").collect():
        states[row.key] = digest(states.get(row.key, 7), row)
        expected.append((row.place, states[row.key]))
    folded = fold_in_order(df, "key", ["place"], digest, F.lit(7).cast("long"))
    assert bag(folded.select("place", "state")) == bag(expected)
