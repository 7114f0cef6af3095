"""Test joins against nested-loop reference implementations and under key skew."""

import random

import pytest
from pyspark.sql import functions as F

from erstwhile.operators.joins import overlap_join, salted_join, splittable_join
from erstwhile.operators.temporal_joins import as_of_join
from tests.support import (
    ITEM_VERSION_SCHEMA,
    OPEN_END,
    bag,
    day,
    final_plan,
    make_df,
    session_with_settings,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MINUTE_OFFSET_SQL = "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1 MINUTE * "


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    keys = [1, 1, 1, 2, 2, None, None]
    left = make_df(
        strained_spark, [(keys[n % 7], n) for n in range(99)] + [(3, 0)], "k int, l int"
    )
    right = make_df(
        strained_spark, [(1, 1), (1, 2), (3, 3), (None, 4), (2**40, 5)], "k long, r int"
    )
    assert bag(salted_join(left, right, ["k"], how)) == bag(left.join(right, "k", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    session = session_with_settings(spark, NO_BROADCASTS | settings)
    left = session.range(0, 900_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, id) AS id"
    )
    joined_df = salted_join(left, session.range(900_000), ["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 120_000


def test_aqe_can_split_skewed_join_with_aggregate(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = session_with_settings(spark, NO_BROADCASTS | settings).range(
        0, 60_000, numPartitions=8
    )
    df = df.selectExpr("if(id % 3 = 0, 1, id) AS key", "xxhash64(id) AS value")
    key_counts_df = df.groupBy("key").count()
    assert "skew=true" not in final_plan(df.join(key_counts_df, "key"))
    assert "skew=true" in final_plan(splittable_join(df, key_counts_df, ["key"]))


def test_overlap_join_finds_each_pair_once(either_spark):
    rng = random.Random(1)

    def generate_intervals(ids):
        starts = [
            rng.randint(-1, 1) * rng.randint(0, 10 ** rng.randint(0, 9)) for _ in ids
        ]
        ends = [
            start + rng.randint(-1, 3) * 7 ** rng.randint(0, 11) for start in starts
        ]
        edge_cases = [
            (1, -1, -(2**63), 2**63 - 1),
            (1, -2, None, 5),
            (None, -3, 0, 5),
            (9, -4, -3, 3),
        ]
        return [
            (rng.choice([1, 1, 2]), *interval) for interval in zip(ids, starts, ends)
        ] + edge_cases

    left = generate_intervals(range(150))
    right = generate_intervals(range(150))
    joined_df = overlap_join(
        make_df(either_spark, left, "key int, l int, a long, b long"),
        make_df(either_spark, right, "key int, r int, c long, d long"),
        ["key"],
        (F.col("a"), F.col("b")),
        (F.col("c"), F.col("d")),
    )
    assert bag(joined_df.select("l", "r")) == bag(
        (left_row[1], right_row[1])
        for left_row in left
        for right_row in right
        if None not in left_row + right_row and left_row[0] == right_row[0]
        if max(min(left_row[2:]), min(right_row[2:]))
        <= min(max(left_row[2:]), max(right_row[2:]))
    )


def test_overlap_join_avoids_per_key_cartesian_product(spark):
    # A Cartesian product would require 40 billion comparisons.
    left = spark.range(200_000).selectExpr(
        "1 AS key", "id * 1000 AS a", "id * 1000 + 999 AS b"
    )
    right = left.selectExpr(
        "key", "a + 500 AS c", "if(a = 0, 1000000000000, b + 500) AS d"
    )
    joined_df = overlap_join(
        left, right, ["key"], (F.col("a"), F.col("b")), (F.col("c"), F.col("d"))
    )
    assert joined_df.count() == 200_000 + 2 * 199_999 - 1


def test_as_of_join_prefers_latest_start_among_overlapping_versions(either_spark):
    rng = random.Random(2)
    starts = [(rng.choice([1, 1, 2]), rng.randint(1, 300)) for _ in range(120)]
    versions = [
        (
            key,
            rng.choice("ab"),
            day(start),
            day(start + rng.choice([-1, 0, 1, 1, 2, 3, 25])),
        )
        for key, start in starts
    ] + [(2, "open", day(250), OPEN_END)]
    lookups = [(key, day(n)) for key in (1, 2, 3, None) for n in range(0, 330)] + [
        (1, None)
    ]

    def get_expected_version(key, at):
        active_versions = [
            (v[2], v[3], v[1])
            for v in versions
            if at and v[0] == key and v[2] <= at < v[3]
        ]
        return max(active_versions, default=None)

    lookups_df = make_df(either_spark, lookups, "id bigint, at timestamp_ntz")
    joined_df = as_of_join(
        lookups_df,
        make_df(either_spark, versions, ITEM_VERSION_SCHEMA),
        ["id"],
        "at",
        "found",
    )
    assert bag(joined_df) == bag(
        (key, at, get_expected_version(key, at)) for key, at in lookups
    )


def test_as_of_join_scales_linearly_with_nested_versions(spark):
    # Version n is valid from minute n to minute 40,000 - n; a naive range join would produce 400 million rows.
    versions_df = spark.range(20_000).selectExpr(
        "1 AS key",
        "id AS n",
        f"{MINUTE_OFFSET_SQL} id AS valid_from",
        f"{MINUTE_OFFSET_SQL} (40000 - id) AS valid_to",
    )
    lookups_df = spark.range(40_000).selectExpr(
        "1 AS key", "id AS minute", f"{MINUTE_OFFSET_SQL} id AS at"
    )
    joined_df = as_of_join(lookups_df, versions_df, ["key"], "at", "found")
    assert joined_df.filter("found.n = least(minute, 39999 - minute)").count() == 40_000
