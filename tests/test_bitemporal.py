"""Test bitemporal history against tables rebuilt from the changes received up to a given time."""

import random

from pyspark.sql import functions as F

from erstwhile.functions.time import instant
from erstwhile.operators.bitemporal import (
    as_known_at,
    build_bitemporal_versions,
    find_restatements,
)
from erstwhile.operators.feed import apply_changes
from erstwhile.sources.workspace import checkpoint
from tests.support import (
    ITEM_CHANGE_SCHEMA,
    OPEN_END,
    bag,
    day,
    make_df,
    item_table,
    parts,
)


def make_received_changes(spark, changes):
    rows = [
        (seq, op, day(change_day), key, name, day(received_day))
        for seq, op, change_day, key, name, received_day in changes
    ]
    return make_df(spark, rows, f"{ITEM_CHANGE_SCHEMA}, received_at timestamp_ntz")


def test_late_arriving_change_revises_overlapping_version(spark):
    feed = [(1, "I", 1, 1, "a", 1), (2, "D", 9, 1, None, 9), (3, "U", 5, 1, "late", 12)]
    feed += [feed[2], (4, "U", 5, 1, "corrected", 14)]
    versions = build_bitemporal_versions(
        make_received_changes(spark, feed), item_table(spark).spec, ["name"]
    )
    expected = [
        (1, "a", 1, None, 1, 9),
        (1, "a", 1, 9, 9, 12),
        (1, "a", 1, 5, 12, None),
        (3, "late", 5, 9, 12, 14),
        (4, "corrected", 5, 9, 14, None),
    ]
    assert bag(versions) == bag(
        (seq, 1, name, *(day(n) if n else OPEN_END for n in days))
        for seq, name, *days in expected
    )


def test_as_known_at_matches_table_rebuilt_from_received_changes(strained_spark):
    rng = random.Random(0)
    empty_table = item_table(strained_spark)
    feed = [
        (
            n,
            rng.choice("UUUD"),
            rng.randint(1, 90),
            rng.choice((1, 1, 2)),
            f"v{n}",
            received_day,
        )
        for n, received_day in enumerate(rng.choices(range(1, 30), k=200))
    ]
    changes = make_received_changes(strained_spark, feed)
    versions = checkpoint(
        build_bitemporal_versions(changes, empty_table.spec, ["name"])
    )
    for cutoff in map(day, (0, 3, 17, 29)):
        rebuilt_table, _ = apply_changes(
            empty_table, changes.filter(F.col("received_at") <= instant(cutoff))
        )
        assert parts(as_known_at(versions, empty_table.spec, cutoff)) == parts(
            rebuilt_table
        )


def test_restatements_include_only_late_changes_that_alter_period_end_state(spark):
    feed = [(key, "I", 1, key, "a", 1) for key in range(1, 6)]
    feed += [
        (6, "U", 10, 1, None, 11),
        (7, "D", 5, 2, None, 25),
        (8, "U", 5, 3, "a", 11),
    ]
    feed += [(9, "U", 5, 4, "just in time", 10), (10, "U", 21, 5, "afterwards", 30)]
    feed += [(11, "I", 15, 6, "new", 21)]
    spec = item_table(spark).spec
    versions = checkpoint(
        build_bitemporal_versions(make_received_changes(spark, feed), spec, ["name"])
    )
    assert bag(find_restatements(versions, spec, [day(10), day(20), day(10)])) == bag(
        [
            (day(10), 1, (1, "a"), (6, None), "changed"),
            (day(10), 2, (2, "a"), None, "removed"),
            (day(20), 2, (2, "a"), None, "removed"),
            (day(20), 6, None, (11, "new"), "added"),
        ]
    )
    assert find_restatements(versions, spec, []).isEmpty()
