"""Test change feed processing against a sequential reference implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erstwhile.analysis.changes import change_log
from erstwhile.operators import feed
from erstwhile.operators.consistency import find_period_violations
from erstwhile.operators.constraints import refused
from erstwhile.operators.joins import MAX_BROADCAST_KEYS
from tests.support import (
    ITEM_SCHEMA,
    bag,
    day,
    make_df,
    item_changes,
    item_table,
    parts,
)

CURRENT = [(1, "one", 3), (2, "two", 1)]
HISTORY = [(1, "zero", 1, 3), (3, "three", 1, 4)]

write_strategy = st.tuples(
    st.sampled_from("IUD"), st.integers(1, 7), st.sampled_from([1, 1, 2, 3, 4])
)


def apply_changes_sequentially(changes, in_arrival_order):
    current = {key: (name, start) for key, name, start in CURRENT}
    history, late_seqs = list(HISTORY), []
    last_write_times = {1: 3, 2: 1, 3: 4}
    ordered_changes = (
        changes if in_arrival_order else sorted(changes, key=lambda change: change[2])
    )
    for seq, op, changed_at, key, name in ordered_changes:
        if changed_at < last_write_times.get(key, 0):
            late_seqs.append((seq,))
            continue
        last_write_times[key] = changed_at
        old_name, start = current.pop(key, (None, changed_at))
        if start < changed_at:
            history.append((key, old_name, start, changed_at))
        if op != "D":
            current[key] = (name, changed_at)
    return [(key, *row) for key, row in current.items()], history, late_seqs


@pytest.mark.parametrize("in_arrival_order", [False, True])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(drawn=st.lists(write_strategy, min_size=25, max_size=60))
def test_bulk_apply_matches_sequential_apply(strained_spark, in_arrival_order, drawn):
    changes = [(seq, *write, f"v{seq}") for seq, write in enumerate(drawn)]
    changes_df = item_changes(strained_spark, changes[::-1] + changes[:5])
    table = item_table(strained_spark, CURRENT, HISTORY)
    table, validated_df = feed.apply_changes(
        table, changes_df, in_arrival_order=in_arrival_order
    )
    current, history, late_seqs = apply_changes_sequentially(changes, in_arrival_order)
    assert list(map(bag, parts(table))) == [bag(current), bag(history)]
    assert bag(refused(validated_df).select("change_seq")) == bag(late_seqs)


def test_apply_batch_gives_same_result_with_and_without_key_broadcast(spark):
    table = item_table(spark, CURRENT, HISTORY)
    changes_df = item_changes(spark, [(1, "U", 5, 1, "b"), (2, "I", 2, 3, "late")])
    expected = (
        [(1, "b", 5), (2, "two", 1)],
        [HISTORY[0], (1, "one", 3, 5), HISTORY[1]],
    )
    for row_count in (2, MAX_BROADCAST_KEYS + 1):
        updated, _ = feed.apply_batch(
            table, changes_df, feed.get_last_history_writes(table), row_count
        )
        assert parts(updated) == expected


def test_change_at_version_start_creates_no_zero_length_version(spark):
    changes_df = item_changes(spark, [(1, "U", 3, 1, "b"), (2, "D", 1, 2, None)])
    table, _ = feed.apply_changes(item_table(spark, CURRENT, HISTORY), changes_df)
    assert parts(table) == ([(1, "b", 3)], HISTORY)
    assert find_period_violations(table).isEmpty()


def test_apply_changes_enforces_table_spec_unless_as_given(spark):
    table = item_table(spark, precision=0, not_null=("name",), max_length={"name": 3})
    changes = [(1, "I", 1.000001, 1, "a"), (2, "I", 1, 2, None), (3, "I", 1, 3, "long")]
    updated, validated_df = feed.apply_changes(table, item_changes(spark, changes))
    assert parts(updated) == ([(1, "a", 1)], [])
    assert bag(refused(validated_df).select("id", "reason")) == bag(
        [(2, "null_value"), (3, "too_long")]
    )
    updated, _ = feed.apply_changes(table, item_changes(spark, changes), as_given=True)
    assert parts(updated) == ([(1, "a", 1.000001), (2, None, 1), (3, "long", 1)], [])


def test_replaying_change_log_rebuilds_table(spark):
    table = item_table(spark, CURRENT, [*HISTORY, (3, "back", 6, 7), (3, None, 7, 9)])
    log_df = change_log(table).withColumn("change_seq", F.xxhash64("id", "changed_at"))
    assert parts(feed.apply_changes(item_table(spark), log_df)[0]) == parts(table)


def test_snapshots_order_changes_by_sequence_number_not_arrival_time(spark):
    changes = [(5, "U", 1, 1, "b"), (4, "U", 3, 1, "older"), (6, "D", 2, 2, None)]
    initial_df = make_df(spark, [(1, "a"), (2, "x")], ITEM_SCHEMA)
    snapshots = feed.build_received_snapshots(
        initial_df, item_changes(spark, changes), ["id"], map(day, (1, 2, 9))
    )
    assert bag(snapshots[day(1)]) == bag(initial_df)
    assert bag(snapshots[day(2)]) == bag([(1, "b"), (2, "x")])
    assert bag(snapshots[day(9)]) == bag([(1, "b")])
