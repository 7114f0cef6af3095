"""Tests for reverting a bad write."""

import pytest
from pyspark.sql import functions as F

from erstwhile import Retention
from erstwhile.errors import VersioningError
from erstwhile.operators import reads, repair, writes
from erstwhile.operators.versioning import disable_versioning, enable_versioning
from tests.support import ITEM_SCHEMA, bag, day, make_df, item_table, parts

INCIDENT_TIME = day(5)


@pytest.fixture
def start(spark):
    return item_table(
        spark, [(1, "a", 2), (2, None, 1), (3, "oops", 1)], [(1, "first", 1, 2)]
    )


@pytest.fixture
def damaged(start):
    return writes.update_all(start, {"name": "oops"}, INCIDENT_TIME)


def test_revert_keep_history_leaves_the_bad_write_auditable(start, damaged):
    repaired = repair.revert_keep_history(
        damaged, repair.state_before(damaged, INCIDENT_TIME), day(6)
    )
    assert parts(repaired)[0] == [(1, "a", 6), (2, None, 6), (3, "oops", 6)]
    assert {row.name for row in reads.as_of(repaired, INCIDENT_TIME).collect()} == {
        "oops"
    }
    assert repaired.history.count() == start.history.count() + 2 * start.current.count()


@pytest.mark.parametrize("after_a_first_repair", [False, True])
def test_revert_erase_history_restores_original_table(
    start, damaged, after_a_first_repair
):
    prior_versions = repair.versions_closed_by(damaged, INCIDENT_TIME)
    if after_a_first_repair:
        damaged = repair.revert_keep_history(damaged, prior_versions, day(6))
    with pytest.raises(VersioningError):
        repair.revert_erase_history(damaged, prior_versions, INCIDENT_TIME)
    erased = enable_versioning(
        repair.revert_erase_history(
            disable_versioning(damaged), prior_versions, INCIDENT_TIME
        )
    )
    assert parts(erased) == parts(start)


def test_erasure_is_blocked_by_later_history_and_skips_deleted_keys(damaged):
    for day_number in (6, 7):
        damaged = writes.update_where(
            damaged, {"name": "edit"}, F.col("id") == 1, day(day_number)
        )
    damaged = writes.delete_where(damaged, F.col("id") == 2, day(8))
    prior_versions = repair.versions_closed_by(damaged, INCIDENT_TIME)
    candidates = repair.find_erasure_candidates(damaged, prior_versions, INCIDENT_TIME)
    assert bag(candidates.select("id", "blocked")) == bag([(1, True), (3, False)])
    erased = repair.revert_erase_history(
        disable_versioning(damaged), prior_versions.filter("id > 1"), INCIDENT_TIME
    )
    assert [row for row in parts(erased)[1] if row[0] > 1] == [
        (2, None, 1, 5),
        (2, "oops", 5, 8),
    ]


def test_find_damaged_values_returns_only_values_changed_by_incident(damaged):
    prior_versions = repair.versions_closed_by(damaged, INCIDENT_TIME)
    fixes = repair.find_damaged_values(damaged, prior_versions, "name", "oops")
    assert bag(fixes) == bag([(1, "a"), (2, None)])
    repaired = writes.update_from(damaged, fixes, ["name"], day(6))
    assert repair.find_damaged_values(
        repaired, prior_versions, "name", "oops"
    ).isEmpty()


def test_deleted_since_returns_last_version_of_deleted_rows(spark):
    history = [(1, "a", 1, 2), (1, "b", 2, 5), (2, "early", 1, 4), (3, "live", 1, 6)]
    deleted = repair.deleted_since(
        item_table(spark, [(3, "again", 7)], history), INCIDENT_TIME
    )
    assert bag(deleted.select("id", "name")) == bag([(1, "b")])


def test_rollback_uses_the_fewest_writes(start, damaged):
    damaged = writes.delete_where(damaged, F.col("id") == 2, day(6))
    damaged = writes.insert(
        damaged, make_df(damaged.spark, [(4, "new")], ITEM_SCHEMA), day(6)
    )
    table, diff = repair.rollback(damaged, day(3), day(7))
    assert bag(diff) == bag([(1, "U", "a"), (2, "I", None), (4, "D", None)])
    assert bag(table.current.select("id", "name")) == bag(
        start.current.select("id", "name")
    )
    assert enable_versioning(table).versioned


def test_point_in_time_restore_drops_later_versions_and_disables_retention(
    start, damaged
):
    damaged = disable_versioning(damaged.with_spec(retention=Retention(9, "MONTH")))
    restored = enable_versioning(repair.restore_to_point_in_time(damaged, day(4)))
    assert parts(restored) == parts(start)
    assert restored.spec.retention == Retention(9, "MONTH", enabled=False)
