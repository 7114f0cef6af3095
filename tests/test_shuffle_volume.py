"""Tests that backups and restores of wide rows shuffle mostly IDs, timestamps and hashes."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from erstwhile.backups import transactions
from erstwhile.operators import joins, multisets, sieves
from erstwhile.sources.workspace import materialize
from tests.support import bag, make_df, item_table, session_with_settings

ROWS, WIDTH = 1000, 4000
MAX_SHUFFLE_BYTES = ROWS * WIDTH / 5


@pytest.fixture(scope="module")
def session(spark):
    return session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def table(session):
    """Build a table of wide rows, all current since day 1."""
    empty = item_table(session)
    df = session.range(ROWS).withColumns(
        {
            "name": padded_id_column("old"),
            "valid_from": on(1),
            "valid_to": empty.spec.open_end,
        }
    )
    return empty.with_current(materialize(df))


@pytest.fixture(scope="module")
def feed(session):
    """Build a change feed that updates every row on day 2, with ten rows per transaction.

    The first transaction does not commit until day 9.
    """
    id_col = F.col("id")
    columns = {
        "change_seq": id_col,
        "op": F.lit("U"),
        "name": padded_id_column("new"),
        "changed_at": on(2),
    }
    columns["received_at"] = F.when(id_col == 0, on(9)).otherwise(on(2))
    return materialize(
        session.range(ROWS).withColumns(columns | {"txn_id": F.expr("id div 10")})
    )


def padded_id_column(padding):
    return F.rpad(F.col("id").cast("string"), WIDTH, padding)


def on(day_number):
    return F.expr(f"TIMESTAMP_NTZ '2020-01-{day_number:02d}'")


def shuffled_bytes(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    children = plan.children()
    return node_bytes + sum(
        shuffled_bytes(children.apply(n)) for n in range(children.size())
    )


@contextmanager
def shuffling_under(limit):
    """Assert that the block's checkpoints and collects shuffle under ``limit`` uncompressed bytes."""
    shuffle_sizes = []

    def track_shuffle_bytes(action):
        def wrapper(df):
            result = action(df)
            shuffle_sizes.append(
                shuffled_bytes(df._jdf.queryExecution().executedPlan())
            )
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect"):
            patch.setattr(
                DataFrame, name, track_shuffle_bytes(getattr(DataFrame, name))
            )
        yield
    assert 0 < sum(shuffle_sizes) < limit


def test_resolve_pending_changes_does_not_shuffle_payloads(table, feed):
    records = materialize(transactions.transaction_log(table, feed))
    with shuffling_under(MAX_SHUFFLE_BYTES):
        parts = transactions.resolve_pending_changes(
            None, records.filter(F.col("changed_at") < on(5)), ["id"]
        )
        ready, pending = (sorted(row.id for row in part.collect()) for part in parts)
    assert (pending, ready) == (list(range(10)), list(range(10, ROWS)))


def test_undo_pending_changes_does_not_shuffle_unaffected_versions(table, feed):
    updated = transactions.roll_forward(table, feed)
    pending = feed.filter("id = 3").withColumn("is_committed", F.lit(True))
    with shuffling_under(MAX_SHUFFLE_BYTES):
        versions = (
            transactions.undo_pending_changes(updated, pending).versions().collect()
        )
    assert bag(versions) == bag(updated.versions().filter("id != 3")) + bag(
        table.versions().filter("id = 3")
    )


@pytest.mark.parametrize("block_bits", [1, 19])
def test_resolve_pending_changes_is_exact_above_broadcast_limit(
    table, feed, monkeypatch, block_bits
):
    records = transactions.transaction_log(table, feed).filter(
        F.col("changed_at") < on(5)
    )
    expected = [
        bag(part)
        for part in transactions.resolve_pending_changes(None, records, ["id"])
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(sieves, "_BLOCK_BITS", block_bits)
    with shuffling_under(MAX_SHUFFLE_BYTES):
        assert [
            bag(part)
            for part in transactions.resolve_pending_changes(None, records, ["id"])
        ] == expected


def test_sparse_join_is_exact_with_saturated_bloom_filter(session, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(sieves, "_BLOCK_BITS", 1)
    left = make_df(
        session, [(key, 0) for key in (None, 3, *range(900))], "k int, l int"
    )
    right = make_df(
        session, [(key, 1) for key in (None, 3, *range(0, 900, 3))], "k long, r int"
    )
    assert bag(joins.sparse_join(left, right, ["k"])) == bag(
        left.join(right, "k", "left")
    )


def test_transaction_log_shuffles_only_duplicate_and_stale_changes(table, feed):
    stale = feed.filter("id = 5").withColumns(
        {"change_seq": F.lit(-1), "changed_at": on(1)}
    )
    unsequenced = feed.filter("id IN (6, 7)").withColumn("change_seq", F.lit(None))
    valid_changes = feed.union(unsequenced)
    raw_changes = valid_changes.union(stale).union(valid_changes.filter("id IN (4, 6)"))
    with shuffling_under(MAX_SHUFFLE_BYTES):
        records = transactions.transaction_log(table, raw_changes)
        assert bag(records.filter("op != 'C'").select(*feed.columns)) == bag(
            valid_changes
        )
    counts = transactions.get_commit_records(records).select("change_count")
    assert bag(counts) == bag([(12,)] + [(10,)] * 99)


@pytest.mark.parametrize(
    "touched, limit",
    [(10, MAX_SHUFFLE_BYTES), (ROWS, 2 * ROWS * WIDTH + MAX_SHUFFLE_BYTES)],
)
def test_roll_forward_shuffles_only_affected_rows_once(table, feed, touched, limit):
    with shuffling_under(limit):
        updated = transactions.roll_forward(table, feed.filter(F.col("id") < touched))
        versions = updated.versions().collect()
    before = [(key, "old", 1, key >= touched) for key in range(ROWS)]
    after = [(key, "new", 2, True) for key in range(touched)]
    actual = [
        (r.id, r.name.lstrip(str(r.id))[:3], r.valid_from.day, r.is_current)
        for r in versions
    ]
    assert bag(actual) == bag(before + after)


def test_multiset_diff_does_not_shuffle_unchanged_rows(table):
    old = table.current
    new = old.filter("id != 1").union(old.filter("id = 2"))
    with shuffling_under(MAX_SHUFFLE_BYTES):
        changes = multisets.multiset_diff(old, new).collect()
    assert bag((row.id, row[multisets.COPIES]) for row in changes) == bag(
        [(1, -1), (2, 1)]
    )


@pytest.mark.parametrize("block_bits", [1, 19])
def test_multiset_diff_is_exact_with_regions_and_saturated_bloom_filters(
    session, monkeypatch, block_bits
):
    monkeypatch.setattr(sieves, "_BLOCK_BITS", block_bits)
    before = [(n % 800, "x", None) for n in range(900)] + [(None, None, None)] * 3
    after = [
        (n, None, "x") if n < 400 and n % 3 else (n, "x", None) for n in range(800)
    ]
    old, new = (
        make_df(session, rows, "n int, a string, b string") for rows in (before, after)
    )
    changes = multisets.multiset_diff(old, new, [F.expr("n div 100")])
    expected = bag(after)
    expected.subtract(before)
    assert bag(changes) == bag(
        (*row, count_delta) for row, count_delta in expected.items() if count_delta
    )
    assert bag(multisets.apply_multiset_diff(old, changes)) == bag(after)


def test_apply_multiset_diff_does_not_shuffle_retained_or_deleted_rows(table):
    old = table.current.union(table.current.filter("id = 0"))
    deleted = table.current.filter("id % 2 = 0")
    added = deleted.withColumn("valid_from", on(2))
    deltas = ((deleted, -1), (added, 1))
    changes = DataFrame.union(
        *(df.withColumn(multisets.COPIES, F.lit(n)) for df, n in deltas)
    )
    with shuffling_under(MAX_SHUFFLE_BYTES):
        assert bag(multisets.apply_multiset_diff(old, changes)) == bag(old) - bag(
            deleted
        ) + bag(added)
