"""Test analyses on data volumes and distributions that the small job tables do not cover."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from erstwhile.analysis import anomalies, capacity, change_risk, population
from erstwhile.analysis.lineage import find_chain_roots
from erstwhile.functions.time import MonthRange, instant
from erstwhile.jobs.reports.models import change_risk_model
from erstwhile.sources.tables import read_versioned
from tests.job_checks import area_under_curve
from tests.support import bag, day, make_df, item_changes, item_table


def test_long_chains_resolve_to_root_and_cycles_resolve_to_null(spark):
    chain_rows = [(n, n - 1, n == 0) for n in range(70)]
    rootless_rows = [
        (100, 101, None),
        (101, 100, False),
        (102, 102, False),
        (103, 100, False),
    ]
    rootless_rows += [(104, None, False), (105, 999, False)]
    df = make_df(
        spark, chain_rows + rootless_rows, "id long, editor long, is_root boolean"
    )
    roots = find_chain_roots(df, "id", "editor", F.col("is_root"))
    assert bag(roots) == bag(
        [(n, 0, n) for n in range(70)] + [(r[0], None, None) for r in rootless_rows]
    )


def test_monthly_counts_span_multiple_bitmasks(spark):
    table = item_table(spark, [(7, "a", 1)], [(7, "a", 40, 3000), (8, "a", 1827, 1860)])
    decade = MonthRange(date(2020, 1, 1), date(2030, 1, 1))
    totals = population.compute_monthly_totals(table, "name", "id", decade)
    headcounts = {row.month_start: row["keys"] for row in totals.collect()}
    assert len(headcounts) == 121
    assert {month for month, key_count in headcounts.items() if key_count != 1} == {
        date(2025, 1, 1),
        date(2025, 2, 1),
    }


@pytest.fixture
def long_feed(spark):
    """Build a skewed change feed with 60,000 changes per day for ten days.

    Key -1 has about a third of the rows, key -2 has 1,200, and all other keys are unique.
    """
    return spark.range(600_000).selectExpr(
        "id AS change_seq",
        "CASE WHEN id % 500 = 1 THEN -2 WHEN id % 3 = 0 THEN -1 ELSE id END AS key",
        "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1 DAY * (id div 60000) AS received_at",
    )


def test_distinct_key_estimates_are_accurate_and_ignore_duplicates_and_order(long_feed):
    daily_estimates = sorted(
        capacity.estimate_daily_distinct_keys(long_feed, ["key"]).collect()
    )
    for day_number, row in enumerate(daily_estimates, start=1):
        assert row.change_count == 60_000
        assert row.day_keys == pytest.approx(39_922, rel=0.03)
        assert row.month_keys == pytest.approx(39_920 * day_number + 2, rel=0.03)
    duplicated_feed = long_feed.union(long_feed.filter("key < 90000")).repartition(
        5, "key"
    )
    assert (
        sorted(
            capacity.estimate_daily_distinct_keys(duplicated_feed, ["key"]).collect()
        )
        == daily_estimates
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(long_feed):
    hot_keys = capacity.find_monthly_hot_keys(long_feed, "key", 0.002).select(
        "key", "estimated_rows"
    )
    assert dict(hot_keys.collect()) == pytest.approx({-1: 199_600, -2: 1200}, abs=600)


def test_risk_model_does_not_leak_data_after_cutoff(spark, sample_dir):
    cutoff = datetime(2021, 2, 2)
    table = read_versioned(spark, sample_dir, "employee")
    is_open = F.col("valid_to") > instant(cutoff)
    versions_at_cutoff = table.versions().filter(F.col("valid_from") <= instant(cutoff))
    versions_at_cutoff = versions_at_cutoff.withColumns(
        {
            "is_current": is_open,
            "valid_to": F.when(is_open, table.spec.open_end).otherwise(
                F.col("valid_to")
            ),
        }
    )

    def train_and_score(source):
        model = change_risk.train(source, cutoff, timedelta(90))
        return dict(change_risk.score(source, model, cutoff).collect())

    assert train_and_score(table.with_versions(versions_at_cutoff)) == pytest.approx(
        train_and_score(table)
    )


def test_risk_model_outperforms_recent_change_baseline_on_future_outcomes(spark):
    rows = change_risk_model(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").collect()
    outcomes = [row.did_change for row in rows]
    baseline_auc = area_under_curve([row.recent_changes for row in rows], outcomes)
    assert area_under_curve([row.risk for row in rows], outcomes) > baseline_auc + 0.03
    assert sum(row.risk for row in rows) == pytest.approx(sum(outcomes), rel=0.15)


def test_bulk_update_without_transaction_id_ranks_as_top_anomaly(spark):
    table = item_table(spark, [(key, f"name {key}", 1) for key in range(150)])
    normal_updates = [(key, "U", 2 + key, key, f"new {key}") for key in range(150)]
    bulk_update = [(1000 + key, "U", 200, key, "the same") for key in range(150)]
    changes = item_changes(spark, normal_updates + bulk_update)
    changes = changes.withColumn(
        "txn_id", F.when(F.col("change_seq") < 1000, F.col("change_seq"))
    )
    profiles = anomalies.build_transaction_profiles(table, changes)
    scores = anomalies.score_transactions(profiles, anomalies.fit_baseline(profiles))
    ranking = sorted(anomalies.rank_transactions(scores).collect())
    assert len(ranking) == 151 and ranking[0][:4] == (1, None, day(200), 150)
