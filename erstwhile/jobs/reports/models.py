"""Models trained on history and the change feed. Each is saved as the ``model`` dataset."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from erstwhile.analysis import anomalies, change_risk
from erstwhile.jobs.common import read_valid_employee_changes
from erstwhile.jobs.registry import job
from erstwhile.sources.store import Store
from erstwhile.sources.tables import read_versioned
from erstwhile.sources.workspace import checkpoint


@job
def change_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2021, 2, 2),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict which employee rows will change again soon, so stable rows can be archived first.

    Training and scoring use only data available at ``cutoff``. Each ``risk`` score is returned with
    the past year's ``recent_changes`` as a naive baseline and ``did_change`` as the actual outcome.
    """
    table = read_versioned(spark, data_dir, "employee")
    horizon = timedelta(horizon_days)
    store = Store(spark, output_dir)
    store.publish({"model": change_risk.train(table, cutoff, horizon)})
    scores_df = change_risk.score(table, store.read("model"), cutoff)

    year_before = cutoff - timedelta(365)
    actuals_df = (
        table.versions(year_before)
        .groupBy(*table.key)
        .agg(
            change_risk.count_changes_between(year_before, cutoff).alias(
                "recent_changes"
            ),
            (change_risk.count_changes_between(cutoff, cutoff + horizon) > 0).alias(
                "did_change"
            ),
        )
    )
    return actuals_df.join(scores_df, table.key)


@job
def suspicious_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank change feed transactions by how likely they are to be accidental and need repair.

    All transactions are scored and saved as the ``scores`` dataset. Returns each one with its rank,
    the timestamp needed to repair it and its most anomalous feature.
    """
    table = read_versioned(spark, data_dir, "employee")
    store = Store(spark, output_dir)
    changes_df = read_valid_employee_changes(spark, data_dir)
    profiles_df = checkpoint(anomalies.build_transaction_profiles(table, changes_df))
    model = store.write("model", anomalies.fit_baseline(profiles_df))
    store.publish(
        {
            "model": model,
            "scores": anomalies.score_transactions(profiles_df, model.rows),
        }
    )
    return anomalies.rank_transactions(store.read("scores"))
