"""Predict which rows will change soon from their change history.

The model is a logistic regression on a row's change frequency and age. A bulk write, such as an
annual pay rise, says little about an individual row, so additional features weight each change by
the inverse size of its write. A bulk write can also inflate the positive rate of a whole training
horizon, so each horizon gets its own intercept and the final model uses the median.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import starmap
from statistics import median

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, VALID_FROM, VALID_TO
from erstwhile.functions.periods import is_valid_at
from erstwhile.functions.time import instant
from erstwhile.operators.joins import salted_join
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable

# Lookback windows for the change count features, in days before the cutoff.
LOOKBACK_DAYS = (365, 730)

# Number of consecutive horizons used for training. The last one ends at the cutoff.
TRAINING_HORIZONS = 3

_NUM_FEATURES = 2 * len(LOOKBACK_DAYS) + 1
_REGULARIZATION = 0.001


def count_changes_between(
    start: datetime, end: datetime, weight: Column | int = 1
) -> Column:
    """Return an aggregate for the weighted count of versions closed in ``(start, end]``."""
    in_range = (F.col(VALID_TO) > instant(start)) & (F.col(VALID_TO) <= instant(end))
    return F.sum(F.when(~F.col(IS_CURRENT) & in_range, weight).otherwise(0))


def train(table: VersionedTable, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Fit the model on data as of ``cutoff`` and return one row of ``intercept`` and ``weights``."""
    cutoffs = [cutoff - horizon * n for n in range(1, TRAINING_HORIZONS + 1)]
    examples = _examples(table, cutoffs, horizon).select("counts", "label", "horizon")

    # Add one synthetic example per class so the fit is defined even with little or no history.
    label = F.col("id").cast("double")
    smoothing = table.spark.range(2).select(
        F.array_repeat(label, _NUM_FEATURES), label, F.lit(0)
    )
    # Collapse identical examples into weighted rows so each solver iteration scans less data.
    weighted_examples = checkpoint(
        examples.union(smoothing).groupBy(*examples.columns).count()
    )
    horizon_one_hot = [
        (F.col("horizon") == n).cast("double") for n in range(TRAINING_HORIZONS)
    ]
    features = F.concat(
        F.transform("counts", lambda count: F.log1p(count)), F.array(*horizon_one_hot)
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=1e-4
    )
    model = regression.fit(
        weighted_examples.withColumn("features", array_to_vector(features))
    )
    weights = model.coefficients.toArray().tolist()
    return table.spark.range(1).select(
        F.lit(model.intercept + median(weights[_NUM_FEATURES:])).alias("intercept"),
        F.lit(weights[:_NUM_FEATURES]).alias("weights"),
    )


def score(table: VersionedTable, model: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the change ``risk`` of each key active at ``cutoff``, using data as of that time."""
    intercept, weights = model.select("intercept", "weights").first()
    terms = (weight * F.log1p(F.col("counts")[i]) for i, weight in enumerate(weights))
    risk = 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    return _examples(table, [cutoff], timedelta()).select(
        *table.key, risk.alias("risk")
    )


def _examples(
    table: VersionedTable, cutoffs: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    """Build one example per cutoff and active key.

    The features (``counts``) cover the period up to the cutoff, and ``label`` the horizon after it.
    """

    def build_example(horizon_index: int, cutoff: datetime) -> Column:
        window_starts = [cutoff - timedelta(days) for days in LOOKBACK_DAYS]
        change_counts = [
            count_changes_between(start, cutoff) for start in window_starts
        ]
        weighted_counts = [
            F.round(count_changes_between(start, cutoff, F.col("_share")), 1)
            for start in window_starts
        ]
        age = F.datediff(instant(cutoff).cast("date"), F.min(VALID_FROM).cast("date"))
        return F.struct(
            F.bool_or(is_valid_at(cutoff)).alias("alive"),
            F.array(
                *change_counts,
                *weighted_counts,
                F.least(age, F.lit(max(LOOKBACK_DAYS))),
            ).alias("counts"),
            (count_changes_between(cutoff, cutoff + horizon) > 0)
            .cast("double")
            .alias("label"),
            F.lit(horizon_index).alias("horizon"),
        )

    versions = table.versions().filter(
        F.col(VALID_FROM) <= instant(max(cutoffs) + horizon)
    )
    write_weights = versions.groupBy(VALID_TO).agg((1 / F.count("*")).alias("_share"))
    return (
        salted_join(versions, write_weights, [VALID_TO])
        .groupBy(*table.key)
        .agg(F.array(*starmap(build_example, enumerate(cutoffs))).alias("_examples"))
        .select(*table.key, F.inline("_examples"))
        .filter("alive")
    )
