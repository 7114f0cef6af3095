"""Rank transactions by anomaly score.

Each transaction is profiled by counts that spike after an accidental write: a missing WHERE clause
updates or deletes many rows, sets many to the same value and produces no-op updates. Each feature
is modeled as a log-normal distribution fitted to all transactions. The score is the distance above
the baseline in standard deviations, so no labels or thresholds are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, CHANGED_AT, DELETE, OP, TXN_ID, VALID_FROM
from erstwhile.functions.logic import to_comparable
from erstwhile.operators.constraints import value_violation_reason
from erstwhile.operators.ordering import OrderedRows, total
from erstwhile.operators.rows import union_all
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable

ANOMALY_FEATURES = (
    "changed_keys",
    "deletes",
    "unchanged_updates",
    "same_value_updates",
    "invalid_rows",
)

# Without this floor, one occurrence of a rare feature would score higher than a full-table write.
_MIN_STDDEV = 0.5
_SCORE_DIGITS = 6
_TRANSACTION_COL = "_transaction"


def build_transaction_profiles(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Compute ``first_change_at`` and ``ANOMALY_FEATURES`` per transaction from valid changes.

    Changes with a null ``txn_id`` are grouped into transactions by timestamp.
    """
    fallback_key = F.when(F.col(TXN_ID).isNull(), F.col(CHANGED_AT)).alias(CHANGED_AT)
    writes = checkpoint(_with_old_and_new_hashes(table, changes))
    writes = writes.withColumn(_TRANSACTION_COL, F.struct(TXN_ID, fallback_key))
    old, new = F.col("_old"), F.col("_new")
    same_value_counts = (
        writes.select(
            _TRANSACTION_COL, old, F.posexplode(new).alias("_column", "_value")
        )
        .filter(F.col("_value") != F.get(old, "_column"))
        .groupBy(_TRANSACTION_COL, "_column", "_value")
        .count()
        .groupBy(_TRANSACTION_COL)
        .agg(F.max("count").alias("same_value_updates"))
    )
    profiles = writes.groupBy(_TRANSACTION_COL).agg(
        F.min(CHANGED_AT).alias("first_change_at"),
        F.count_distinct(*table.key).alias("changed_keys"),
        F.count_if(new.isNull()).alias("deletes"),
        F.count_if(new == old).alias("unchanged_updates"),
        F.count_if("_invalid").alias("invalid_rows"),
    )
    profiles = profiles.join(same_value_counts, _TRANSACTION_COL, "left").fillna(
        0, "same_value_updates"
    )
    return profiles.select(
        f"{_TRANSACTION_COL}.{TXN_ID}", "first_change_at", *ANOMALY_FEATURES
    )


def fit_baseline(profiles: DataFrame) -> DataFrame:
    """Return one row with the ``mean`` and stddev (``spread``) of each log-transformed feature."""

    def fit_feature(feature: str) -> Column:
        stddev = F.greatest(F.stddev_pop(F.log1p(feature)), F.lit(_MIN_STDDEV))
        return F.struct(
            F.avg(F.log1p(feature)).alias("mean"), stddev.alias("spread")
        ).alias(feature)

    return profiles.agg(*map(fit_feature, ANOMALY_FEATURES))


def score_transactions(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add each transaction's anomaly ``score`` and top contributing feature (``main_signal``)."""
    z_scores = {
        feature: F.greatest((F.log1p(feature) - F.lit(mean)) / stddev, F.lit(0.0))
        for feature, (mean, stddev) in model.first().asDict().items()
    }
    # Round so that ties do not depend on the floating-point summation order in the model.
    score = F.round(F.sqrt(sum(z**2 for z in z_scores.values())), _SCORE_DIGITS)
    contributions = [
        F.struct(z.alias("excess"), F.lit(name).alias("signal"))
        for name, z in z_scores.items()
    ]
    return profiles.withColumns(
        {"score": score, "main_signal": F.greatest(*contributions)["signal"]}
    )


def rank_transactions(scores: DataFrame) -> DataFrame:
    """Prepend a rank column, ``place``, ordered by score and then changed keys, both descending."""
    sort_keys = {
        "_by_score": -F.round(F.col("score") * 10**_SCORE_DIGITS).cast("long"),
        "_by_size": -F.col("changed_keys"),
    }
    ordered = OrderedRows.of(
        scores.withColumns(sort_keys), [], [*sort_keys, TXN_ID, "first_change_at"]
    )
    return ordered.through(place=total(F.lit(1))).rows.select("place", *scores.columns)


def _with_old_and_new_hashes(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add per-column hashes of their ``_old`` and ``_new`` values."""
    values = [
        to_comparable(F.col(n), table.schema[n].dataType) for n in table.data_columns
    ]
    hashes = F.array(*map(F.xxhash64, values))
    is_upsert = F.col(OP) != DELETE
    initial_state = table.current.withColumns(
        {CHANGED_AT: F.col(VALID_FROM), "_new": hashes}
    )
    is_invalid = is_upsert & value_violation_reason(table.spec).isNotNull()
    writes = changes.withColumns(
        {"_new": F.when(is_upsert, hashes), "_invalid": is_invalid}
    )
    dedup_aggs = {name: F.any_value(name) for name in (TXN_ID, "_new", "_invalid")}
    return (
        OrderedRows.grouped(
            union_all([initial_state, writes]),
            table.key,
            [CHANGED_AT, CHANGE_SEQ],
            **dedup_aggs,
        )
        .preceding(_old="_new")
        .rows.filter(F.col(CHANGE_SEQ).isNotNull())
    )
