"""Backfilling history with late-arriving changes that a regular merge cannot apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import (
    CHANGE_SEQ,
    CHANGED_AT,
    DELETE,
    OP,
    PERIOD,
    VALID_FROM,
    VALID_TO,
)
from erstwhile.operators import feed
from erstwhile.operators.joins import salted_join, splittable_join
from erstwhile.operators.ordering import OrderedRows, running_min
from erstwhile.operators.rows import union_all
from erstwhile.sources.workspace import checkpoint, materialize
from erstwhile.table import VersionedTable

ORIGIN = "origin"
KEPT, CUT, ADDED = "kept", "cut", "added"


def find_late_changes(table: VersionedTable, changes_df: DataFrame) -> DataFrame:
    """Return valid changes that predate their key's current row or, if it has none, its deletion."""
    current_starts_df = table.current.select(*table.key, VALID_FROM)
    cutoff = F.coalesce(F.max(VALID_FROM), F.max(CHANGED_AT)).alias("_limit")
    cutoffs_df = (
        union_all([current_starts_df, feed.get_last_history_writes(table)])
        .groupBy(*table.key)
        .agg(cutoff)
    )
    valid_df = table.conformed(changes_df).filter(feed.invalid(table.spec).isNull())
    late_df = salted_join(valid_df, cutoffs_df, table.key).filter(
        F.col(CHANGED_AT) < F.col("_limit")
    )
    return late_df.drop("_limit")


def splice_history(table: VersionedTable, late_df: DataFrame) -> DataFrame:
    """Return history with the output of ``find_late_changes`` applied, and each row's ``origin``.

    An existing row is truncated at the first late change in its period (``cut``), and dropped if
    that leaves the period empty; other rows are ``kept``. Each late upsert is ``added`` as a version
    that ends at the key's next event, so consistent periods stay consistent. If a key has several
    changes with the same timestamp, the last to arrive is used.
    """
    table.require_versioning("edit history", on=False)
    keys = table.key
    change_struct = F.struct(OP, *table.data_columns).alias("_change")
    affected_df = splittable_join(
        table.versions(), late_df.select(*keys).distinct(), keys, "left_semi"
    )
    bounds_df = affected_df.select(*keys, F.explode(F.array(*PERIOD)).alias(CHANGED_AT))
    events_df = materialize(
        union_all(
            [bounds_df, late_df.select(*keys, CHANGED_AT, CHANGE_SEQ, change_struct)]
        )
    )
    late_change_at = F.when(F.col("_change").isNotNull(), F.col(CHANGED_AT))
    timeline_df = checkpoint(
        OrderedRows.grouped(
            events_df, keys, [CHANGED_AT], _change=F.max_by("_change", CHANGE_SEQ)
        )
        .after(_next=running_min(CHANGED_AT), _cut_at=running_min(late_change_at))
        .rows.withColumn("_cut_at", F.coalesce(late_change_at, "_cut_at"))
        .filter(F.col("_cut_at").isNotNull())
        .withColumnRenamed(CHANGED_AT, VALID_FROM)
    )

    truncations_df = timeline_df.select(*keys, VALID_FROM, "_cut_at")
    is_truncated = F.coalesce(F.col("_cut_at") < F.col(VALID_TO), F.lit(False))
    existing_df = (
        salted_join(table.history, truncations_df, [*keys, VALID_FROM], "left")
        .filter(~is_truncated | (F.col("_cut_at") > F.col(VALID_FROM)))
        .withColumn(ORIGIN, F.when(is_truncated, CUT).otherwise(KEPT))
        .withColumn(VALID_TO, F.least(VALID_TO, "_cut_at"))
    )
    added_df = timeline_df.filter(F.col("_change")[OP] != DELETE).select(
        *keys,
        "_change.*",
        VALID_FROM,
        F.col("_next").alias(VALID_TO),
        F.lit(ADDED).alias(ORIGIN),
    )
    return union_all(
        df.select(*table.schema.names, ORIGIN) for df in (existing_df, added_df)
    )
