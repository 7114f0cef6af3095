"""Period consistency checks and history repair for versioned tables.

Every period must have a positive duration, current rows must end at the open end, history rows must
end before it, and versions of a key must not overlap. Gaps are allowed: they occur when a key is
deleted and later reinserted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import IS_CURRENT, PERIOD, REASON, VALID_FROM, VALID_TO
from erstwhile.functions.logic import (
    to_comparable,
    structs_differ,
    all_matching_labels,
    first_matching_label,
    holds,
)
from erstwhile.functions.periods import has_duration
from erstwhile.functions.time import Instant, instant
from erstwhile.operators.joins import salted_join
from erstwhile.operators.ordering import OrderedRows, running_max
from erstwhile.operators.rows import group_by_value, union_all
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable

# Reason codes for dropped history rows.
NO_DURATION = "no_duration"
TOO_RECENT = "too_recent"
REPEATED = "repeated"
RIVAL = "rival"


class RepairedHistory(NamedTuple):
    """Repair result: ``kept`` rows with a ``was_cut`` flag, ``dropped`` rows with a ``reason``."""

    kept: DataFrame
    dropped: DataFrame


def find_period_violations(table: VersionedTable) -> DataFrame:
    """Return one row per key, period and ``violation``, or no rows if the table is consistent."""
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    violations = all_matching_labels(
        {
            "empty": start == end,
            "backwards": start > end,
            "open_history": (F.col("history_rows") > 0) & (end >= table.spec.open_end),
            "closed_current": (F.col("current_rows") > 0)
            & (end != table.spec.open_end),
            "overlap": F.col("overlaps"),
        }
    )
    return _summarize_periods(table).select(
        *table.key, *PERIOD, F.explode(violations).alias("violation")
    )


def summarize_consistency(table: VersionedTable) -> DataFrame:
    """Count ``current_rows``, ``history_rows``, ``faulty_rows`` and ``overlapping_keys``."""

    def count_invalid(has_valid_end: Column, count_column: str) -> Column:
        return F.when(has_duration() & has_valid_end, 0).otherwise(F.col(count_column))

    invalid_current = count_invalid(
        F.col(VALID_TO) == table.spec.open_end, "current_rows"
    )
    invalid_history = count_invalid(
        F.col(VALID_TO) < table.spec.open_end, "history_rows"
    )
    metrics = {
        "current_rows": F.sum("current_rows"),
        "history_rows": F.sum("history_rows"),
        "faulty_rows": F.sum(invalid_current + invalid_history),
        "overlapping_keys": F.max(F.col("overlaps").cast("int")),
    }
    by_key = (
        _summarize_periods(table)
        .groupBy(*table.key)
        .agg(*[agg.alias(name) for name, agg in metrics.items()])
    )
    return by_key.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    )


def repair_history(table: VersionedTable, now: Instant) -> RepairedHistory:
    """Drop or truncate history rows so that no period is empty, open-ended or overlapping.

    History must end by the start of the key's current row, or by ``now`` if it has none. Among rows
    with the same start, the longest is kept, and each kept row is truncated where the next begins.
    Identical dropped rows may be collapsed into one, with their count in ``dropped_rows``.
    """
    key = table.key
    version_key = [*table.key, VALID_FROM]
    row = F.struct(VALID_TO, *table.data_columns).alias("_row")
    candidates = table.history.filter(has_duration()).select(*version_key, row)
    # Cutoff rows have a null valid_from, so they sort before the key's history rows.
    cutoffs = table.current.select(*key, F.col(VALID_FROM).alias("_limit"))
    row_type = candidates.schema["_row"].dataType
    longest_row = F.max_by("_row", to_comparable(F.col("_row"), row_type))
    dedup_aggs = {
        "_best": longest_row,
        "_rivals": F.count("*"),
        "_limit": F.max("_limit"),
    }
    deduplicated = checkpoint(
        OrderedRows.grouped(
            union_all([cutoffs, candidates]), key, [VALID_FROM], **dedup_aggs
        )
        .following(_next_start=VALID_FROM)
        .before(_limit=running_max("_limit"))
        .rows.withColumn("_limit", F.coalesce("_limit", instant(now)))
    )

    before_cutoff = F.col(VALID_FROM) < F.col("_limit")
    new_end = F.least(VALID_TO, "_limit", "_next_start")
    kept = (
        deduplicated.filter(before_cutoff)
        .select("*", "_best.*")
        .withColumns({"was_cut": new_end < F.col(VALID_TO), VALID_TO: new_end})
        .select(*table.schema.names, "was_cut")
    )

    groups_with_drops = deduplicated.filter(~before_cutoff | (F.col("_rivals") > 1))
    is_conflict = structs_differ(F.col("_row"), F.col("_best"), row_type)
    reason = first_matching_label(
        {TOO_RECENT: ~before_cutoff, RIVAL: is_conflict, REPEATED: F.lit(True)}
    )
    drop_candidates = salted_join(
        candidates, groups_with_drops, version_key
    ).withColumn(REASON, reason)
    drop_counts = (
        group_by_value(
            drop_candidates, [*version_key, "_row", REASON], F.count("*").alias("count")
        )
        .withColumn(
            "dropped_rows", F.col("count") - (F.col(REASON) == REPEATED).cast("int")
        )
        .filter(F.col("dropped_rows") > 0)
        .select("*", "_row.*")
    )
    empty_periods = table.history.filter(~has_duration())
    empty_periods = empty_periods.withColumns(
        {REASON: F.lit(NO_DURATION), "dropped_rows": F.lit(1)}
    )
    dropped = union_all([empty_periods, drop_counts]).select(
        *table.schema.names, REASON, "dropped_rows"
    )
    return RepairedHistory(kept, dropped)


def _summarize_periods(table: VersionedTable) -> DataFrame:
    """Return each distinct key and period with its row counts and an ``overlaps`` flag."""
    periods = OrderedRows.grouped(
        table.versions(),
        table.key,
        PERIOD,
        current_rows=F.count_if(IS_CURRENT),
        history_rows=F.count_if(~F.col(IS_CURRENT)),
    ).before(_reach=running_max(VALID_TO))
    is_duplicate = F.col("current_rows") + F.col("history_rows") > 1
    overlaps_previous = holds(F.col("_reach") > F.col(VALID_FROM))
    return periods.rows.withColumn(
        "overlaps", has_duration() & (is_duplicate | overlaps_previous)
    )
