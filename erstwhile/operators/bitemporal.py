"""Bitemporal history: each version has a valid-time period and a transaction-time (known) period.

A late-arriving change corrects history by truncating the version it falls into, or by replacing the
change with the same timestamp. The corrected row is not overwritten; its known period is closed
instead, so any past query result can be reproduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import (
    CHANGE_SEQ,
    CHANGED_AT,
    DELETE,
    KNOWN_FROM,
    KNOWN_PERIOD,
    KNOWN_TO,
    OP,
    PERIOD,
    RECEIVED_AT,
    VALID_FROM,
    VALID_TO,
)
from erstwhile.functions.logic import structs_differ, first_matching_label
from erstwhile.functions.periods import has_duration
from erstwhile.functions.time import Instant, instant, is_closed
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.ordering import OrderedRows, running_max, running_min, total
from erstwhile.operators.rows import distinct_rows, union_all
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.workspace import checkpoint
from erstwhile.spec import TableSpec
from erstwhile.table import VersionedTable


def build_bitemporal_versions(
    changes: DataFrame, spec: TableSpec, data_columns: Sequence[str]
) -> DataFrame:
    """Build every version that the validated ``changes`` produced as they were received.

    Each row has the ``change_seq``, key and ``data_columns`` of the upsert that opened it, its
    valid period, and the known period ``[known_from, known_to)`` during which it was visible. Among
    changes with the same key and timestamp, the highest ``change_seq`` received so far wins.
    Duplicates are ignored, input order does not matter, and neither period is ever empty.
    """
    arrivals = changes.select(
        *spec.key,
        F.col(CHANGED_AT).alias(VALID_FROM),
        F.col(RECEIVED_AT).alias(KNOWN_FROM),
        CHANGE_SEQ,
    )
    # Revisions are monotonic per key and valid_from: change_seq only rises, valid_to only falls.
    events = checkpoint(union_all([arrivals, _find_successors(arrivals, spec.key)]))
    latest_seq = F.greatest(CHANGE_SEQ, "_change_before")
    previous_end = F.least("_end_before", spec.open_end)
    end = F.least(VALID_TO, previous_end)
    is_revision = ~latest_seq.eqNullSafe(F.col("_change_before")) | (end < previous_end)
    event_aggs = {CHANGE_SEQ: F.max(CHANGE_SEQ), VALID_TO: F.min(VALID_TO)}
    revisions = (
        OrderedRows.grouped(events, [*spec.key, VALID_FROM], [KNOWN_FROM], **event_aggs)
        .before(
            _change_before=running_max(CHANGE_SEQ), _end_before=running_min(VALID_TO)
        )
        .after(_next=running_min(F.when(is_revision, F.col(KNOWN_FROM))))
        .rows.filter(is_revision)
        .withColumns(
            {
                CHANGE_SEQ: latest_seq,
                VALID_TO: end,
                KNOWN_TO: F.least("_next", spec.open_end),
            }
        )
        .select(CHANGE_SEQ, *PERIOD, *KNOWN_PERIOD)
    )
    upsert_columns = [CHANGE_SEQ, *spec.key, *data_columns]
    upserts = distinct_rows(changes.filter(F.col(OP) != DELETE).select(*upsert_columns))
    versions = splittable_join(revisions.filter(has_duration()), upserts, [CHANGE_SEQ])
    return versions.select(*upsert_columns, *PERIOD, *KNOWN_PERIOD)


def as_known_at(versions: DataFrame, spec: TableSpec, as_of: Instant) -> VersionedTable:
    """Return the versioned table as known at ``as_of``. The result supports all period queries."""
    was_known = (F.col(KNOWN_FROM) <= instant(as_of)) & (
        F.col(KNOWN_TO) > instant(as_of)
    )
    snapshot = versions.filter(was_known).drop(CHANGE_SEQ, *KNOWN_PERIOD)
    has_ended = is_closed(VALID_TO)
    return VersionedTable(
        spec, *(Dataset.of(snapshot.filter(p)) for p in (~has_ended, has_ended))
    )


def find_restatements(
    versions: DataFrame, spec: TableSpec, closing_times: Sequence[Instant]
) -> DataFrame:
    """Find rows that have been corrected since being reported at any of the ``closing_times``.

    For each ``closing_at`` and key, compare the version ``reported`` at that time with the
    ``final`` version now known for it. Both are structs of ``change_seq`` and the data columns.
    ``restatement`` is ``added``, ``removed`` or ``changed``; unchanged rows are omitted.

    Each version is exploded only to the closing times in its valid period, so a single shuffle
    covers all of them.
    """
    data_schema = versions.drop(CHANGE_SEQ, *spec.key, *PERIOD, *KNOWN_PERIOD).schema

    def period_contains(period: Sequence[str], timestamp: Column) -> Column:
        return (F.col(period[0]) <= timestamp) & (timestamp < F.col(period[1]))

    def select_version(condition: Column) -> Column:
        return F.any_value(
            F.when(condition, F.struct(CHANGE_SEQ, *data_schema.names)), True
        )

    def extract_data(column: str) -> Column:
        return F.struct(
            *[F.col(column)[name].alias(name) for name in data_schema.names]
        )

    timestamps = F.array_distinct(
        F.array(*map(instant, closing_times)).cast("array<timestamp_ntz>")
    )
    closing_at = F.explode(F.filter(timestamps, lambda ts: period_contains(PERIOD, ts)))
    was_known = period_contains(KNOWN_PERIOD, F.col("closing_at"))
    is_known = F.col(KNOWN_TO) == spec.open_end
    restatement_types = {
        "added": F.col("reported").isNull(),
        "removed": F.col("final").isNull(),
        "changed": structs_differ(
            extract_data("reported"), extract_data("final"), data_schema
        ),
    }
    return (
        versions.withColumn("closing_at", closing_at)
        .filter(was_known | is_known)
        .groupBy("closing_at", *spec.key)
        .agg(
            select_version(was_known).alias("reported"),
            select_version(is_known).alias("final"),
        )
        .withColumn("restatement", first_matching_label(restatement_types))
        .dropna(subset="restatement")
    )


def _find_successors(arrivals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find each pair of a key's timestamps that were ever adjacent, and when that became known.

    Replaying the arrivals would process a key's rows sequentially. Instead, its timestamps are
    ranked and recursively bisected. Any two are separated by exactly one split, and the adjacent
    pair across a split is the running max on its left and the running min on its right, in arrival
    order. Each timestamp takes part in O(log n) splits, which are all processed in parallel.
    """
    row_count = total(F.lit(1))
    timestamps = OrderedRows.grouped(
        arrivals, key, [VALID_FROM], **{KNOWN_FROM: F.min(KNOWN_FROM)}
    )
    timestamps = checkpoint(
        timestamps.before(_rank=row_count).after(_later=row_count).rows
    )
    rank = F.zeroifnull("_rank")
    max_level = F.length(F.bin(rank + F.zeroifnull("_later"))) - 1
    segment_index = F.call_function("shiftright", rank, F.col("_level"))
    is_left = segment_index % 2 == 0
    splits = timestamps.withColumn(
        "_level", F.explode(F.sequence(F.lit(0), max_level))
    ).select(
        *key,
        "_level",
        F.shiftright(segment_index, 1).alias("_cut"),
        KNOWN_FROM,
        F.when(is_left, F.col(VALID_FROM)).alias(VALID_FROM),
        F.when(~is_left, F.col(VALID_FROM)).alias(VALID_TO),
    )
    running_aggs = {
        VALID_FROM: running_max(VALID_FROM),
        VALID_TO: running_min(VALID_TO),
    }
    group_aggs = {
        name: running.aggregate(name) for name, running in running_aggs.items()
    }
    by_split = OrderedRows.grouped(
        splits, [*key, "_level", "_cut"], [KNOWN_FROM], **group_aggs
    )
    pairs = by_split.through(**running_aggs).rows.dropna(subset=PERIOD)
    return pairs.groupBy(*key, *PERIOD).agg(F.min(KNOWN_FROM).alias(KNOWN_FROM))
