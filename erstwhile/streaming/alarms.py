"""Monitor a change stream for mass changes within one-minute windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, CHANGED_AT, DELETE, OP
from erstwhile.functions.time import MICROS_PER_MINUTE, floor_to, to_epoch_micros
from erstwhile.operators.feed import filter_valid_changes
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.rows import latest_per_key, union_all
from erstwhile.sources.layouts import Layout
from erstwhile.sources.store import Store
from erstwhile.streaming.sink import StoreSink

ALARMS = "alarms"
SEEN = "seen"
COUNTS = "tallies"

_COUNTS_SCHEMA = "minute bigint, count bigint, added bigint"
_ALARM_SCHEMA = """
    minute_start timestamp_ntz, changed_keys bigint, change_count bigint, delete_count bigint,
    first_change_at timestamp_ntz
"""


class MassChangeAlarmSink(StoreSink):
    """Maintains ``alarms``: the minutes in which at least ``min_keys`` distinct keys changed.

    Counts stay exact with arbitrarily late or duplicate changes, and low-volume minutes are cheap
    to process. Each batch appends a subset of its columns to ``seen``, and ``tallies`` holds a
    running row count per minute. Exact counts are recomputed from ``seen`` only for minutes that
    appear in the batch and whose running count reaches the alarm threshold.
    """

    def __init__(self, store: Store, key: Sequence[str], min_keys: int) -> None:
        super().__init__(store)
        self._key, self._min_keys = key, min_keys
        if not store.release:
            store.publish(
                {
                    ALARMS: self._blank(_ALARM_SCHEMA),
                    COUNTS: self._blank(_COUNTS_SCHEMA),
                }
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        minute = to_epoch_micros(floor_to(CHANGED_AT, MICROS_PER_MINUTE)).alias(
            "minute"
        )
        changes_df = filter_valid_changes(stream_df, self._key)
        return changes_df.select(minute, *self._key, CHANGE_SEQ, OP, CHANGED_AT)

    def absorb(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        store = self.store
        seen = store.extended(SEEN, batch_df)
        outputs = {
            SEEN: store.write(SEEN, seen, Layout(f"{store.path}/{SEEN}", ("minute",)))
        }
        dfs = [outputs[SEEN].newest().select("minute", F.lit(1).alias("added"))]
        dfs.append(store.read(COUNTS).drop("added"))
        count = F.sum(F.coalesce("added", "count")).alias("count")
        counts_df = (
            union_all(dfs).groupBy("minute").agg(count, F.count("added").alias("added"))
        )
        outputs[COUNTS] = store.write(COUNTS, counts_df)
        candidates_df = (
            outputs[COUNTS]
            .rows.filter("added > 0")
            .filter(F.col("count") >= self._min_keys)
        )
        min_minute, max_minute = candidates_df.agg(
            F.min("minute"), F.max("minute")
        ).first()
        if min_minute is not None:
            in_range_df = outputs[SEEN].rows.filter(
                F.col("minute").between(min_minute, max_minute)
            )
            recomputed_df = self._alarms(
                splittable_join(in_range_df, candidates_df, ["minute"], "left_semi")
            )
            alarms_df = store.read(ALARMS).unionByName(recomputed_df)
            outputs[ALARMS] = latest_per_key(
                alarms_df, ["minute_start"], ["change_count"]
            )
        store.publish(outputs, progress)

    def _alarms(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.distinct()
            .groupBy(floor_to(CHANGED_AT, MICROS_PER_MINUTE).alias("minute_start"))
            .agg(
                F.count_distinct(*self._key).alias("changed_keys"),
                F.count("*").alias("change_count"),
                F.count_if(F.col(OP) == DELETE).alias("delete_count"),
                F.min(CHANGED_AT).alias("first_change_at"),
            )
            .filter(F.col("changed_keys") >= self._min_keys)
        )
