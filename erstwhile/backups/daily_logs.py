"""Split a long change feed into daily log backups in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, RECEIVED_AT
from erstwhile.operators.rows import distinct_rows

LOG_COLUMNS = ("log_date", "copy_only")
COPY_ONLY_HOUR = 12


def build_daily_log_records(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and emit each once per log containing it, rebalanced by log for writing.

    Each day has a copy-only log at noon and a regular log at midnight. The copy-only log does not
    advance the chain, so the regular log also includes the morning's changes.
    """
    records = distinct_rows(changes).select("*", _log_date(), _explode_copy_only())
    return records.filter(_is_morning() | ~F.col("copy_only")).hint(
        "rebalance", *LOG_COLUMNS
    )


def build_daily_log_manifest(changes: DataFrame) -> DataFrame:
    """Return ``row_count``, ``first_seq`` and ``last_seq`` for both daily logs, even if empty."""
    half_day_stats = (
        changes.select(CHANGE_SEQ, RECEIVED_AT)
        .distinct()
        .groupBy(_log_date(), _is_morning().alias("is_morning"))
        .agg(
            F.count("*").alias("rows"),
            F.min(CHANGE_SEQ).alias("first"),
            F.max(CHANGE_SEQ).alias("last"),
        )
    )
    is_in_log = F.col("is_morning") | ~F.col("copy_only")
    return (
        half_day_stats.select("*", _explode_copy_only())
        .groupBy(*LOG_COLUMNS)
        .agg(
            F.sum(F.when(is_in_log, F.col("rows")).otherwise(0)).alias("row_count"),
            F.min(F.when(is_in_log, F.col("first"))).alias("first_seq"),
            F.max(F.when(is_in_log, F.col("last"))).alias("last_seq"),
        )
    )


def _log_date() -> Column:
    return F.col(RECEIVED_AT).cast("date").alias("log_date")


def _explode_copy_only() -> Column:
    return F.explode(F.lit([False, True])).alias("copy_only")


def _is_morning() -> Column:
    return F.hour(RECEIVED_AT) < COPY_ONLY_HOUR
