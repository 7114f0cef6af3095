"""Per-group counts, totals and averages over time for a versioned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.analysis.changes import get_distinct_versions
from erstwhile.columns import VALID_FROM, VALID_TO
from erstwhile.functions.time import (
    MICROS_PER_DAY,
    MonthRange,
    to_epoch_micros,
    micros_between,
    shift_timestamp,
)
from erstwhile.operators.intervals import merge_intervals
from erstwhile.operators.ordering import OrderedRows, total
from erstwhile.operators.rows import union_all
from erstwhile.sources.workspace import checkpoint
from erstwhile.table import VersionedTable

_MONTHS_PER_MASK = 60


def compute_monthly_totals(
    table: VersionedTable, group_col: str, amount_col: str, months: MonthRange
) -> DataFrame:
    """Count distinct active ``keys`` and sum ``amount_col`` as ``total`` per month start and group.

    Months in which a group is empty are zero-filled. Versions are pre-aggregated by month range
    before being exploded into months, so shuffle size does not grow with the number of months.
    """
    # A version is active at the start of each month from first_month to last_month, inclusive.
    first_month = F.greatest(
        months.number(_one_microsecond_before(VALID_FROM)) + 1, F.lit(0)
    )
    last_month = F.least(
        months.number(_one_microsecond_before(VALID_TO)), F.lit(len(months) - 1)
    )
    totals = (
        get_distinct_versions(table)
        .filter(first_month <= last_month)
        .groupBy(group_col, first_month.alias("_first"), last_month.alias("_last"))
        .agg(F.sum(amount_col).alias("total"))
        .withColumn("_month", F.explode(F.sequence("_first", "_last")))
    )
    ranges = table.versions().withColumns({"_first": first_month, "_last": last_month})
    key_counts = _count_keys_per_month(
        ranges.filter(F.col("_first") <= F.col("_last")), group_col, table.key
    )
    all_months = F.explode(F.sequence(F.lit(0), F.lit(len(months) - 1)))
    month_spine = (
        table.versions().select(group_col).distinct().withColumn("_month", all_months)
    )
    return (
        union_all([totals, key_counts, month_spine])
        .groupBy(months.start(F.col("_month")).alias("month_start"), group_col)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("keys", "total")
            ]
        )
    )


def compute_time_weighted_means(
    table: VersionedTable, group_col: str, amount_col: str, months: MonthRange
) -> DataFrame:
    """Compute ``row_days`` and the time-weighted ``mean`` amount per ``month_start`` and group.

    A version covers its whole month range except for a leading gap in the first month and a
    trailing gap in the last, so versions are pre-aggregated by range before being exploded into
    months. Sums of decimal amounts are exact, so they do not depend on how versions are split or
    ordered.
    """
    first_month = F.greatest(months.number(VALID_FROM), F.lit(0))
    last_month = F.least(
        months.number(_one_microsecond_before(VALID_TO)), F.lit(len(months) - 1)
    )

    def month_start(month_index: Column) -> Column:
        return months.start(month_index).cast("timestamp_ntz")

    def duration_micros(start: Column | str, end: Column | str) -> Column:
        return F.greatest(micros_between(start, end), F.lit(0)).cast("decimal(13,0)")

    leading_gap = duration_micros(month_start(first_month), VALID_FROM)
    trailing_gap = duration_micros(VALID_TO, month_start(last_month + 1))
    month = F.col("_month")

    def sum_by_range(value: Column) -> Column:
        parts = {
            "whole": value,
            "head": value * F.col("_head"),
            "tail": value * F.col("_tail"),
        }
        return F.struct(*[F.sum(part).alias(name) for name, part in parts.items()])

    def time_weighted_sum(sums: Column) -> Column:
        return F.sum(
            sums["whole"] * duration_micros(month_start(month), month_start(month + 1))
            - F.when(month == F.col("_first"), sums["head"]).otherwise(0)
            - F.when(month == F.col("_last"), sums["tail"]).otherwise(0)
        ).cast("double")

    active_micros = time_weighted_sum(F.col("_rows"))
    return (
        get_distinct_versions(table)
        .withColumns(
            {
                "_first": first_month,
                "_last": last_month,
                "_head": leading_gap,
                "_tail": trailing_gap,
            }
        )
        .groupBy(group_col, "_first", "_last")
        .agg(
            sum_by_range(F.lit(1)).alias("_rows"),
            sum_by_range(F.col(amount_col)).alias("_amounts"),
        )
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn("_month", F.explode(F.sequence("_first", "_last")))
        .groupBy(months.start(month).alias("month_start"), group_col)
        .agg(
            (active_micros / MICROS_PER_DAY).alias("row_days"),
            (time_weighted_sum(F.col("_amounts")) / active_micros).alias("mean"),
        )
    )


def compute_peak_key_counts(table: VersionedTable, group_col: str) -> DataFrame:
    """Return each group's ``peak`` count of concurrently active keys, first hit at ``peak_at``."""
    intervals = merge_intervals(table.versions(), [group_col, *table.key])
    deltas = checkpoint(
        intervals.select(
            group_col, F.posexplode(F.array(VALID_FROM, VALID_TO)).alias("_end", "_at")
        )
        .groupBy(group_col, "_at")
        .agg(F.sum(F.when(F.col("_end") == 1, -1).otherwise(1)).alias("_growth"))
    )
    highest_then_earliest = F.struct("_keys", -to_epoch_micros("_at"))
    return (
        OrderedRows.of(deltas, [group_col], ["_at"])
        .through(_keys=total("_growth"))
        .rows.groupBy(group_col)
        .agg(
            F.max("_keys").alias("peak"),
            F.max_by("_at", highest_then_earliest).alias("peak_at"),
        )
    )


def _one_microsecond_before(col_name: str) -> Column:
    return shift_timestamp(F.col(col_name), -1, "MICROSECOND")


def _count_keys_per_month(
    ranges: DataFrame, group_col: str, key_cols: list[str]
) -> DataFrame:
    """Compute partial counts of distinct ``keys`` per group and ``_month`` from month ranges.

    Each key's months are ORed into bitmasks, so a key with overlapping versions is counted once.
    """
    block_bounds = [
        F.floor(F.col(name) / _MONTHS_PER_MASK).cast("int")
        for name in ("_first", "_last")
    ]
    offset = F.col("_block") * _MONTHS_PER_MASK

    def month_bit(month: Column) -> Column:
        bit_index = F.least(
            F.greatest(month - offset, F.lit(0)), F.lit(_MONTHS_PER_MASK)
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    return (
        ranges.withColumn("_block", F.explode(F.sequence(*block_bounds)))
        .groupBy(group_col, *key_cols, "_block")
        .agg(
            F.bit_or(month_bit(F.col("_last") + 1) - month_bit(F.col("_first"))).alias(
                "_mask"
            )
        )
        .groupBy(group_col, "_block", "_mask")
        .agg(F.count("*").alias("keys"))
        .withColumn(
            "_month", F.explode(F.sequence(offset, offset + _MONTHS_PER_MASK - 1))
        )
        .filter(F.getbit("_mask", F.col("_month") - offset) == 1)
    )
