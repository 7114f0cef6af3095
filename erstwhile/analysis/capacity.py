"""Capacity planning estimates for backups, retention and history.

Each estimate uses a fixed-size, mergeable sketch or aggregate, so shuffle cost does not depend on
group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, RECEIVED_AT, VALID_FROM, VALID_TO
from erstwhile.functions.periods import has_duration
from erstwhile.functions.time import (
    MonthRange,
    trunc_to_date,
    is_closed,
    micros_between,
)

# A theta sketch of 2**15 hashes is exact up to that many keys and within about 0.6% beyond.
_THETA_LG_NOM_ENTRIES = 15

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# The count error of a frequent-items sketch tracking n items is below factor * total rows / n.
_FREQUENCY_ERROR_FACTOR = 3.5


def estimate_daily_distinct_keys(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact ``change_count`` and approximate distinct key counts per received date.

    ``day_keys`` is the daily count and ``month_keys`` the month-to-date count, including that day.
    """
    received_date = F.col(RECEIVED_AT).cast("date").alias("received_date")
    daily_sketches = (
        changes.select(CHANGE_SEQ, received_date, F.xxhash64(*key).alias("_key"))
        .distinct()
        .groupBy("received_date")
        .agg(
            F.count("*").alias("change_count"),
            F.theta_sketch_agg("_key", _THETA_LG_NOM_ENTRIES).alias("_sketch"),
        )
    )
    month_to_date = Window.partitionBy(F.trunc("received_date", "month")).orderBy(
        "received_date"
    )
    month_sketch = F.theta_union_agg("_sketch", _THETA_LG_NOM_ENTRIES).over(
        month_to_date
    )
    return daily_sketches.select(
        "received_date",
        "change_count",
        F.theta_sketch_estimate("_sketch").alias("day_keys"),
        F.theta_sketch_estimate(month_sketch).alias("month_keys"),
    )


def find_monthly_hot_keys(feed: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return keys with at least ``min_share`` of a month's rows, and their ``estimated_rows``.

    There are no false negatives, and keys with less than half that share are never returned.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(1 / threshold)
    max_tracked = math.ceil(_FREQUENCY_ERROR_FACTOR / (min_share - threshold))
    frequent_items = F.call_function(
        "approx_top_k", F.col(key), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        feed.filter(F.col(key).isNotNull())
        .groupBy(trunc_to_date(RECEIVED_AT, "month").alias("month_start"))
        .agg(frequent_items.alias("_frequent"), F.count("*").alias("month_rows"))
        .select(
            "month_start",
            F.inline("_frequent").alias(key, "estimated_rows"),
            "month_rows",
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("month_rows"))
    )


def estimate_lifetime_quantiles(
    history: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``version_count`` and approximate lifetime percentiles ``p<N>_micros`` per group."""
    lifetime = micros_between(VALID_FROM, VALID_TO)
    quantiles = F.percentile_approx(
        lifetime, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[i].alias(f"p{p}_micros") for i, p in enumerate(percentiles)
    ]
    closed_versions = history.filter(has_duration() & is_closed(VALID_TO))
    return closed_versions.groupBy(group_col).agg(
        F.count("*").alias("version_count"), *quantile_cols
    )


def forecast_growth(
    history: DataFrame, group_col: str, months: MonthRange, months_ahead: int
) -> DataFrame:
    """Fit a linear trend per group to the history row count at the end of each of ``months``.

    Returns ``present_rows``, the slope ``rows_per_month`` and ``forecast_rows``, projected
    ``months_ahead`` months out. Both least-squares sums are linear in the rows, so they are
    aggregated directly and the slope is exact apart from the final division.
    """
    n = len(months)
    if n < 2:
        raise ValueError("a line needs at least two months")
    # A row is excluded from this many of the n month-end counts and included in all later ones.
    months_absent = F.least(F.greatest(months.number(VALID_TO), F.lit(0)), F.lit(n))
    mean_size = F.sum(n - months_absent) / n
    slope = F.sum(months_absent * (n - months_absent)) / (n * (n * n - 1) / 6)
    return history.groupBy(group_col).agg(
        F.count_if(months_absent < n).alias("present_rows"),
        slope.alias("rows_per_month"),
        (mean_size + slope * ((n - 1) / 2 + months_ahead)).alias("forecast_rows"),
    )
