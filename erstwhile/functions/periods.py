"""Predicates on a version's validity period ``[valid_from, valid_to)``.

Bounds may be literals or columns, so the same predicates work as filters on a single table and
as join conditions against a table of lookup times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erstwhile.columns import VALID_FROM, VALID_TO
from erstwhile.functions.time import Instant, instant, shift_timestamp

# Retention units, each mapped to a count large enough to span the supported timestamp range.
RETENTION_UNITS = {"DAY": 3_700_000, "WEEK": 530_000, "MONTH": 120_000, "YEAR": 10_000}


def has_duration() -> Column:
    """Match versions whose period is neither empty nor inverted."""
    return F.col(VALID_FROM) < F.col(VALID_TO)


def is_valid_at(at: Instant) -> Column:
    """Match versions valid at ``at`` (start inclusive, end exclusive)."""
    return alive_between(at, at)


def is_valid_just_before(at: Instant) -> Column:
    """Match versions valid immediately before ``at``, regardless of timestamp precision."""
    return (F.col(VALID_FROM) < instant(at)) & (F.col(VALID_TO) >= instant(at))


def alive_between(lower: Instant, upper: Instant) -> Column:
    """Match versions that overlap the range, including those starting exactly at ``upper``."""
    return (F.col(VALID_FROM) <= instant(upper)) & (F.col(VALID_TO) > instant(lower))


def alive_from_to(lower: Instant, upper: Instant) -> Column:
    """Match versions that overlap the range, excluding those starting exactly at ``upper``."""
    return (F.col(VALID_FROM) < instant(upper)) & (F.col(VALID_TO) > instant(lower))


def lies_within(lower: Instant, upper: Instant) -> Column:
    """Match versions that both start and end within the range, bounds inclusive."""
    return (F.col(VALID_FROM) >= instant(lower)) & (F.col(VALID_TO) <= instant(upper))


def retention_cutoff(now: Instant, period: Column, unit: Column) -> Column:
    """Return ``now`` minus the retention period; history that ended earlier has expired.

    Returns null, meaning nothing expires, for a null or negative period and for any unit other
    than DAY, WEEK, MONTH or YEAR.
    """
    cutoffs = [
        F.when(
            unit == name,
            shift_timestamp(now, -F.least(period, F.lit(max_period)), name),
        )
        for name, max_period in RETENTION_UNITS.items()
    ]
    return F.when(period >= 0, F.coalesce(*cutoffs))
