"""Helpers for instants, which are UTC timestamps stored as ``timestamp_ntz``.

Several Spark time functions (``date_format``, ``date_trunc``, ``unix_micros``) convert through
the session time zone and shift timestamps that fall in its daylight-saving gap. The expressions
here avoid that conversion, so results do not depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from erstwhile.functions.logic import as_column

Instant = datetime | str | Column

MAX_PRECISION = 6
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"
_TIMESTAMP_TEMPLATE = "0000-00-00 00:00:00.000000"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,7})?)?\z"
)


def to_utc(value: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a naive UTC ``datetime``, treating naive input as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time, evaluated once so all rows in a write share a timestamp."""
    return to_utc(datetime.now(UTC))


def instant(value: Instant) -> Column:
    """Convert a datetime or ISO string to a literal; return a ``Column`` unchanged."""
    if isinstance(value, Column):
        return value
    return F.lit(to_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def open_end(precision: int = MAX_PRECISION) -> Column:
    """Return the end sentinel for current rows: the maximum timestamp at ``precision`` digits."""
    return truncate(instant(datetime.max), precision)


def is_closed(valid_to: Column | str) -> Column:
    """Check whether ``valid_to`` is an actual end time, not an open end of any precision."""
    return as_column(valid_to) < instant(datetime(9999, 1, 1))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_ONE_MICROSECOND)
    )


def to_epoch_micros(ts: Column | str) -> Column:
    """Convert ``ts`` to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), ts)


def to_timestamp_ntz(ts: Column | str) -> Column:
    """Convert a Spark ``timestamp`` to the equivalent UTC ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_ONE_MICROSECOND) * F.unix_micros(ts)


def floor_to(ts: Column | str, unit_micros: int) -> Column:
    """Round ``ts`` down to a multiple of ``unit_micros``."""
    if unit_micros == 1:
        return as_column(ts)
    return as_column(ts) - F.expr(_ONE_MICROSECOND) * F.pmod(
        to_epoch_micros(ts), F.lit(unit_micros)
    )


def truncate(ts: Column | str, precision: int) -> Column:
    """Truncate ``ts`` to ``precision`` fractional digits."""
    return floor_to(ts, 10 ** (MAX_PRECISION - precision))


def shift_timestamp(ts: Instant, amount: int | Column, unit: str) -> Column:
    """Shift ``ts`` by a signed number of calendar units, from MICROSECOND to YEAR."""
    return F.timestamp_add(unit, F.lit(amount), instant(ts))


def trunc_to_date(ts: Column | str, grain: str) -> Column:
    """Return the first day of the ``"month"`` or ``"year"`` containing ``ts``."""
    return F.trunc(as_column(ts).cast("date"), grain)


def format_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, so year 9999 does not overflow in pandas."""
    return F.overlay(F.lit(_TIMESTAMP_TEMPLATE), as_column(ts).cast("string"), 1)


def parse_timestamp(text: Column | str, precision: int = MAX_PRECISION) -> Column:
    """Parse a date with an optional time of up to seven fractional digits; null if invalid.

    Digits beyond ``precision`` are truncated. The regex rejects input that Spark's lenient cast
    would accept: time zones, partial dates, single-digit fields and surrounding whitespace.
    """
    text = as_column(text)
    return truncate(
        F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")),
        precision,
    )


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months from ``first`` to ``last``, indexed from 0."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the months end ({self.last}) before they begin ({self.first})"
            )

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def number(self, ts: Column | str) -> Column:
        """Return the index of the month containing ``ts``, which may be outside the range."""
        day = as_column(ts).cast("date")
        return (F.year(day) - self.first.year) * 12 + F.month(day) - self.first.month

    def start(self, index: Column | int) -> Column:
        """Return the first day of the month at ``index``."""
        return F.add_months(
            F.lit(self.first.replace(day=1).isoformat()).cast("date"), index
        )
