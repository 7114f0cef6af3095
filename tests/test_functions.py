"""Test column expressions. The `strained_spark` session uses a time zone with daylight saving."""

import zlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erstwhile.functions import time
from erstwhile.functions.checksums import checksum, row_crc
from erstwhile.functions.json import string_array_sql
from erstwhile.functions.periods import retention_cutoff
from tests.support import OPEN_END, make_df

DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 500)


@pytest.fixture
def value_of(strained_spark):
    return lambda column: strained_spark.range(1).select(column).first()[0]


def test_timestamp_functions_ignore_session_time_zone(value_of):
    timestamp = time.instant(DST_GAP_TIMESTAMP)
    assert value_of(time.format_timestamp(timestamp)) == "2021-03-14 02:30:00.000500"
    assert value_of(time.to_epoch_micros(timestamp)) == 1_615_689_000_000_500
    assert value_of(time.floor_to(timestamp, time.MICROS_PER_MINUTE)) == datetime(
        2021, 3, 14, 2, 30
    )
    assert value_of(
        time.shift_timestamp(timestamp, -1, "DAY")
    ) == DST_GAP_TIMESTAMP - timedelta(days=1)


def test_timezone_aware_datetime_is_converted_to_utc(value_of):
    noon_utc_plus_2 = datetime(2021, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert value_of(time.instant(noon_utc_plus_2)) == datetime(2021, 1, 1, 10)


@pytest.mark.parametrize("precision, fraction", [(0, 0), (3, 999_000), (6, 999_999)])
def test_open_end_is_max_timestamp_for_precision(value_of, precision, fraction):
    assert value_of(time.open_end(precision)) == OPEN_END.replace(microsecond=fraction)


def test_truncate_rounds_down_before_unix_epoch(value_of):
    truncated = time.truncate(time.instant("1969-12-31 23:59:59.9995"), 3)
    assert value_of(truncated) == datetime(1969, 12, 31, 23, 59, 59, 999_000)


def test_parse_timestamp_is_strict_and_truncates_to_microseconds(spark):
    expected = {
        "2021-10-31 23:59:59.9999999": datetime(2021, 10, 31, 23, 59, 59, 999_999),
        "2021-10-31T01:02:03": datetime(2021, 10, 31, 1, 2, 3),
        "0001-01-01": datetime.min,
        **dict.fromkeys(
            ["2021-02-30", "2021-1-1", "2021-10-31\n", "2021-10-31 24:00:00", None]
        ),
    }
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", time.parse_timestamp("text")).collect()) == expected


def test_month_range_is_zero_indexed_from_start_month(value_of):
    months = time.MonthRange(date(2019, 11, 15), date(2020, 2, 1))
    assert len(months) == 4
    assert value_of(months.number(time.instant("2020-01-31"))) == 2
    assert value_of(months.start(3)) == date(2020, 2, 1)


@pytest.mark.parametrize(
    "period, unit, cutoff",
    [
        (9, "MONTH", datetime(2021, 2, 1)),
        (2, "WEEK", datetime(2021, 10, 18)),
        (0, "DAY", datetime(2021, 11, 1)),
        (-1, "DAY", None),
        (5, "INFINITE", None),
    ],
)
def test_retention_cutoff(value_of, period, unit, cutoff):
    assert (
        value_of(retention_cutoff("2021-11-01", F.lit(period), F.lit(unit))) == cutoff
    )


def test_large_retention_period_does_not_overflow(value_of):
    cutoff = retention_cutoff("2021-11-01", F.lit(2**31 - 1), F.lit("YEAR"))
    assert value_of(cutoff < time.instant(datetime.min))


def test_checksum_sums_crc_of_each_serialized_row(spark):
    rows = [("é", None, Decimal("1.50")), (None, "é", Decimal("0"))]
    df = make_df(spark, rows, "a string, b string, c decimal(10,2)")
    expected = zlib.crc32("é|<null>|1.50".encode()) + zlib.crc32(
        "<null>|é|0.00".encode()
    )
    assert df.agg(checksum(row_crc(df.schema))).first()[0] == expected
    assert df.limit(0).agg(checksum(row_crc(df.schema))).first()[0] == 0


def test_map_checksum_ignores_entry_order(spark):
    df = spark.sql("VALUES (map(1, 'a', 2, 'b')), (map(2, 'b', 1, 'a')), (map(1, 'a'))")
    assert df.select(row_crc(df.schema)).distinct().count() == 2


def test_json_field_must_be_string_array_in_well_formed_object(spark):
    # The invalid documents are synthetic test data.
    expected = {
        '{"tags": ["a", "\\u00e5", "a"]}': ["a", "å", "a"],
        '{"tags": []}': [],
        **dict.fromkeys(
            ['{"tags": ["a", 1]}', '{"tags": "a"}', '{"tags": ["a"]} x', '{"tags": [']
        ),
    }
    df = make_df(spark, [(text,) for text in expected], "doc string")
    assert (
        dict(df.selectExpr("doc", string_array_sql("doc", "tags")).collect())
        == expected
    )
