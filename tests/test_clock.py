"""Test timestamp functions across session time zones. The invalid timestamps are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallywake.functions import clock
from tests.support import assert_rows_equal, at, create_df

TIME_ZONES = ["UTC", "America/New_York", "Asia/Kathmandu"]
TIMESTAMPS = [
    at(150, microseconds=1),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime.min,
    datetime.max,
]


@pytest.fixture(params=TIME_ZONES)
def zoned(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_epoch_conversions_ignore_session_time_zone(zoned):
    epoch_micros = clock.to_epoch_micros(col("t"))
    df = create_df(zoned, "t timestamp_ntz", [(ts,) for ts in TIMESTAMPS])
    assert_rows_equal(
        df.select(
            epoch_micros.alias("count"),
            clock.from_epoch_micros(epoch_micros).alias("back"),
        ),
        [(clock.to_micros(ts - datetime(1970, 1, 1)), ts) for ts in TIMESTAMPS],
    )


def test_literals_preserve_wall_clock_time(zoned):
    assert_rows_equal(
        zoned.range(1).select(*map(clock.time_literal, TIMESTAMPS)), [tuple(TIMESTAMPS)]
    )


@pytest.mark.parametrize("default_type", ["TIMESTAMP_LTZ", "TIMESTAMP_NTZ"])
def test_parses_only_valid_timestamps_with_utc_offset(zoned, default_type):
    zoned.conf.set("spark.sql.timestampType", default_type)
    valid_cases = {
        "2024-03-10T02:30:00Z": at(150),
        "2024-03-10T02:30:00.5Z": at(150, milliseconds=500),
        "2024-03-10T08:15:00.000001+05:45": at(150, microseconds=1),
        "2024-03-10T18:00:00+18:00": at(0),
        "2024-03-09T06:00:00-18:00": at(0),
        "2024-03-10T00:00:00-00:00": at(0),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10),
    }
    bad_dates = [
        "2023-02-29",
        "2024-13-01",
        "2024-3-10",
        "0000-01-01",
        " 2024-03-10",
        "٢٠٢٤-03-10",
    ]
    bad_times = [
        "24:00:00Z",
        "23:59:60Z",
        "02:30Z",
        "02:30:00",
        "02:30:00z",
        "02:30:00Z\n",
    ]
    bad_suffixes = [".Z", ".1234567Z", "+18:01", "+01:60", "+0100", "+01", " UTC"]
    invalid_cases = [
        *(f"{date}T02:30:00Z" for date in bad_dates),
        *(f"2024-03-10T{time}" for time in bad_times),
        *(f"2024-03-10T02:30:00{suffix}" for suffix in bad_suffixes),
        *("2024-03-10 02:30:00Z", "", "now", None),
    ]
    df = create_df(
        zoned, "text string", [(text,) for text in (*valid_cases, *invalid_cases)]
    )
    assert_rows_equal(
        df.withColumn("time", clock.parse_utc_time(col("text"))),
        [*valid_cases.items(), *((text, None) for text in invalid_cases)],
    )
