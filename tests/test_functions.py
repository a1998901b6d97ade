import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions import (
    duration_seconds,
    parse_timestamp_any,
    parse_timestamp_iso,
    parse_timestamp_millis,
    recode_rider_type,
    safe_bigint,
    safe_double,
    synthetic_ride_id,
)
from tripmart.functions.text import (
    expected_header_tokens,
    normalize_header_tokens,
    split_csv_fields,
)
from tripmart.schemas import LEGACY_CSV_COLUMNS
from tripmart.sources.archives import month_key


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


# Each form a month can be named in, and near misses.
MONTH_CASES = [
    ("2_February", "2017", "201702"), ("02_February", "2017", "201702"),
    ("11 - November", "2015", "201511"), ("4_October", "2017", "201710"),
    ("6_Jnue", "2019", "201906"), ("202211-trips_3", "2022", "202211"),
    ("notes", "2017", None), ("October", "2017", None),
]


def test_month_key(spark):
    df = spark.createDataFrame(MONTH_CASES, "name string, year string, want string")
    for r in df.select("want", month_key("name", "year").alias("got")).collect():
        assert r["got"] == r["want"]


@pytest.mark.parametrize("text,want", [
    ("2019-01-05 08:00:00.1230", dt.datetime(2019, 1, 5, 8, 0, 0, 123000)),
    ("2019-01-05 08:30:00", dt.datetime(2019, 1, 5, 8, 30)),
    ("1/5/2019 09:00:00", dt.datetime(2019, 1, 5, 9)),
    ("1/5/2019 23:50", dt.datetime(2019, 1, 5, 23, 50)),
    ("3/4/2015 5:06:07", None),
    ("2019-01-05 08:00:00.123456", None),
    (" 1/5/2019 9:00", None),
    ("2019-02-30 08:00:00", None),
    ("bad", None),
])
def test_parse_timestamp_any(spark, text, want):
    assert one(spark, parse_timestamp_any, text) == want


@pytest.mark.parametrize("text,want", [
    ("2024-01-10 08:00:00.000", dt.datetime(2024, 1, 10, 8)),
    ("2024-01-10 08:00:00.5", dt.datetime(2024, 1, 10, 8, 0, 0, 500000)),
    ("2024-01-10 08:00:00", None),
    ("2024-01-10 08:00:00.123456", None),
])
def test_parse_timestamp_millis(spark, text, want):
    assert one(spark, parse_timestamp_millis, text) == want


@pytest.mark.parametrize("text,want", [
    ("2026-06-01T02:13:45.218734+00:00", dt.datetime(2026, 6, 1, 2, 13, 45, 218734)),
    ("2024-01-10T08:00:00+05:30", dt.datetime(2024, 1, 10, 2, 30)),
    ("2024-01-10 08:00:00", dt.datetime(2024, 1, 10, 8)),
    (" 2024-01-10 08:00:00.5 ", dt.datetime(2024, 1, 10, 8, 0, 0, 500000)),
    ("2024-01-10", dt.datetime(2024, 1, 10)),
    ("2024-01-10 08:00", None),
    ("2024-01-10 08:00:00.1234567", None),
    ("2024-1-10 08:00:00", None),
    ("bad", None),
])
def test_parse_timestamp_iso(spark, text, want):
    assert one(spark, parse_timestamp_iso, text) == want


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame([("2024-01-10 09:00:00.900", "2024-01-10 09:00:01.100"),
                                ("2024-01-10 09:00:00", "2024-01-10 08:59:00"),
                                ("bad", "2024-01-10 09:00:00")], "s string, e string")
    assert [r["d"] for r in df.select(duration_seconds("s", "e").alias("d")).collect()] == [1, -60, None]


@pytest.mark.parametrize("text,as_bigint,as_double", [
    ("12", 12, 12.0), ("12.0", None, 12.0), (" 12 ", 12, 12.0), ("-7", -7, -7.0),
    ("1e3", None, 1000.0), ("n/a", None, None), ("", None, None), ("NaN", None, None),
    ("Infinity", None, None), ("1d", None, None), ("99999999999999999999", None, 1e20),
])
def test_safe_numeric_cast(spark, text, as_bigint, as_double):
    assert one(spark, safe_bigint, text) == as_bigint
    assert one(spark, safe_double, text) == as_double


def test_recode_rider_type(spark):
    df = spark.createDataFrame([("Subscriber",), ("Customer",), ("subscriber",), ("Dependent",), (None,)],
                               "u string")
    got = [r["r"] for r in df.select(recode_rider_type("u").alias("r")).collect()]
    assert got == ["member", "casual", "subscriber", "dependent", None]


def test_synthetic_ride_id_collides_and_nulls(spark):
    df = spark.createDataFrame([("1451", "11/1/2015 0:01"), ("14511", "1/1/2015 0:01"), (None, "x")],
                               "b string, s string")
    got = [r["id"] for r in df.select(synthetic_ride_id("b", "s").alias("id")).collect()]
    assert got[0] == got[1] == "legacy145111/1/2015 0:01"
    assert got[2] is None


@pytest.mark.parametrize("line,fields", [
    ('a,b,c', ["a", "b", "c"]),
    ('a,,c,', ["a", "", "c", ""]),
    ('1,"Dovecote Ct, Iverly Pl",x', ["1", "Dovecote Ct, Iverly Pl", "x"]),
    ('1,"Yewdale Pier ""Lot A""",2', ["1", 'Yewdale Pier "Lot A"', "2"]),
    ('', []),
    ('only', ["only"]),
])
def test_split_csv_fields(spark, line, fields):
    assert one(spark, split_csv_fields, line) == fields


def test_normalize_header(spark):
    line = ('"Trip Duration","Start Time",Stop_Time , start station id')
    assert one(spark, normalize_header_tokens, line) == ["tripduration", "starttime", "stoptime",
                                                          "startstationid"]
    assert expected_header_tokens(LEGACY_CSV_COLUMNS)[3] == "startstationid"
