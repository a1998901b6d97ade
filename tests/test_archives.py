"""Archive routing and month assembly on listings built by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.sources import archives, landing

ZIP = bytearray(b"PK\x03\x04")
NOW = dt.datetime(2026, 1, 1)

OBJECTS = [
    (1, "/lake/archives/2016-tripdata.zip", 10, NOW, ZIP),
    (2, "/lake/archives/2020-tripdata.zip", 10, NOW, ZIP),
    (3, "/lake/archives/202401-tripdata.zip", 10, NOW, ZIP),
    (4, "/lake/archives/202402-tripdata.zip", 10, NOW, bytearray(b"<Err")),
    (5, "/lake/archives/202403-tripdata.zip", 10, NOW, ZIP),
]
# (member_id, archive_id, container, member_path, is_dir, expected month, expected reason)
MEMBERS = [
    (10, 1, None, "1_January/a.csv", False, "201601", None),
    (11, 1, None, "2016-trips/2_February/deep/b.csv", False, "201602", None),
    (12, 1, None, "2016-trips/stray.csv", False, None, "stray_csv"),
    (13, 1, None, "stray.csv", False, None, "stray_csv"),
    (14, 1, None, "2016-trips/extra/3_March/c.csv", False, None, "unrecognised_folder"),
    (15, 1, None, "__MACOSX/1_January/._a.csv", False, None, "metadata"),
    (16, 1, None, "1_January/inner.zip", False, None, None),
    (17, 1, "1_January/inner.zip", "d.csv", False, None, "zip_in_month_folder"),
    (18, 1, None, "1_January/E.CSV", False, None, "not_csv"),
    (19, 1, None, "1_January/", True, None, None),
    (20, 2, None, "2020-trips/202001-trips.zip", False, None, None),
    (21, 2, "2020-trips/202001-trips.zip", "part_1.csv", False, "202001", None),
    (22, 2, "2020-trips/notes.zip", "x.csv", False, None, "unrecognised_zip"),
    (30, 3, None, "p_1.csv", False, "202401", None),
    (31, 3, None, "p_2.csv", False, "202401", None),
    (32, 3, None, "p_10.csv", False, "202401", None),
    (33, 3, None, "sub/.hidden.csv", False, None, "not_csv"),
    (40, 4, None, "202402-tripdata_1.csv", False, None, None),
    (50, 5, None, "README.txt", False, None, "not_csv"),
]


@pytest.fixture(scope="module")
def listing(spark):
    objects = spark.createDataFrame(
        OBJECTS, "archive_id bigint, object_path string, size_bytes bigint, modified_at timestamp, "
                 "head_bytes binary")
    members = spark.createDataFrame(
        [m[:5] + (0, 0, NOW, None) for m in MEMBERS],
        "member_id bigint, archive_id bigint, container string, member_path string, is_dir boolean, "
        "size_bytes bigint, compressed_bytes bigint, modified_at timestamp, crc32 bigint")
    return objects, members


def test_routing(listing):
    got = {r["member_id"]: (r["month_key"], r["skip_reason"])
           for r in archives.route_archive_members(*listing).collect()}
    for mid, _, _, _, is_dir, month, reason in MEMBERS:
        if is_dir or mid in (16, 20) or mid == 40:
            assert mid not in got
        else:
            assert got[mid] == (month, reason), mid


def test_members_listed_by_kind_of_archive(listing):
    yearly = {tuple(r) for r in archives.expand_yearly_archives(*listing).select("archive", "month_key", "member_id").collect()}
    assert yearly == {("2016-tripdata.zip", "201601", 10), ("2016-tripdata.zip", "201602", 11), ("2020-tripdata.zip", "202001", 21)}
    monthly = {tuple(r) for r in archives.expand_monthly_archives(*listing).select("archive", "month_key", "member_id").collect()}
    assert monthly == {("202401-tripdata.zip", "202401", m) for m in (30, 31, 32)}


def test_coverage(listing):
    cov = {r["archive"]: (r["status"], r["n_months"])
           for r in archives.archive_coverage(*listing, years=(2015, 2016),
                                              months=("202401", "202404")).collect()}
    assert cov["2016-tripdata.zip"] == ("loaded", 2)
    assert cov["2015-tripdata.zip"] == ("missing", 0)
    assert cov["202402-tripdata.zip"] == ("unreadable", 0)
    assert cov["202403-tripdata.zip"] == ("empty", 0)
    assert cov["202404-tripdata.zip"] == ("missing", 0)
    assert "2020-tripdata.zip" not in cov


def test_combine_orders_members_by_path(spark, listing):
    lines = spark.createDataFrame([
        (30, 0, bytearray(b"h1,h2")), (30, 1, bytearray(b"one,1")),
        (31, 0, bytearray(b"h1,h2")), (31, 5, bytearray(b"two,2")), (31, 9, bytearray(b"")),
        (32, 0, bytearray(b"h1,h2")), (32, 1, bytearray(b"ten,10")), (32, 1, bytearray(b"ten,10")),
    ], "member_id bigint, line_no bigint, line_bytes binary")
    recs = landing.combine_month_csvs(*listing, lines).orderBy("record_no").collect()
    assert [(r["record_no"], r["member_id"], r["fields"]) for r in recs] == [
        (0, 30, ["h1", "h2"]), (1, 30, ["one", "1"]), (2, 32, ["ten", "10"]),
        (3, 31, ["two", "2"]), (4, 31, []),
    ]


def test_record_numbers_span_tasks(spark, listing):
    rows = [(30, i * 7, bytearray(f"r{i}".encode())) for i in range(40)]
    rows += [(31, i, bytearray(b"x")) for i in (3, 3, 4, 9)]
    lines = spark.createDataFrame(rows, "member_id bigint, line_no bigint, line_bytes binary")
    routed = archives.routed_members(*listing)
    # No two neighbours are left together, so tasks begin inside files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = landing.numbered_lines(routed, lines)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = numbered.collect()
    got = sorted((r["record_no"], r["text"]) for r in rows if not r["is_header"])
    assert got == [*((i, f"r{i}") for i in range(1, 40)), (40, "x"), (41, "x")]
    assert sorted(r["text"] for r in rows if r["is_header"]) == ["r0", "x"]


def test_header_audit_and_malformed(spark, listing):
    current = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
               "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")
    swapped = current.replace("start_station_name,start_station_id", "start_station_id,start_station_name")
    lines = spark.createDataFrame([
        (30, 0, bytearray(b"\xef\xbb\xbf" + current.upper().encode() + b"\r")),
        (30, 1, bytearray(b"a,b,c")),
        (30, 2, bytearray(b"caf\xe9" + b",x" * 12)),
        (30, 3, bytearray(b"")),
        (30, 4, bytearray(",".join(["v"] * 13).encode())),
        (31, 0, bytearray(swapped.encode())),
    ], "member_id bigint, line_no bigint, line_bytes binary")
    audit = {r["member_id"] for r in landing.audit_headers(*listing, lines).collect()}
    assert audit == {31}
    bad = {r["line_no"]: r["problem"] for r in landing.malformed_landing_records(*listing, lines).collect()}
    assert bad == {1: "short", 2: "bad_utf8", 3: "empty"}
