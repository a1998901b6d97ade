"""Stored tables under several writers, and landed lines that are kept exactly."""

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.schemas import CURRENT_CSV_COLUMNS, CURRENT_RAW_SCHEMA, LEGACY_RAW_SCHEMA
from tripmart.sources import archives, bronze, landing
from tripmart.sources.tables import Lakehouse

ZIP, NOW = bytearray(b"PK\x03\x04"), dt.datetime(2026, 1, 1)
HEADER = ",".join(CURRENT_CSV_COLUMNS)


@pytest.fixture
def lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))


@pytest.fixture(scope="module")
def listing(spark):
    months = ["202401", "202402"]
    objects = spark.createDataFrame(
        [(i, f"/lake/archives/{m}-tripdata.zip", 10, NOW, ZIP) for i, m in enumerate(months)],
        "archive_id bigint, object_path string, size_bytes bigint, modified_at timestamp, head_bytes binary")
    members = spark.createDataFrame(
        [(i, i, None, "trips.csv", False, 0, 0, NOW, None) for i in range(2)],
        "member_id bigint, archive_id bigint, container string, member_path string, is_dir boolean, "
        "size_bytes bigint, compressed_bytes bigint, modified_at timestamp, crc32 bigint")
    return objects, members


def lines_of(spark, *files):
    rows = [(i, n, bytearray(line.encode())) for i, lines in enumerate(files) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "member_id bigint, line_no bigint, line_bytes binary")


def test_results_outlive_later_builds(spark, lake):
    first = lake.overwrite(spark.range(3), "builds_test", "t")
    second = lake.overwrite(spark.range(5), "builds_test", "t")
    assert (first.count(), second.count(), spark.table("builds_test.t").count()) == (3, 5, 5)
    assert len(lake.unused_folders("builds_test", "t")) == 1


def test_loads_side_by_side(spark, lake):
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: lake.put_load(spark.range(n + 1).withColumn(f"c{n % 2}", F.lit(n)), "side_test", "t", f"l{n}"), range(6)))
    table = spark.table("side_test.t")
    assert table.count() == 21 and set(table.columns) == {"id", "c0", "c1"}
    assert lake.read("side_test", "t", ["l2"]).count() == 3


def test_jobs_side_by_side(spark, root_tiny):
    day = dt.datetime(2026, 6, 9, tzinfo=dt.timezone.utc)
    with ThreadPoolExecutor(3) as pool:
        built = [pool.submit(f, spark, root_tiny, *more) for f, *more in (
            (jobs.silver_trips,), (jobs.quality_report,), (jobs.daily_refresh, day))]
        silver, quality, refreshed = [x.result() for x in built]
    jobs.silver_trips(spark, root_tiny)
    assert silver.count() > 0 and quality.count() == refreshed.count() == 40


def test_landed_lines_are_kept_exactly(spark, lake, listing):
    # Made-up lines: a return inside a record, blanks, quotes, a repeated header, an empty line.
    odd = ['r1,a\rb,"x, ""y"""', "   ", "", HEADER, "r2" + ",v" * 20 + "\r"]
    lines = lines_of(spark, [HEADER, *odd])
    bronze.write_landing(landing.numbered_lines(archives.routed_members(*listing), lines), lake, part_records=2)
    landed = bronze.scan_landed(lake, "months", "current").drop("source_file")
    scanned = landing.scan_raw_csv(*listing, lines).drop("month_key", "record_no")
    rows = sorted(map(tuple, landed.collect()), key=str)
    assert rows == sorted(map(tuple, scanned.collect()), key=str) and len(rows) == 4
    assert ("r1", "a\rb", 'x, "y"', *[None] * 10) in rows and ("   ", *[None] * 12) in rows
    # In the order of their names, the part files are the month's CSV.
    files = spark.read.text(lake.parts("landing", "months")["202401"], lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("f"), F.monotonically_increasing_id().alias("n")).orderBy("f", "n")
    assert [r["value"] for r in files.collect()] == [HEADER, *odd[:-1], odd[-1][:-1]]


def test_landing_again_replaces_the_month(spark, lake, listing):
    for files in (([HEADER, "a", "b", "c"], [HEADER, "d"]), ([HEADER, "e"],)):
        numbered = landing.numbered_lines(archives.routed_members(*listing), lines_of(spark, *files))
        bronze.write_landing(numbered, lake, part_records=1)
    assert {r["ride_id"] for r in bronze.scan_landed(lake, "months", "current").collect()} == {"d", "e"}


def test_no_task_holds_a_whole_file(spark, lake, listing):
    lines = lines_of(spark, [HEADER, *map(str, range(400))])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = landing.numbered_lines(archives.routed_members(*listing), lines)
        bronze.write_landing(numbered, lake, part_records=100)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    path = lake.parts("landing", "months")["202401"]
    sizes = spark.read.text(path).groupBy("part").count().collect()
    assert sorted(r["count"] for r in sizes) == [1, 100, 100, 100, 100]


def test_added_columns(spark, lake, listing):
    # The first month adds two columns; an empty name, a known one and a repeated one add none.
    first = [HEADER + ', Dock Code ,,ride_id,dock code,"fee"', ",".join(["v"] * 13 + ["d1", "x", "x", "x", ""]), "short"]
    second = [HEADER + ",fee", ",".join(["v"] * 13 + ["5"])]
    numbered = landing.numbered_lines(archives.routed_members(*listing), lines_of(spark, first, second))
    bronze.write_landing(numbered, lake, "wide")
    known = {"legacy": spark.createDataFrame([], LEGACY_RAW_SCHEMA),
             "current": spark.createDataFrame([("old", *[None] * 15)], CURRENT_RAW_SCHEMA)}
    filled = {(r["schema_era"], r["column_name"]): r["filled"]
              for r in bronze.load_with_added_columns(lake, known, "wide", NOW, "wide_test").collect()}
    assert len(filled) == 18 + 16 + 2
    assert [filled["current", c] for c in ("ride_id", "dock code", "fee", "schema_era")] == [4, 1, 1, 3]
    assert spark.table("wide_test.trips_raw_current").filter("fee = '5'").count() == 1
