"""Loads, streams and reports on small tables with results worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.functions.text import drop_final_cr, split_csv_fields
from tripmart.functions.timestamps import parse_timestamp_any
from tripmart.plans import analysis, demand
from tripmart.plans.conform import conform_current
from tripmart.schemas import CURRENT_RAW_SCHEMA
from tripmart.sources.tables import Lakehouse
from tripmart.streaming.silver_merge import SilverMerge
from tripmart.streaming.station_hour import StationHourStream

T1, T2 = "2026-06-01T00:00:00+00:00", "2026-06-02T00:00:00+00:00"


def ride(name, ingested, lat="40.75"):
    return (name, "classic_bike", "2024-01-10 08:00:00.000", "2024-01-10 08:10:00.000", "Alpha", "A", "Beta",
            "B", lat, "-73.99", "40.75", "-73.99", "member", "f/202401.csv", ingested, "current")


def trip(ride_id, start, end, begin, seconds):
    return (ride_id, start, start, end, end, dt.datetime.fromisoformat(begin), seconds, True, False)


TRIPS = ("ride_id string, start_station_id string, start_station_name string, end_station_id string, "
         "end_station_name string, started_at timestamp, trip_duration_seconds bigint, "
         "is_complete_trip boolean, is_over24hour_trip boolean")


def test_long_quoted_field_and_final_return(spark):
    line = 'a,"' + "x" * 100_000 + ', ""y""",b'
    row = spark.createDataFrame([(line, "end\r\r")], "v string, w string").select(
        split_csv_fields("v").alias("fields"), drop_final_cr("w").alias("w")).first()
    assert [len(x) for x in row["fields"]] == [1, 100_005, 1]
    assert row["w"] == "end\r"


@pytest.mark.parametrize("text", ["001/5/2019 09:00:00", "1/5/2019 009:00"])
def test_too_many_digits_do_not_parse(spark, text):
    assert spark.createDataFrame([(text,)], "v string").select(parse_timestamp_any("v")).first()[0] is None


def test_loads_survive_later_ones_and_repeat(spark, root_tiny):
    day = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    first = jobs.landing_to_bronze(spark, root_tiny, day)
    size = first.count()
    second = jobs.landing_to_bronze(spark, root_tiny, day + dt.timedelta(days=1))
    assert size > 0 and first.count() == size == second.count()
    again = jobs.landing_to_bronze(spark, root_tiny, day)
    assert again.count() == size
    counts = jobs._lake(spark, root_tiny).read("ops", "raw_loads").where("era = 'current' AND run_time LIKE '2026-06-0%'").collect()
    assert [r["n_rows"] for r in counts] == [size, size]


def test_refresh_counts_existing_raw_tables(spark, root_tiny):
    day = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)
    jobs.landing_to_bronze(spark, root_tiny, day)
    jobs.daily_refresh(spark, root_tiny, day + dt.timedelta(days=1))
    stored = jobs._lake(spark, root_tiny).read("silver", "silver_trips")
    assert stored.count() >= jobs.silver_trips(spark, root_tiny).count()


def test_ride_alone_in_its_bucket_can_go(spark):
    # Made-up copies: the newer one starts outside the service area.
    folder = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    merge = SilverMerge(Lakehouse(spark, os.path.join(folder, "lake")), "alone_test", n_buckets=4)
    for rows in ([ride("r1", T1)], [ride("r1", T2, lat="45.5")]):
        spark.createDataFrame(rows, CURRENT_RAW_SCHEMA).write.mode("append").parquet(f"{folder}/raw")
        merge.take("current", f"{folder}/raw", CURRENT_RAW_SCHEMA)
    assert merge.read().count() == 0


def test_station_hours_after_a_stop(spark):
    folder = tempfile.mkdtemp(prefix="hours-", dir="/tmp")
    stream = StationHourStream(Lakehouse(spark, os.path.join(folder, "lake")), "hours_test")
    batches = [[ride("r1", T1), ride("r2", T1)], [ride("r1", T2, lat="45.5"), ride("r3", T2)]]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, CURRENT_RAW_SCHEMA).write.mode("append").parquet(f"{folder}/raw")
        stream.take(f"{folder}/raw")
        # The same batch comes again, as after a stop before its offsets were stored.
        stream.merge.add(conform_current(spark.createDataFrame(rows, CURRENT_RAW_SCHEMA)), f"current-{n}")
        stream.count_changes(f"current-{n}")
        assert [r["trip_count"] for r in stream.read().collect()] == [2]


def test_names_lead_to_the_latest_build(spark):
    folder = tempfile.mkdtemp(prefix="names-", dir="/tmp")
    Lakehouse(spark, f"{folder}/a").overwrite(spark.range(1), "names_test", "t")
    Lakehouse(spark, f"{folder}/b").overwrite(spark.range(2).withColumn("more", F.lit(1)), "names_test", "t")
    assert spark.table("names_test.t").columns == ["id", "more"]
    assert spark.table("names_test.t").count() == 2


def test_demand_slow_trips_and_alerts(spark):
    # 2024-01-01 is a Monday; station A departs on two of three Mondays.
    trips = spark.createDataFrame([
        trip("a", "A", "B", "2024-01-01 08:10:00", 100), trip("b", "A", "B", "2024-01-01 08:50:00", 110),
        trip("c", "A", "B", "2024-01-15 08:00:00", 301), trip("d", "A", "B", "2024-01-02 08:00:00", 100)], TRIPS)
    rows = {(r["weekday"], r["hour"]): (r["departures"], r["days"], r["avg_departures"])
            for r in demand.hourly_demand_profile(trips).collect()}
    assert rows == {(1, 8): (3, 3, 1.0), (2, 8): (1, 2, 0.5)}
    slow = demand.route_duration_outliers(trips).collect()
    assert [(r["ride_id"], r["typical_duration_seconds"], r["route_trips"]) for r in slow] == [("c", 100, 4)]
    flow = spark.createDataFrame(
        [("A", "n", dt.date(2024, 1, d), n) for d, n in ((1, 2), (2, 1), (3, 4), (4, 0), (5, 1), (7, 1))],
        "station_id string, station_name string, activity_date date, net_flow bigint")
    alert = demand.station_daily_balance_alerts(flow).collect()
    assert [(r["first_day"].day, r["last_day"].day, r["days"], r["bikes_lost"]) for r in alert] == [(1, 3, 3, 7)]


def test_a_reload_repeats_rows_where_they_are(spark):
    times = [("f", "1", "2024-01-01T00:00:00+00:00"), ("f", "2", "2024-01-02T00:00:00+00:00"), ("g", "3", "2024-01-01T00:00:00+00:00"),
             ("h", "4", "soon")]
    raw = spark.createDataFrame(times, "source_file string, ride_id string, ingestion_timestamp string")
    grown = analysis.grow_raw_for_reload(raw, F.lit("later"))
    assert sorted(tuple(r) for r in grown.collect()) == sorted([*times, ("f", "2", "later"), ("g", "3", "later")])
    assert "Union" not in grown._jdf.queryExecution().optimizedPlan().toString()


def test_versions_of_a_mart_are_compared_as_multisets(spark):
    schema = "a string, b string, mean double"
    before = [("x", None, 1.0), ("x", None, 1.0), ("y", "y", 2.0), (None, None, None)]
    after = [(None, "x", 1.0), ("x", None, 1.0), ("y", "y", 2.0000000001), (None, None, None)]
    tables = [spark.createDataFrame(rows, schema) for rows in (before, after, [])]
    got = [tuple(analysis.multiset_difference(tables[i], tables[j], "m").head()) for i, j in ((0, 1), (0, 0), (0, 2), (2, 2))]
    assert got == [("m", 4, 4, 2), ("m", 4, 4, 0), ("m", 4, 0, 4), ("m", 0, 0, 0)]
