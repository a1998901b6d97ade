"""Station reports, typing losses and month loads on rows worked out by hand."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans import analysis, silver, stations, typing_losses
from tripmart.schemas import CURRENT_RAW_SCHEMA, LEGACY_RAW_SCHEMA, TRIP_FIELDS
from tripmart.sources import bronze
from tripmart.sources.tables import Lakehouse

TRIPS = ("start_station_id string, end_station_id string, started_at timestamp, ended_at timestamp, "
         "is_complete_trip boolean, is_over24hour_trip boolean")


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def test_stock_needs(spark):
    rows = [("A", "B", at("01 08:10:00"), at("01 09:05:00"), True, False),
            ("A", "B", at("01 08:50:00"), at("01 09:30:00"), True, False),
            # Arrives at A in the instant of the next departure, which it offsets.
            ("B", "A", at("01 09:31:00"), at("01 10:00:00"), True, False),
            ("A", "B", at("01 10:00:00"), at("02 00:10:00"), True, False),
            ("A", "B", at("01 11:00:00"), at("03 12:00:00"), True, True)]
    got = {(r["station_id"], r["activity_date"].day): (r["bikes_needed"], r["docks_needed"])
           for r in stations.station_stock_needs(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got == {("A", 1): (2, 0), ("B", 1): (0, 2), ("B", 2): (0, 1)}


def test_forecast_follows_weekdays_and_only_earlier_days(spark):
    start = dt.date(2024, 1, 1)
    rows = [("A", start + dt.timedelta(days=d), 20 if d % 7 < 5 else 6) for d in range(28)]
    rows += [("A", dt.date(2024, 1, 29), 500), ("new", dt.date(2024, 1, 29), 3)]
    daily = spark.createDataFrame(rows, "station_id string, trip_date date, departures bigint")
    got = stations.forecast_and_actual(daily, F.lit(dt.date(2024, 1, 29))).orderBy("forecast_date").collect()
    assert len(got) == 28 and {r["station_id"] for r in got} == {"A"}
    assert [round(r["predicted_departures"], 6) for r in got[:7]] == [20] * 5 + [6] * 2
    assert [r["actual_departures"] for r in got[:2]] == [500, 0]


def test_forecast_error_is_near_or_below_the_plain_mean(spark, root_small):
    rows = jobs.station_demand_forecast(spark, root_small)
    daily = jobs._lake(spark, root_small).read("gold", "station_daily_departures")
    first = rows.agg(F.min("forecast_date")).head()[0]
    means = daily.filter((F.col("trip_date") < first) & (F.col("trip_date") >= first - dt.timedelta(days=28))).groupBy(
        "station_id").agg((F.sum("departures") / 28).alias("mean"))
    errors = rows.join(means, "station_id").agg(
        F.sum(F.pow(F.col("predicted_departures") - F.col("actual_departures"), F.lit(2))),
        F.sum(F.pow(F.col("mean") - F.col("actual_departures"), F.lit(2)))).head()
    assert errors[0] <= 1.02 * errors[1]


def test_crosswalk_takes_the_nearest_then_the_smallest_id(spark):
    # A thousandth of a degree of latitude is about 111 metres.
    rows = [("legacy", "1", 40.75, -73.99), ("legacy", "2", 40.80, -73.99),
            ("current", "b", 40.7505, -73.99), ("current", "a", 40.7495, -73.99), ("current", "c", 40.7508, -73.99),
            ("current", "far", 40.801, -73.99)]
    positions = spark.createDataFrame(rows, "schema_era string, station_id string, lat double, lng double")
    assert [tuple(r) for r in stations.station_era_crosswalk(positions).collect()] == [("1", "a", 56)]
    assert stations.station_era_crosswalk(positions, 120).count() == 2


def test_typing_losses(spark):
    # Made-up texts: one day-first time, one empty latitude.
    blank = dict.fromkeys(CURRENT_RAW_SCHEMA.names)
    rows = [blank | {"started_at": "31.01.2024 08:00", "source_file": "f/202401-trips_1.csv"},
            blank | {"started_at": "2024-01-10 08:00:00.000", "start_lat": "", "source_file": "f/202401-trips_2.csv"}]
    current = spark.createDataFrame([tuple(r.values()) for r in rows], CURRENT_RAW_SCHEMA)
    got = typing_losses.typing_losses_by_month(spark.createDataFrame([], LEGACY_RAW_SCHEMA), current)
    assert {tuple(r) for r in got.collect()} == {
        ("current", "202401", "started_at", 2, 1, "31.01.2024 08:00"), ("current", "202401", "start_lat", 1, 1, "")}


def test_corrections_compare_the_last_two_loads(spark):
    blank = dict.fromkeys([n for n, _ in TRIP_FIELDS])
    copies = [blank | {"ride_id": ride, "rider_type": kind, "source_file": file, "schema_era": "current",
                       "ingestion_timestamp": day and at(f"{day} 00:00:00")}
              for ride, kind, file, day in (
                  ("r", "member", "a", "01"), ("r", "casual", "b", "02"), ("r", "member", "a", "02"),
                  ("r", "member", "a", "03"), ("same", "member", "a", "01"), ("same", "member", "a", "02"),
                  ("once", "member", "a", "02"), ("once", "casual", "b", None))]
    trips = spark.createDataFrame([tuple(c.values()) for c in copies], ", ".join(f"{n} {t}" for n, t in TRIP_FIELDS))
    got = [tuple(r) for r in analysis.ride_corrections(trips).collect()]
    assert got == [("r", "current", at("02 00:00:00"), at("03 00:00:00"), ["rider_type"])]


def test_rejection_summary_counts_every_raw_row_once(spark, root_tiny):
    legacy, current = jobs.raw_tables(spark, root_tiny)
    summary = silver.silver_rejection_summary(legacy, current)
    assert {r["schema_era"]: r["n"] for r in summary.groupBy("schema_era").agg(F.sum("n").alias("n")).collect()} == {
        "legacy": legacy.count(), "current": current.count()}


def test_changed_months_load_once(spark, root_tiny):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="months-", dir="/tmp"))
    legacy, current = jobs.raw_tables(spark, root_tiny)

    def load(day, months=None):
        time = dt.datetime(2030, 1, day, tzinfo=dt.timezone.utc)
        return bronze.load_changed_months(lake, *jobs._archive_inputs(spark, root_tiny),
                                          {"legacy": legacy, "current": current}, time, months)

    first = load(1, ["202401", "202402"])
    records = {r["month_key"]: r["count"] for r in jobs.scan_raw_csv(spark, root_tiny).groupBy("month_key").count().collect()}
    assert {r["month_key"]: r["rows_appended"] for r in first.filter("status = 'loaded'").collect()} == {
        m: records.get(m, 0) for m in ("202401", "202402")}
    assert records["202401"] > 0
    load(2)
    assert load(3).agg(F.sum("rows_appended")).head()[0] == 0
