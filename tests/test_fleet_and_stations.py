"""Fleet, station versions, ride durations and raw compaction, on rows worked out by hand."""

import datetime as dt
import itertools
import tempfile
import time

import numpy as np
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans import analysis, durations, fleet, silver, station_versions
from tripmart.schemas import CURRENT_RAW_SCHEMA, LEGACY_RAW_SCHEMA
from tripmart.sources import bronze
from tripmart.sources.tables import Lakehouse


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def test_peak_starts_at_midnight_when_bikes_are_out_then(spark):
    rows = [(at("01 23:00:00"), at("02 01:00:00"), False), (at("01 23:30:00"), at("02 00:30:00"), False),
            # Starts as another ends, so they never overlap.
            (at("02 00:30:00"), at("02 00:45:00.500000"), False),
            # Ends at midnight: nothing is left for the next day.
            (at("02 23:00:00"), at("03 00:00:00"), False),
            (at("05 00:00:00"), at("08 00:00:00"), True)]
    trips = spark.createDataFrame(rows, "started_at timestamp, ended_at timestamp, is_over24hour_trip boolean")
    got = sorted(tuple(r) for r in fleet.peak_bikes_in_use(trips).collect())
    assert got == [(dt.date(2024, 1, 1), 2, at("01 23:30:00"), 1.5),
                   (dt.date(2024, 1, 2), 2, at("02 00:00:00"), 2.5 + 900.5 / 3600)]


def test_moves_are_the_best_of_all(spark):
    rng = np.random.default_rng(5)
    for givers, takers in [(3, 3), (5, 3), (2, 5), (1, 1)] * 5:
        metres = rng.integers(0, 50, (givers, takers))
        give, need = rng.integers(1, 3, givers), rng.integers(1, 3, takers)
        moved = fleet.least_distance_moves(metres, give, need)
        assert (moved >= 0).all() and (moved.sum(1) <= give).all() and (moved.sum(0) <= need).all()
        assert moved.sum() == min(give.sum(), need.sum())
        # Every way to pair single bikes with single needs.
        few, many = np.repeat(np.arange(givers), give), np.repeat(np.arange(takers), need)
        table = metres[np.ix_(few, many)]
        table = table if len(few) <= len(many) else table.T
        best = min(sum(table[i, j] for i, j in enumerate(pick))
                   for pick in itertools.permutations(range(table.shape[1]), table.shape[0]))
        assert (moved * metres).sum() == best


def test_a_busy_day_is_planned_in_seconds():
    # Made-up stations in a city of 10 by 10 km, each with up to three bikes too many or too few.
    rng = np.random.default_rng(7)
    givers, takers = rng.integers(0, 10_000, (2, 500, 2))
    metres = np.hypot(*(givers[:, None] - takers[None]).transpose(2, 0, 1)).astype(np.int64)
    give, need = rng.integers(1, 4, (2, 500))
    began = time.process_time()
    moved = fleet.least_distance_moves(metres, give, need)
    assert time.process_time() - began < 3
    assert moved.sum() == min(give.sum(), need.sum())
    assert (moved.sum(1) <= give).all() and (moved.sum(0) <= need).all()


def test_plan_keeps_to_each_days_stations(spark):
    day, next_day = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    flow = spark.createDataFrame([(day, "a", -3), (day, "b", 1), (day, "c", 1), (day, "even", 0), (next_day, "b", -2)],
                                 "activity_date date, station_id string, net_flow bigint")
    places = spark.createDataFrame([("a", 40.70, -74.0), ("b", 40.71, -74.0), ("c", 40.70, -74.0), ("even", 40.7, -74.0)],
                                   "station_id string, lat double, lng double")
    got = sorted(tuple(r) for r in fleet.daily_rebalancing_plan(flow, places).collect())
    assert got == [(day, "a", "b", 1, 1112), (day, "a", "c", 1, 0)]


def test_station_versions_compare_with_the_version_before(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 7)]
    # A thousandth of a degree of latitude is about 111 metres.
    rows = [("s", months[0], None, 40.700, -74.0), ("s", months[1], "Dock", 40.700, -74.0),
            ("s", months[2], None, 40.702, -74.0), ("s", months[3], "Dock", 40.703, -74.0),
            ("s", months[5], "Pier", 40.703, -74.0), ("t", months[4], None, 40.7, -74.0)]
    table = spark.createDataFrame(rows, "station_id string, month date, name string, lat double, lng double")
    got = sorted(tuple(r) for r in station_versions.station_dimension(table).collect())
    assert got == [("s", months[0], months[1], None, 40.700, -74.0), ("s", months[1], months[3], "Dock", 40.700, -74.0),
                   ("s", months[3], months[5], "Dock", 40.703, -74.0), ("s", months[5], None, "Pier", 40.703, -74.0),
                   ("t", months[4], None, None, 40.7, -74.0)]


def test_station_months_take_frequent_names_and_middle_places(spark):
    rows = [("s", name, lat, -74.0, at("05 08:00:00"), "t", "T", 40.8, -74.0, at("05 09:00:00"))
            for name, lat in (("b", 40.4), ("a", 40.1), (None, 40.3), (None, 40.2), (None, 40.2))]
    ends = [f"{end}_{c}" for end in ("start", "end") for c in ("station_id string", "station_name string", "lat double", "lng double")]
    schema = ", ".join([*ends[:4], "started_at timestamp", *ends[4:], "ended_at timestamp"])
    got = {r["station_id"]: (r["month"], r["name"], r["lat"]) for r in station_versions.station_months(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"s": (dt.date(2024, 1, 1), "a", 40.2), "t": (dt.date(2024, 1, 1), "T", 40.8)}


def test_duration_estimates_learn_routes_and_distances(spark):
    places = spark.createDataFrame([("a", 40.70, -74.0), ("b", 40.71, -74.0), ("c", 40.80, -74.0), ("d", 40.72, -74.0)],
                                   "station_id string, lat double, lng double")
    rows = [("a", "b", "member", 300 + i % 7) for i in range(200)] + [("a", "c", "member", 3000 + i % 7) for i in range(200)]
    trips = spark.createDataFrame(rows, "start_station_id string, end_station_id string, rider_type string, trip_duration_seconds bigint")
    learned = durations.learn_durations(trips, places)
    asked = spark.createDataFrame([("known", "a", "c", "member"), ("new route", "d", "b", "member"), ("new type", "a", "b", None),
                                   ("new station", "a", "x", "member")],
                                  "ride_id string, start_station_id string, end_station_id string, rider_type string")
    got = {r["ride_id"]: r["estimated_seconds"] for r in durations.estimate_durations(asked, places, learned).collect()}
    assert 2700 < got["known"] < 3100 and got["new route"] < 400 and got["new type"] < 400 and got["new station"] > 0
    nothing = durations.learn_durations(trips.limit(0), places)
    assert durations.estimate_durations(asked, places, nothing).count() == 0


def test_estimates_do_not_send_all_routes_to_every_task(spark):
    route = "start_station_id string, end_station_id string"
    learned = {"types": spark.createDataFrame([("member", 300.0, False), (None, 300.0, True)], "rider_type string, seconds double, is_any boolean"),
               "bands": spark.createDataFrame([(3, 0.1)], "band int, offset double"),
               "routes": spark.createDataFrame([("a", "b", 0.2)], f"{route}, offset double")}
    places = spark.createDataFrame([("a", 40.7, -74.0)], "station_id string, lat double, lng double")
    asked = spark.createDataFrame([("a", "b", "member")], f"{route}, rider_type string")
    plan = durations.estimate_durations(asked, places, learned)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in plan


def test_duration_estimates_are_near_or_better_than_the_median(spark, root_small):
    rows = jobs.trip_duration_estimates(spark, root_small)
    trips = jobs.filter_mart_eligible(spark, root_small)
    latest = trips.agg(F.max(F.to_date("started_at"))).head()[0]
    medians = trips.filter(F.to_date("started_at") <= latest - dt.timedelta(days=28)).groupBy("rider_type").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_seconds)").alias("median"))
    compared = rows.join(trips.select("ride_id", F.coalesce("rider_type", F.lit("")).alias("kind")), "ride_id").join(
        medians.withColumn("kind", F.coalesce("rider_type", F.lit(""))), "kind")
    ours, plain, n = compared.agg(
        F.sum(F.abs(F.log("estimated_seconds") - F.log("actual_seconds"))),
        F.sum(F.abs(F.log("median") - F.log("actual_seconds"))), F.count(F.lit(1))).head()
    assert n == rows.count() > 0 and ours <= 1.02 * plain


def test_compaction_keeps_the_latest_repeat_and_silver(spark, root_tiny):
    legacy, current = jobs.raw_tables(spark, root_tiny)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="compaction-", dir="/tmp"))
    for era, rows in (("legacy", legacy), ("current", current)):
        later = rows.withColumn("ingestion_timestamp", F.lit("2031-01-01T00:00:00+02:00"))
        lake.put_load(rows, "raw_test", bronze.RAW_TABLES[era], "first")
        lake.put_load(later, "raw_test", bronze.RAW_TABLES[era], "again")
    before = [lake.read("raw_test", t) for t in bronze.RAW_TABLES.values()]
    bronze.compact_raw_tables(lake, "raw_test")
    after = [lake.read("raw_test", t) for t in bronze.RAW_TABLES.values()]
    assert [t.count() for t in after] == [t.drop("ingestion_timestamp").distinct().count() for t in (legacy, current)]
    assert {r[0] for t in after for r in t.select("ingestion_timestamp").distinct().collect()} == {"2031-01-01T00:00:00+02:00"}
    old, new = (silver.silver_trips(*tables) for tables in (before, after))
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    again = bronze.compact_raw_tables(lake, "raw_test")
    assert again.filter("rows_before <> rows_after").isEmpty() and not again.isEmpty()


def test_repeats_with_times_that_do_not_parse(spark):
    blank = dict.fromkeys(CURRENT_RAW_SCHEMA.names)
    times = [("a", "2024-01-02T00:00:00+00:00"), ("a", "2024-01-02T01:00:00+05:00"), ("a", "soon"), ("b", None), ("b", "soon")]
    rows = spark.createDataFrame([tuple((blank | {"ride_id": r, "ingestion_timestamp": t}).values()) for r, t in times], CURRENT_RAW_SCHEMA)
    got = {r["ride_id"]: r["ingestion_timestamp"] for r in bronze.without_repeats(rows).collect()}
    assert got == {"a": "2024-01-02T00:00:00+00:00", "b": "soon"}
    assert bronze.without_repeats(spark.createDataFrame([], LEGACY_RAW_SCHEMA)).isEmpty()


def test_approximate_reports_stay_within_their_bounds(spark, root_small):
    trips = jobs.filter_mart_eligible(spark, root_small).cache()
    exact = {r[0]: r[1] for r in trips.groupBy(F.to_date("started_at")).agg(F.countDistinct("bike_id")).collect()}
    bikes = jobs.daily_active_bikes_approx(spark, root_small).collect()
    assert bikes and all(abs(r["active_bikes"] - exact[r["trip_date"]]) <= 0.05 * exact[r["trip_date"]] for r in bikes)
    groups = {(r[0], r[1]): sorted(r[2]) for r in trips.groupBy(F.trunc("started_at", "month"), "rider_type").agg(
        F.collect_list("trip_duration_seconds")).collect()}
    quantiles = jobs.duration_quantiles_approx(spark, root_small).collect()
    assert quantiles
    for r in quantiles:
        values = groups[r["trip_month"], r["rider_type"]]
        for q in (50, 90, 99):
            place, slack = -(-q * len(values) // 100), 0.01 * len(values)
            first, last = np.searchsorted(values, r[f"p{q}"], "left") + 1, np.searchsorted(values, r[f"p{q}"], "right")
            assert first <= place + slack and last >= place - slack and first <= last


def test_ids_shared_by_different_bikes_and_times(spark):
    pairs = [("1", "12/1/2019"), ("11", "2/1/2019"), ("11", "2/1/2019"), ("3", "2/1/2019"), ("3", "2/1/2019"), (None, "x"), ("1", None)]
    legacy = spark.createDataFrame(pairs, "bikeid string, starttime string")
    assert [tuple(r) for r in analysis.synthetic_id_collisions(legacy).collect()] == [("legacy112/1/2019", 2, 3)]


def test_names_of_one_station_on_one_day(spark):
    rows = [("s", "Old", at("01 23:50:00"), "s", "New", at("01 23:59:00"), True, False),
            ("s", "new", at("01 08:00:00"), "t", None, at("02 08:00:00"), True, False),
            ("t", "T", at("02 08:00:00"), "s", "New", at("02 08:30:00"), True, False),
            ("t", "other", at("02 08:00:00"), "s", "Old", at("02 08:30:00"), True, True)]
    trips = spark.createDataFrame(rows, "start_station_id string, start_station_name string, started_at timestamp, "
                                        "end_station_id string, end_station_name string, ended_at timestamp, "
                                        "is_complete_trip boolean, is_over24hour_trip boolean")
    assert [tuple(r) for r in analysis.station_name_conflicts(trips).collect()] == [
        ("s", dt.date(2024, 1, 1), ["New", "Old", "new"], 3)]
