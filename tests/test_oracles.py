"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

import pytest
from tripmart import jobs
from tripmart.oracles import oracle_queries

NAMES = sorted(oracle_queries())
# Reports of rare faults, which these tables do not hold; test_fleet_and_stations.py builds some.
RARE_FAULTS = ("station_name_conflicts", "synthetic_id_collisions")


def test_mart_totals_equal_eligible_rows(spark, root_small):
    from pyspark.sql import functions as F
    s = jobs._silver(spark, root_small)
    eligible = s.filter(F.col("is_complete_trip") & ~F.col("is_over24hour_trip")).count()
    for name in ("trips_by_station_hour", "popular_routes"):
        total = getattr(jobs, name)(spark, root_small).agg(F.sum("trip_count")).first()[0]
        assert total == eligible
    by_id = jobs.station_net_flow_by_id(spark, root_small).agg(
        F.sum("departure_count"), F.sum("arrival_count")).first()
    assert tuple(by_id) == (eligible, eligible)


def test_results_ignore_partitioning(spark, root_small):
    from oracle import spark_rows
    before = spark_rows(jobs.silver_trips(spark, root_small))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(jobs.silver_trips(spark, root_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(repr, before)) == sorted(map(repr, after))


def test_quality_report_has_forty_checks(spark, root_small):
    rows = jobs.quality_report(spark, root_small).collect()
    assert len(rows) == 40
    keys = {(r["model"], r["check_name"], r["column_name"]) for r in rows}
    assert len(keys) == 40
    by_key = {(r["model"], r["check_name"], r["column_name"]): r["failures"] for r in rows}
    assert by_key[("station_net_flow", "net_flow_arithmetic", None)] == 0
    assert by_key[("trips_by_station_hour", "totals_reconcile", None)] == 0
    assert by_key[("silver_trips", "unique", "ride_id")] == 0


def test_reload_changes_no_mart(spark, root_small):
    rows = jobs.reload_idempotence(spark, root_small).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["rows_before"] == r["rows_after"] and r["differing"] == 0
