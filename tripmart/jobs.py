"""Every job of the warehouse as a function of ``(spark, root)``.

``root`` is a folder holding the input tables as ``<name>.parquet``
(``trips_raw_legacy``, ``trips_raw_current``, ``archive_objects``,
``archive_members``, ``landing_lines``).  Jobs that store or publish tables
write them to the session's lake (see :mod:`tripmart.session`) and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import ACCEPTED_RIDER_TYPES, CI_SLICE_TOKEN, DURATION_RANGE, SilverOptions
from tripmart.functions import (
    duration_seconds as _duration_seconds,
    flag_complete_trip as _flag_complete_trip,
    flag_over_24h as _flag_over_24h,
    parse_timestamp_any as _parse_any,
    parse_timestamp_iso as _parse_iso,
    parse_timestamp_millis as _parse_millis,
    recode_rider_type as _recode_rider_type,
    safe_bigint,
    safe_double,
    synthetic_ride_id as _synthetic_ride_id,
)
from tripmart.operators import checks
from tripmart.operators import filters as P
from tripmart.operators.dedup import keep_latest as _keep_latest
from tripmart.plans import (
    analysis,
    conform,
    demand,
    durations,
    fleet,
    marts,
    refresh,
    silver,
    station_versions,
    stations,
    typing_losses,
)
from tripmart.session import fresh_name, lake_root
from tripmart.sources import archives, bronze, landing
from tripmart.sources.tables import (
    GOLD_NAMESPACE,
    SILVER_NAMESPACE,
    Lakehouse,
    raw_tables,
    read_input,
    stored,
)


# ---------------------------------------------------------------- helpers

def _trips(spark: SparkSession, root: str) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    return conform.conformed_trips(legacy, current)


def _silver(spark: SparkSession, root: str, opts: SilverOptions = SilverOptions()) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    return silver.silver_trips(legacy, current, opts)


def _lake(spark: SparkSession, root: str) -> Lakehouse:
    """The lake of one input root: tables built from different inputs never mix."""
    digest = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return Lakehouse(spark, os.path.join(lake_root(spark), f"inputs-{digest}"))


def _publish_mart(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    return _lake(spark, root).overwrite(df, GOLD_NAMESPACE, name)


def _archive_inputs(spark: SparkSession, root: str):
    return (read_input(spark, root, "archive_objects"), read_input(spark, root, "archive_members"),
            read_input(spark, root, "landing_lines"))


# ---------------------------------------------------------------- conformed trips

def conform_legacy(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_legacy(read_input(spark, root, "trips_raw_legacy"))


def conform_current(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_current(read_input(spark, root, "trips_raw_current"))


def union_eras(spark: SparkSession, root: str) -> DataFrame:
    return _trips(spark, root)


def keep_latest(spark: SparkSession, root: str) -> DataFrame:
    return _keep_latest(_trips(spark, root))


def flag_complete_trip(spark: SparkSession, root: str) -> DataFrame:
    return _trips(spark, root).select(
        "ride_id", "start_station_id", "end_station_id",
        _flag_complete_trip().alias("is_complete_trip"))


def flag_over_24h(spark: SparkSession, root: str) -> DataFrame:
    return _trips(spark, root).select(
        "ride_id", "trip_duration_seconds", _flag_over_24h().alias("is_over24hour_trip"))


def filter_positive_duration(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_positive_duration(_trips(spark, root))


def filter_stations_present(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_stations_present(_trips(spark, root))


def filter_bounding_box(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_bounding_box(_trips(spark, root))


def filter_era_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_era_cutoff(_trips(spark, root))


def filter_chronological(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_chronological(_trips(spark, root))


def filter_source_slice(spark: SparkSession, root: str, token: str = CI_SLICE_TOKEN) -> DataFrame:
    return P.filter_source_slice(_trips(spark, root), token)


def filter_mart_eligible(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_mart_eligible(_silver(spark, root))


# ---------------------------------------------------------------- scalar functions over raw texts

def synthetic_ride_id(spark: SparkSession, root: str) -> DataFrame:
    raw = read_input(spark, root, "trips_raw_legacy")
    return (raw.select("bikeid", "starttime").distinct()
               .withColumn("ride_id", _synthetic_ride_id("bikeid", "starttime")))


def _distinct_texts(frames_and_columns) -> DataFrame:
    parts = [df.select(F.col(c).alias("text")) for df, cols in frames_and_columns for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("text").isNotNull()).distinct()


def parse_timestamp_any(spark: SparkSession, root: str) -> DataFrame:
    raw = read_input(spark, root, "trips_raw_legacy")
    return (_distinct_texts([(raw, ["starttime", "stoptime"])])
            .withColumn("parsed", _parse_any("text")))


def parse_timestamp_millis(spark: SparkSession, root: str) -> DataFrame:
    raw = read_input(spark, root, "trips_raw_current")
    return (_distinct_texts([(raw, ["started_at", "ended_at"])])
            .withColumn("parsed", _parse_millis("text")))


def parse_timestamp_iso(spark: SparkSession, root: str) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    return (_distinct_texts([(legacy, ["ingestion_timestamp"]),
                             (current, ["ingestion_timestamp", "started_at", "ended_at"])])
            .withColumn("parsed", _parse_iso("text")))


def safe_numeric_cast(spark: SparkSession, root: str) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    texts = _distinct_texts([
        (legacy, ["tripduration", "start_station_latitude", "start_station_longitude",
                  "end_station_latitude", "end_station_longitude"]),
        (current, ["start_lat", "start_lng", "end_lat", "end_lng"]),
    ])
    return texts.select("text", safe_bigint("text").alias("as_bigint"),
                        safe_double("text").alias("as_double"))


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    raw = read_input(spark, root, "trips_raw_current")
    pairs = (raw.select("started_at", "ended_at")
                .filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
                .distinct())
    return pairs.withColumn("duration", _duration_seconds("started_at", "ended_at"))


def recode_rider_type(spark: SparkSession, root: str) -> DataFrame:
    raw = read_input(spark, root, "trips_raw_legacy")
    return (raw.select("usertype").distinct()
               .withColumn("rider_type", _recode_rider_type("usertype")))


# ---------------------------------------------------------------- silver

def silver_trips(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and overwrite the stored silver table."""
    return _lake(spark, root).overwrite(_silver(spark, root), SILVER_NAMESPACE, "silver_trips")


def silver_trips_keep_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Silver keeping trips without a station, stored as its own table variant."""
    df = _silver(spark, root, SilverOptions(keep_incomplete=True))
    return _lake(spark, root).overwrite(df, SILVER_NAMESPACE, "silver_trips_keep_incomplete")


def ci_slice_build(spark: SparkSession, root: str, token: str = CI_SLICE_TOKEN,
                   namespace: str = "ci_silver") -> DataFrame:
    """One month of silver, written to a separate test namespace."""
    df = _silver(spark, root, SilverOptions(slice_token=token))
    return _lake(spark, root).overwrite(df, namespace, "silver_trips")


def rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the newest copies that silver drops."""
    legacy, current = raw_tables(spark, root)
    return _lake(spark, root).overwrite(silver.rejected_trips(legacy, current),
                                      SILVER_NAMESPACE, "rejected_trips")


def silver_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    return silver.silver_rejection_summary(legacy, current)


# ---------------------------------------------------------------- marts

def trips_by_station_hour(spark: SparkSession, root: str) -> DataFrame:
    return _publish_mart(spark, marts.trips_by_station_hour(_silver(spark, root)),
                         "trips_by_station_hour", root)


def member_vs_casual(spark: SparkSession, root: str) -> DataFrame:
    return _publish_mart(spark, marts.member_vs_casual(_silver(spark, root)),
                         "member_vs_casual", root)


def popular_routes(spark: SparkSession, root: str) -> DataFrame:
    stored = _publish_mart(spark, marts.popular_routes(_silver(spark, root)),
                           "popular_routes", root)
    return marts.sort_by_count(stored)


def station_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return _publish_mart(spark, marts.station_net_flow(_silver(spark, root)),
                         "station_net_flow", root)


def station_net_flow_by_id(spark: SparkSession, root: str) -> DataFrame:
    return _publish_mart(spark, marts.station_net_flow_by_id(_silver(spark, root)),
                         "station_net_flow_by_id", root)


def top_routes_per_station(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return marts.top_routes_per_station(_silver(spark, root), k)


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average departures per station, weekday and hour."""
    return demand.hourly_demand_profile(_silver(spark, root))


def route_duration_outliers(spark: SparkSession, root: str, factor: float = 3) -> DataFrame:
    """Trips far slower than usual on their route in that month."""
    return demand.route_duration_outliers(_silver(spark, root), factor)


def station_daily_balance_alerts(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Runs of days on which a station lost bikes."""
    return demand.station_daily_balance_alerts(marts.station_net_flow_by_id(_silver(spark, root)), min_days)


def station_stock_needs(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks each station needs at the start of a day."""
    return stations.station_stock_needs(_silver(spark, root))


def station_demand_forecast(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Forecast the last ``days`` days from those before, beside the actual departures.

    The forecast for the days to come is stored as ``gold.station_demand_forecast``.
    """
    lake = _lake(spark, root)
    daily = lake.overwrite(stations.daily_departures(_silver(spark, root)), GOLD_NAMESPACE, "station_daily_departures")
    latest = F.lit(daily.agg(F.max("trip_date")).head()[0]).cast("date")
    lake.overwrite(stations.forecast_departures(daily, F.date_add(latest, 1), days),
                   GOLD_NAMESPACE, "station_demand_forecast")
    return stations.forecast_and_actual(daily, F.date_sub(latest, days - 1), days)


def station_era_crosswalk(spark: SparkSession, root: str, max_metres: int = 100) -> DataFrame:
    """Match legacy stations to current ones at the same place and store the table."""
    lake = _lake(spark, root)
    positions = lake.overwrite(stations.station_positions(_silver(spark, root)), GOLD_NAMESPACE, "station_positions")
    return lake.overwrite(stations.station_era_crosswalk(positions, max_metres), GOLD_NAMESPACE, "station_era_crosswalk")


def station_dimension(spark: SparkSession, root: str, max_metres: int = 250) -> DataFrame:
    """Store the stations with dated versions of their names and places."""
    months = station_versions.station_months(_silver(spark, root))
    return _lake(spark, root).overwrite(station_versions.station_dimension(months, max_metres),
                                        GOLD_NAMESPACE, "station_dimension")


def undocked_trip_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas where trips start or end away from any station, candidates for new ones."""
    return station_versions.undocked_trip_areas(_silver(spark, root, SilverOptions(keep_incomplete=True)))


def peak_bikes_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Each day's greatest number of bikes on the road at once, and the hours ridden."""
    return fleet.peak_bikes_in_use(_silver(spark, root, SilverOptions(keep_incomplete=True)))


def daily_rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which bikes to carry between stations each day, over the least distance."""
    trips = stored(_silver(spark, root), "silver-trips")
    return fleet.daily_rebalancing_plan(marts.station_net_flow_by_id(trips), fleet.station_places(trips))


def trip_duration_estimates(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Estimate the last ``days`` days' trips from those before, beside their actual durations.

    What was learned is stored as ``gold.trip_duration_types``, ``_bands`` and ``_routes``
    and ``gold.trip_duration_places``, with which ``durations.estimate_durations`` answers
    for any two stations.
    """
    lake = _lake(spark, root)
    trips = stored(P.filter_mart_eligible(_silver(spark, root)).select(
        "ride_id", "started_at", "trip_duration_seconds", "rider_type", "start_station_id", "end_station_id",
        "start_lat", "start_lng", "end_lat", "end_lng"), "eligible-trips")
    latest = F.lit(trips.agg(F.max(F.to_date("started_at"))).head()[0]).cast("date")
    is_earlier = F.to_date("started_at") <= F.date_sub(latest, days)
    earlier = trips.filter(is_earlier)
    places = lake.overwrite(fleet.station_places(earlier), GOLD_NAMESPACE, "trip_duration_places")
    learned = {name: lake.overwrite(table, GOLD_NAMESPACE, f"trip_duration_{name}")
               for name, table in durations.learn_durations(earlier, places).items()}
    asked = trips.filter(~is_earlier).select("ride_id", "start_station_id", "end_station_id", "rider_type",
                                             F.col("trip_duration_seconds").alias("actual_seconds"))
    return durations.estimate_durations(asked, places, learned).select("ride_id", "estimated_seconds", "actual_seconds")


def typing_losses_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw texts that typing loses, by era, source month and column."""
    return typing_losses.typing_losses_by_month(*raw_tables(spark, root))


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(_trips(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(read_input(spark, root, "trips_raw_current"), "ride_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(_trips(spark, root), "rider_type", ACCEPTED_RIDER_TYPES)


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    lo, hi = DURATION_RANGE
    return (checks.check_accepted_range(_trips(spark, root), "trip_duration_seconds", lo, hi)
            .select("ride_id", "source_file", "trip_duration_seconds"))


def check_started_before_ended(spark: SparkSession, root: str) -> DataFrame:
    return (checks.check_started_before_ended(_trips(spark, root))
            .select("ride_id", "source_file", "started_at", "ended_at"))


def check_net_flow_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_net_flow_arithmetic(marts.station_net_flow(_silver(spark, root)))


def check_totals_reconcile(spark: SparkSession, root: str) -> DataFrame:
    # Stored once, as both totals come from it.
    s = stored(_silver(spark, root), "silver-trips")
    return checks.check_totals_reconcile(s, marts.trips_by_station_hour(s))


def quality_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rebuild silver and the marts, then run all 40 checks on the stored tables."""
    legacy, current = raw_tables(spark, root)
    tables = refresh.rebuild_silver_and_marts(_lake(spark, root), legacy, current)
    return refresh.check_tables(tables, as_of)


def global_totals(spark: SparkSession, root: str) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    return analysis.global_totals(legacy, current, silver.silver_trips(legacy, current))


# ---------------------------------------------------------------- analyses

def bronze_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return analysis.bronze_duplicate_report(_trips(spark, root))


def synthetic_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return analysis.synthetic_id_collisions(read_input(spark, root, "trips_raw_legacy"))


def station_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Track station names and store them as the station dimension table."""
    return _lake(spark, root).overwrite(analysis.station_name_history(_silver(spark, root)),
                                      GOLD_NAMESPACE, "station_name_history")


def station_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analysis.station_name_conflicts(_silver(spark, root))


def monthly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    return analysis.monthly_reconciliation(legacy, current, silver.silver_trips(legacy, current))


def duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return analysis.duration_quantiles_approx(_silver(spark, root))


def daily_active_bikes_approx(spark: SparkSession, root: str) -> DataFrame:
    return analysis.daily_active_bikes_approx(_silver(spark, root))


def bike_rebalancing_moves(spark: SparkSession, root: str) -> DataFrame:
    return analysis.bike_rebalancing_moves(_silver(spark, root))


def over_24h_trips(spark: SparkSession, root: str) -> DataFrame:
    return analysis.over_24h_trips(_silver(spark, root))


def ride_corrections(spark: SparkSession, root: str) -> DataFrame:
    return analysis.ride_corrections(_trips(spark, root))


def reload_idempotence(spark: SparkSession, root: str, reload_time=None) -> DataFrame:
    legacy, current = raw_tables(spark, root)
    return refresh.reload_idempotence(_lake(spark, root), legacy, current, reload_time)


# ---------------------------------------------------------------- archives and landing

def month_key(spark: SparkSession, root: str) -> DataFrame:
    objects, members, _ = _archive_inputs(spark, root)
    return archives.member_month_keys(objects, members)


def route_archive_members(spark: SparkSession, root: str) -> DataFrame:
    objects, members, _ = _archive_inputs(spark, root)
    return archives.route_archive_members(objects, members).select(
        "member_id", "archive", "month_key", "skip_reason")


def expand_yearly_archives(spark: SparkSession, root: str) -> DataFrame:
    objects, members, _ = _archive_inputs(spark, root)
    return archives.expand_yearly_archives(objects, members)


def expand_monthly_archives(spark: SparkSession, root: str) -> DataFrame:
    objects, members, _ = _archive_inputs(spark, root)
    return archives.expand_monthly_archives(objects, members)


def archive_coverage(spark: SparkSession, root: str) -> DataFrame:
    objects, members, _ = _archive_inputs(spark, root)
    return archives.archive_coverage(objects, members)


def combine_month_csvs(spark: SparkSession, root: str) -> DataFrame:
    return landing.combine_month_csvs(*_archive_inputs(spark, root))


def normalize_header(spark: SparkSession, root: str) -> DataFrame:
    _, _, lines = _archive_inputs(spark, root)
    return landing.normalize_header(lines)


def audit_headers(spark: SparkSession, root: str) -> DataFrame:
    return landing.audit_headers(*_archive_inputs(spark, root))


def malformed_landing_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed data lines into ``landing.malformed_records``."""
    df = landing.malformed_landing_records(*_archive_inputs(spark, root))
    return _lake(spark, root).overwrite(df, "landing", "malformed_records")


def scan_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    return landing.scan_raw_csv(*_archive_inputs(spark, root), era="current")


def scan_by_era(spark: SparkSession, root: str) -> DataFrame:
    objects, members, _ = _archive_inputs(spark, root)
    return landing.scan_by_era(objects, members)


def archives_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land one CSV file per month and store the archive coverage report."""
    lake = _lake(spark, root)
    return bronze.archives_to_landing(*_archive_inputs(spark, root), lake)


def changed_months_load(spark: SparkSession, root: str, run_time: _dt.datetime | None = None,
                        months: Sequence[str] | None = None) -> DataFrame:
    """Load the given months, or those new or republished since their last load."""
    legacy, current = raw_tables(spark, root)
    return bronze.load_changed_months(
        _lake(spark, root), *_archive_inputs(spark, root), {"legacy": legacy, "current": current},
        run_time or _dt.datetime.now(_dt.timezone.utc), months)


def landing_to_bronze(spark: SparkSession, root: str, run_time: _dt.datetime | None = None,
                      abort_on_mismatch: bool = False) -> DataFrame:
    """Audit headers, land the archives, append both raw tables; returns the
    current-era rows appended, as stored."""
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    lake = _lake(spark, root)
    objects, members, lines = _archive_inputs(spark, root)
    audit = lake.overwrite(landing.audit_headers(objects, members, lines), "landing", "header_audit")
    if abort_on_mismatch and audit.limit(1).count() > 0:
        raise ValueError("header audit found files whose header does not match their era")
    name = f"months-{bronze.load_name(run_time)}"
    bronze.archives_to_landing(objects, members, lines, lake, name)
    return bronze.load_raw(lake, name, run_time)["current"]


def added_columns_load(spark: SparkSession, root: str, run_time: _dt.datetime | None = None,
                       namespace: str | None = None) -> DataFrame:
    """Load all landed months with the columns they add; how many rows fill each column.

    The tables go to ``namespace``, by default one of this run's own, so that a trial
    leaves the production tables alone."""
    lake = _lake(spark, root)
    legacy, current = raw_tables(spark, root)
    name = fresh_name("months")
    bronze.archives_to_landing(*_archive_inputs(spark, root), lake, name)
    return bronze.load_with_added_columns(
        lake, {"legacy": legacy, "current": current}, name, run_time or _dt.datetime.now(_dt.timezone.utc),
        namespace or fresh_name("bronze").replace("-", "_"))


def raw_table_compaction(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Drop the repeats that daily loads leave in the raw tables; rows before and after per month.

    Compacts the stored raw tables of ``namespace``. By default it takes the delivered ones,
    which it first makes known in a namespace of this run's own, without copying them."""
    lake = _lake(spark, root)
    if namespace is None:
        namespace = fresh_name("bronze").replace("-", "_")
        for table in bronze.RAW_TABLES.values():
            place = os.path.join(os.path.abspath(root), f"{table}.parquet")
            lake.put_parts(namespace, table, {"delivered": place}, read_input(spark, root, table).schema)
    return bronze.compact_raw_tables(lake, namespace)


def daily_refresh(spark: SparkSession, root: str, run_time: _dt.datetime | None = None,
                  as_of=None) -> DataFrame:
    """Land, load raw, rebuild silver and marts, and report all checks."""
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    lake = _lake(spark, root)
    legacy, current = raw_tables(spark, root)
    return refresh.daily_refresh(lake, *_archive_inputs(spark, root), legacy, current, run_time, as_of)


def changed_days_refresh(spark: SparkSession, root: str, since: _dt.datetime | None = None) -> DataFrame:
    """Apply the newest load to silver and the marts; the days whose figures it moved.

    Rows ingested from ``since`` on (by default the latest ingestion time) are the load, all
    others what was there before. The tables get a namespace of this run's own."""
    from tripmart.plans.changed_days import ChangedDays
    trips = _trips(spark, root)
    if since is None:
        since = trips.agg(F.max("ingestion_timestamp")).head()[0]
    is_new = F.coalesce(F.col("ingestion_timestamp") >= F.lit(since).cast("timestamp"), F.lit(False))
    run = fresh_name("changed_days").replace("-", "_")
    state = ChangedDays(_lake(spark, root), run, run)
    state.build(trips.filter(~is_new))
    return state.refresh(trips.filter(is_new), "newest")


# ---------------------------------------------------------------- streaming

def _stream_name(spark: SparkSession, root: str, name: str, *tables: str) -> str:
    """``name`` for these deliveries of the input tables: a file put in place of another is a new input."""
    files = []
    for table in tables:
        place = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{table}.parquet"))
        status = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
        files.append((table, (status.getModificationTime(), status.getLen()) if status.isFile() else None))
    return f"{name}_{hashlib.sha1(repr(files).encode()).hexdigest()[:8]}"


def bronze_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the archives if that was not done yet, and append what landed to the raw tables.

    The stream goes on where it stopped, so a second call takes nothing again. Returns the
    current-era rows that it appended so far."""
    from tripmart.streaming.bronze_stream import BronzeStream
    lake = _lake(spark, root)
    name = _stream_name(spark, root, "file_stream", "archive_objects", "archive_members", "landing_lines")
    if not lake.exists(bronze.LANDING_NAMESPACE, name):
        bronze.archives_to_landing(*_archive_inputs(spark, root), lake, name)
    stream = BronzeStream(lake, name, name)
    stream.run_available()
    return stream.read("current")


def silver_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored silver table up to date with both raw tables, read as append-only streams."""
    from tripmart.schemas import CURRENT_RAW_SCHEMA, LEGACY_RAW_SCHEMA
    from tripmart.streaming.silver_merge import SilverMerge
    merge = SilverMerge(_lake(spark, root), _stream_name(spark, root, "silver_copies", *bronze.RAW_TABLES.values()))
    for era, schema in (("legacy", LEGACY_RAW_SCHEMA), ("current", CURRENT_RAW_SCHEMA)):
        merge.take(era, os.path.join(root, f"trips_raw_{era}.parquet"), schema)
    return merge.read()


def station_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """Departures per station and hour, brought up to date with the current raw stream."""
    from tripmart.streaming.station_hour import StationHourStream
    stream = StationHourStream(_lake(spark, root), _stream_name(spark, root, "station_hour", "trips_raw_current"))
    stream.take(os.path.join(root, "trips_raw_current.parquet"))
    return stream.read()
