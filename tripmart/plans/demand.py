"""Reports for running the service: weekly demand, slow trips, stations that lose bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.filters import filter_mart_eligible


def hourly_demand_profile(silver: DataFrame) -> DataFrame:
    """Average departures per station by weekday (1 is Monday) and hour.

    The average is over all dates of that weekday from the station's first to its
    last departure, so idle days lower it and time before the opening does not.
    """
    date = F.to_date("started_at")
    counts = filter_mart_eligible(silver).groupBy(
        "start_station_id", (F.weekday(date) + 1).cast("int").alias("weekday"),
        F.hour("started_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"), F.min(date).alias("first"), F.max(date).alias("last"))
    # At most 168 rows per station are left here.
    station = Window.partitionBy("start_station_id")
    first, last = F.min("first").over(station), F.max("last").over(station)
    ahead = F.pmod(F.col("weekday") - 1 - F.weekday(first), F.lit(7))
    days = F.floor((F.datediff(last, first) - ahead) / 7) + 1
    return counts.withColumn("days", days.cast("bigint")).select(
        "start_station_id", "weekday", "hour", "departures", "days",
        (F.col("departures") / F.col("days")).alias("avg_departures"))


def route_duration_outliers(silver: DataFrame, factor: float = 3) -> DataFrame:
    """Trips that took over ``factor`` times the typical duration of their route and month.

    Typical is the lower median: an actual duration, the one in the middle.
    """
    keys = ["start_station_id", "end_station_id", "trip_month"]
    trips = filter_mart_eligible(silver).select(
        "ride_id", "start_station_id", "end_station_id",
        F.trunc("started_at", "month").alias("trip_month"), "trip_duration_seconds")
    typical = trips.groupBy(*keys).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_seconds)")
        .cast("bigint").alias("typical_duration_seconds"), F.count(F.lit(1)).alias("route_trips"))
    return trips.join(typical, keys).filter(
        F.col("trip_duration_seconds") > F.lit(factor) * F.col("typical_duration_seconds")).select(
        "ride_id", *keys, F.col("trip_duration_seconds").cast("bigint").alias("trip_duration_seconds"),
        "typical_duration_seconds", "route_trips")


def station_daily_balance_alerts(net_flow_by_id: DataFrame, min_days: int = 3) -> DataFrame:
    """Stations that lose bikes on ``min_days`` or more days in a row, one row per such run."""
    by_day = Window.partitionBy("station_id").orderBy("activity_date")
    losing = net_flow_by_id.filter("net_flow > 0")
    # Within a run, the date and the row number grow alike.
    run = F.date_sub("activity_date", F.row_number().over(by_day))
    return losing.withColumn("run", run).groupBy("station_id", "run").agg(
        F.max("station_name").alias("station_name"), F.min("activity_date").alias("first_day"),
        F.max("activity_date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("net_flow").cast("bigint").alias("bikes_lost")).filter(F.col("days") >= min_days).drop("run")
