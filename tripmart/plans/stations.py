"""Reports for planning stations: stock for a day, demand ahead, ids across the eras."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.filters import filter_mart_eligible

EARTH_RADIUS_METRES = 6_371_000


def station_stock_needs(silver: DataFrame) -> DataFrame:
    """Bikes and free docks a station needs at midnight to get through the day.

    Departures minus arrivals are cumulated within each hour, then over the hours of
    the day, so a busy station's day is never sorted as a whole. What happens at the
    same instant offsets each other.
    """
    moves = filter_mart_eligible(silver).select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(-1).alias("out")))))
    instants = moves.groupBy("station_id", F.date_trunc("hour", "at").alias("hour"), "at").agg(F.sum("out").alias("out"))
    within = Window.partitionBy("station_id", "hour").orderBy("at")
    hours = instants.withColumn("so_far", F.sum("out").over(within)).groupBy("station_id", "hour").agg(
        F.sum("out").alias("out"), F.max("so_far").alias("most"), F.min("so_far").alias("least"))
    earlier = (Window.partitionBy("station_id", "activity_date").orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("out").over(earlier), F.lit(0))
    return (hours.withColumn("activity_date", F.to_date("hour")).withColumn("before", before)
            .groupBy("station_id", "activity_date").agg(
                F.greatest(F.lit(0), F.max(F.col("before") + F.col("most"))).cast("bigint").alias("bikes_needed"),
                F.greatest(F.lit(0), -F.min(F.col("before") + F.col("least"))).cast("bigint").alias("docks_needed")))


def daily_departures(silver: DataFrame) -> DataFrame:
    """Departures per station and day."""
    return filter_mart_eligible(silver).groupBy(
        F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("departures"))


def _weekday_factors(recent: DataFrame, first_day: Column, days: int) -> DataFrame:
    """How far each weekday's total lies from the average one: at most seven rows.

    Differences count only as far as they exceed what the weeks differ among
    themselves; where they do not, every factor is 1.
    """
    calendar = recent.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(first_day, days), F.date_sub(first_day, 1))).alias("trip_date"))
    totals = recent.groupBy("trip_date").agg(F.sum("departures").alias("n"))
    total = F.coalesce("n", F.lit(0))
    weekdays = calendar.join(totals, "trip_date", "left").groupBy(F.weekday("trip_date").alias("weekday")).agg(
        F.avg(total).alias("level"), F.var_samp(total).alias("noise"))
    all_week = Window.partitionBy(F.lit(0))
    noise = F.avg("noise").over(all_week) * 7 / days
    trust = F.greatest(F.lit(0.0), 1 - F.try_divide(2 * noise, F.var_samp("level").over(all_week)))
    ratio = F.coalesce(F.try_divide("level", F.avg("level").over(all_week)), F.lit(1.0))
    return weekdays.select("weekday", (1 + trust * (ratio - 1)).alias("factor"))


def forecast_departures(daily: DataFrame, first_day: Column, days: int = 28) -> DataFrame:
    """Expected departures of each station on ``days`` days from ``first_day`` on.

    A station's mean over as many days before, times the weekday's factor. Only
    earlier days are used; stations without a departure in them have no forecast.
    """
    recent = daily.filter((F.col("trip_date") >= F.date_sub(first_day, days)) & (F.col("trip_date") < first_day))
    ahead = recent.groupBy("station_id").agg((F.sum("departures") / days).alias("mean")).withColumn(
        "forecast_date", F.explode(F.sequence(first_day, F.date_add(first_day, days - 1))))
    return ahead.withColumn("weekday", F.weekday("forecast_date")).join(
        _weekday_factors(recent, first_day, days), "weekday").select(
        "station_id", "forecast_date", (F.col("mean") * F.col("factor")).alias("predicted_departures"))


def forecast_and_actual(daily: DataFrame, first_day: Column, days: int = 28) -> DataFrame:
    """The forecast from ``first_day`` on beside what happened."""
    actual = daily.select("station_id", F.col("trip_date").alias("forecast_date"), "departures")
    return forecast_departures(daily, first_day, days).join(actual, ["station_id", "forecast_date"], "left").select(
        "station_id", "forecast_date", "predicted_departures",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("actual_departures"))


def station_positions(silver: DataFrame) -> DataFrame:
    """Each era's stations at the mean position of their trips' ends."""
    points = silver.select("schema_era", F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng")))))
    return points.filter(F.col("station_id").isNotNull()).groupBy("schema_era", "station_id").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def station_era_crosswalk(positions: DataFrame, max_metres: int = 100) -> DataFrame:
    """The nearest current station within ``max_metres`` of each legacy station.

    Positions become points in space, and space is cut into cubes a little wider than
    the limit: stations in reach of each other are in the same or adjacent cubes, so
    an equality join finds them.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}

    def located(era: str) -> DataFrame:
        return positions.filter(F.col("schema_era") == era).select(
            F.col("station_id").alias(f"{era}_station_id"),
            F.struct(*[(EARTH_RADIUS_METRES * value).alias(axis) for axis, value in axes.items()]).alias(era))

    legacy, current = located("legacy"), located("current")
    for axis in axes:
        cube = [F.floor(F.col(era)[axis] / (max_metres + 1)) for era in ("legacy", "current")]
        legacy = legacy.withColumn(f"cube_{axis}", cube[0])
        current = current.withColumn(f"cube_{axis}", F.explode(F.sequence(cube[1] - 1, cube[1] + 1)))
    chord = F.sqrt(sum((F.pow(F.col("legacy")[a] - F.col("current")[a], F.lit(2)) for a in axes), F.lit(0.0)))
    metres = F.round(2 * EARTH_RADIUS_METRES * F.asin(chord / (2 * EARTH_RADIUS_METRES))).cast("int")
    near = legacy.join(current, [f"cube_{a}" for a in axes]).withColumn("distance_m", metres).filter(
        F.col("distance_m") <= max_metres)
    return near.groupBy("legacy_station_id").agg(
        F.min(F.struct("distance_m", "current_station_id")).alias("nearest")).select(
        "legacy_station_id", "nearest.current_station_id", "nearest.distance_m")
