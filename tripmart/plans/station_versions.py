"""Where stations are, over time: dated versions, and places where stations are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geography import great_circle_metres


def station_months(silver: DataFrame) -> DataFrame:
    """Each station's most frequent name and median position in each month.

    Names that are equally frequent give the smallest; medians are values that occur.
    """
    points = silver.select(F.inline(F.array(*[
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.trunc(at, "month").alias("month"),
                 F.col(f"{end}_station_name").alias("name"), F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"))
        for end, at in (("start", "started_at"), ("end", "ended_at"))])))
    return points.filter(F.col("station_id").isNotNull()).groupBy("station_id", "month").agg(
        F.mode("name", deterministic=True).alias("name"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lat)").alias("lat"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lng)").alias("lng"))


def station_dimension(months: DataFrame, max_metres: int = 250) -> DataFrame:
    """Versions of each station, each valid from the month in which its name or place changed.

    A month is compared with the version before it, not with the month before it, so a
    station that creeps along gets a new version once it is ``max_metres`` away. A month
    without a name changes nothing by that. A station's months, a few hundred at most, are
    gone through in one row.
    """
    month = F.struct("month", "name", "lat", "lng")
    by_station = months.groupBy("station_id").agg(F.sort_array(F.collect_list(month)).alias("months"))
    no_version = F.array().cast("array<struct<month:date,name:string,lat:double,lng:double>>")

    def add_month(versions: Column, seen: Column) -> Column:
        current = F.try_element_at(versions, F.lit(-1))
        renamed = seen["name"].isNotNull() & ~seen["name"].eqNullSafe(current["name"])
        moved = great_circle_metres(current["lat"], current["lng"], seen["lat"], seen["lng"]) > max_metres
        return F.when((F.size(versions) == 0) | renamed | moved, F.concat(versions, F.array(seen))).otherwise(versions)

    versions = by_station.select("station_id", F.aggregate("months", no_version, add_month).alias("versions"))
    return versions.select("station_id", "versions", F.posexplode("versions").alias("place", "version")).select(
        "station_id", F.col("version.month").alias("valid_from"),
        F.try_element_at("versions", F.col("place") + 2)["month"].alias("valid_to"),
        F.col("version.name").alias("station_name"), "version.lat", "version.lng")


def undocked_trip_areas(trips: DataFrame) -> DataFrame:
    """Areas of a hundredth of a degree in which trips start or end away from any station.

    Trips over 24 hours are left out. Rounding to two decimals goes by a coordinate's
    decimal form, halves away from zero; only then is it counted in hundredths.
    """
    ends = trips.filter(~F.col("is_over24hour_trip")).select(F.inline(F.array(*[
        F.struct(*[F.round(F.round(f"{end}_{axis}", 2) * 100).cast("int").alias(f"{axis}_cell") for axis in ("lat", "lng")],
                 F.lit(end).alias("end"), F.col(f"{end}_station_id").isNull().alias("undocked"))
        for end in ("start", "end")])))
    is_start = F.col("end") == "start"
    return ends.groupBy("lat_cell", "lng_cell").agg(
        F.count_if(is_start).alias("starts"), F.count_if(is_start & F.col("undocked")).alias("undocked_starts"),
        F.count_if(~is_start).alias("ends"), F.count_if(~is_start & F.col("undocked")).alias("undocked_ends")).filter(
        F.col("undocked_starts") + F.col("undocked_ends") > 0)
