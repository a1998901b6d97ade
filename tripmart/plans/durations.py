"""How long a ride between two stations takes, learned from earlier trips."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geography import great_circle_metres

# Accuracy of the approximate medians (position within n/10000).
MEDIAN_ACCURACY = 10000


def _median(value) -> Column:
    return F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)


def with_distance_band(trips: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``band``: how far apart the two stations are, in steps that widen with the distance.

    -1 is a round trip, NULL means that a station's place is unknown.
    """
    start = places.select(F.col("station_id").alias("start_station_id"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
    end = places.select(F.col("station_id").alias("end_station_id"), F.col("lat").alias("_to_lat"), F.col("lng").alias("_to_lng"))
    metres = great_circle_metres(F.col("_lat"), F.col("_lng"), F.col("_to_lat"), F.col("_to_lng"))
    band = F.when(F.col("start_station_id") == F.col("end_station_id"), F.lit(-1)).otherwise(
        F.floor(4 * F.log2(1 + metres / 500)).cast("int"))
    return trips.join(start, "start_station_id", "left").join(end, "end_station_id", "left").withColumn(
        "band", band).drop("_lat", "_lng", "_to_lat", "_to_lng")


def _offsets(trips: DataFrame, keys: list[str]) -> DataFrame:
    """How far each group's median of ``rest`` lies from 0, as far as that can be told from chance.

    Medians of few trips scatter by themselves. What the groups differ beyond that is their
    true spread, and each median counts by the share that this spread has in its own scatter.
    """
    groups = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), _median("rest").alias("median"),
                                      F.sum(F.pow("rest", F.lit(2))).alias("squares"))
    total = groups.agg(F.sum("n"), F.count(F.lit(1)), F.sum("squares"), F.sum(F.col("n") * F.pow("median", F.lit(2)))).head()
    n, n_groups, squares, between = (float(v or 0) for v in total)
    # A median scatters pi/2 times as much as a mean.
    scatter = math.pi / 2 * squares / max(n, 1)
    spread = max(0.0, (between - n_groups * scatter) / max(n, 1))
    share = F.lit(spread) / (F.lit(spread) + F.lit(scatter) / F.col("n")) if spread else F.lit(0.0)
    return groups.select(*keys, (F.col("median") * share).alias("offset"))


def learn_durations(trips: DataFrame, places: DataFrame) -> dict[str, DataFrame]:
    """Median durations by rider type, and how distance and route change them.

    Returns the tables ``types`` (rider_type, seconds; the row with ``is_any`` holds for
    types not seen), ``bands`` and ``routes`` (offsets of the duration's logarithm).
    """
    seconds = _median("trip_duration_seconds").cast("double").alias("seconds")
    types = trips.groupBy("rider_type").agg(seconds).withColumn("is_any", F.lit(False)).unionByName(
        trips.agg(seconds).filter(F.col("seconds").isNotNull()).select(
            F.lit(None).cast("string").alias("rider_type"), "seconds", F.lit(True).alias("is_any")))
    own = types.filter(~F.col("is_any")).select(F.col("rider_type").alias("_type"), "seconds")
    rest = with_distance_band(trips, places).join(own, F.col("rider_type").eqNullSafe(F.col("_type"))).withColumn(
        "rest", F.log(F.col("trip_duration_seconds") / F.col("seconds")))
    bands = _offsets(rest.filter(F.col("band").isNotNull()), ["band"])
    routes = _offsets(rest.join(bands, "band", "left").withColumn("rest", F.col("rest") - F.coalesce("offset", F.lit(0.0))),
                      ["start_station_id", "end_station_id"])
    return {"types": types, "bands": bands, "routes": routes}


def estimate_durations(rides: DataFrame, places: DataFrame, learned: dict[str, DataFrame]) -> DataFrame:
    """Add ``estimated_seconds`` to rides with start_station_id, end_station_id and rider_type.

    Routes never ridden before go by their distance, unknown stations by the rider type
    alone. If nothing was learned, no row is returned.
    """
    types = learned["types"]
    any_type = types.filter("is_any").head()
    own = types.filter(~F.col("is_any")).select(F.col("rider_type").alias("_type"), F.col("seconds").alias("_own"))
    known = with_distance_band(rides, places).join(own, F.col("rider_type").eqNullSafe(F.col("_type")), "left")
    for name, keys in (("bands", ["band"]), ("routes", ["start_station_id", "end_station_id"])):
        offsets = learned[name].withColumnRenamed("offset", f"_{name}")
        if name == "routes":
            # Equal offsets make small files of millions of routes, too many for every task to hold.
            offsets = offsets.hint("merge")
        known = known.join(offsets, keys, "left")
    offset = F.coalesce("_bands", F.lit(0.0)) + F.coalesce("_routes", F.lit(0.0))
    seconds = F.coalesce("_own", F.lit(any_type["seconds"] if any_type else None)) * F.exp(offset)
    return known.select(*rides.columns, seconds.alias("estimated_seconds")).filter(F.col("estimated_seconds").isNotNull())
