"""The fleet as a whole: bikes in use at once, and bikes to carry back each day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.geography import EARTH_RADIUS_METRES

MICROSECONDS_PER_HOUR = 3_600_000_000


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """The most trips under way at once on each day, since when, and the hours ridden.

    Trips over 24 hours are left out. A trip that crosses midnight is cut there, so each
    day stands by itself. Starts and ends are summed up within each minute, then over the
    minutes of the day, so a day's trips are never sorted as a whole.
    """
    midnight = F.col("day").cast("timestamp")
    next_midnight = F.date_add("day", 1).cast("timestamp")
    last_day = F.to_date(F.col("ended_at") - F.expr("INTERVAL 0.000001 SECOND"))
    pieces = trips.filter(~F.col("is_over24hour_trip")).select(
        "started_at", "ended_at", F.explode(F.sequence(F.to_date("started_at"), last_day)).alias("day")).select(
        "day", F.unix_micros(F.greatest("started_at", midnight)).alias("since"),
        F.unix_micros(F.least("ended_at", next_midnight)).alias("until"))
    # Ends at midnight fall on the next day, which they do not concern: they only add to the hours.
    changes = pieces.select("day", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("bikes"), (F.col("until") - F.col("since")).alias("ridden")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("bikes"), F.lit(0).cast("bigint").alias("ridden")))))
    changes = changes.filter((F.col("bikes") > 0) | (F.col("at") < F.unix_micros(next_midnight)))
    minute = F.floor(F.col("at") / 60_000_000)
    instants = changes.groupBy("day", minute.alias("minute"), "at").agg(
        F.sum("bikes").alias("bikes"), F.sum("ridden").alias("ridden"))
    within = Window.partitionBy("day", "minute").orderBy("at")
    minutes = instants.withColumn("so_far", F.sum("bikes").over(within)).groupBy("day", "minute").agg(
        F.sum("bikes").alias("bikes"), F.sum("ridden").alias("ridden"),
        F.max(F.struct("so_far", (-F.col("at")).alias("minus_at"))).alias("most"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("bikes").over(earlier), F.lit(0))
    peak = F.struct((F.col("before") + F.col("most.so_far")).alias("bikes"), F.col("most.minus_at").alias("minus_at"))
    return minutes.withColumn("before", before).groupBy("day").agg(
        F.max(peak).alias("peak"), F.sum("ridden").alias("ridden")).select(
        F.col("day").alias("activity_date"), F.col("peak.bikes").alias("peak_bikes"),
        F.timestamp_micros(-F.col("peak.minus_at")).alias("peak_at"),
        (F.col("ridden") / MICROSECONDS_PER_HOUR).alias("bike_hours"))


def station_places(silver: DataFrame) -> DataFrame:
    """Each station id at the mean position of its trips' ends: station_id, lat, lng."""
    points = silver.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng")))))
    return points.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def least_distance_moves(metres: np.ndarray, can_give: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """How many bikes each giver (row) brings to each taker (column) over the least total distance.

    Giver after giver brings its bikes along the shortest path to a taker in need. A path may
    take back earlier moves, which keeps the plan the best one for the bikes moved so far.
    Each taker has a price that makes up for the moves it would displace, so a search only
    looks at the takers nearer than the one it ends at.
    """
    if can_give.sum() > needed.sum():
        # Every bike of the side with fewer must find its place.
        return least_distance_moves(metres.T, needed, can_give).T
    metres = np.ascontiguousarray(metres, np.int64)
    far = np.iinfo(np.int64).max // 4
    price, need = np.zeros(len(needed), np.int64), needed.tolist()
    brought: list[dict[int, int]] = [{} for _ in need]
    through, shorter = np.empty(len(need), np.int64), np.empty(len(need), bool)
    for source in np.argsort(-can_give, kind="stable").tolist():
        left = int(can_give[source])
        while left:
            # Takers that were looked at are priced out of what follows.
            open_price = price.copy()
            distance = metres[source] - price
            giver_before, taker_before = np.full(len(need), source), {source: -1}
            passed: list[int] = []
            passed_at: list[int] = []
            while True:
                taker = int(distance.argmin())
                at = int(distance[taker])
                if need[taker]:
                    break
                passed.append(taker)
                passed_at.append(at)
                distance[taker], open_price[taker] = far, -2 * far
                for giver in brought[taker]:
                    if giver not in taker_before:
                        taker_before[giver] = taker
                        np.subtract(metres[giver], open_price, through)
                        through += at + int(price[taker]) - int(metres[giver, taker])
                        np.less(through, distance, shorter)
                        np.copyto(giver_before, giver, where=shorter)
                        np.minimum(distance, through, distance)
            price[passed] += np.array(passed_at, np.int64) - at
            path, last = [], taker
            while last >= 0:
                giver = int(giver_before[last])
                path.append((giver, last, taker_before[giver]))
                last = path[-1][2]
            bikes = min(left, need[taker], *[brought[back][g] for g, _, back in path if back >= 0])
            for g, t, back in path:
                brought[t][g] = brought[t].get(g, 0) + bikes
                if back >= 0:
                    brought[back][g] -= bikes
                    if not brought[back][g]:
                        del brought[back][g]
            left -= bikes
            need[taker] -= bikes
    moved = np.zeros(metres.shape, np.int64)
    for taker, givers in enumerate(brought):
        moved[list(givers), taker] = list(givers.values())
    return moved


PLAN_SCHEMA = "activity_date date, from_station_id string, to_station_id string, bikes bigint, distance_m int"


def _metres_between(givers: pd.DataFrame, takers: pd.DataFrame) -> np.ndarray:
    """Great-circle distances in whole metres, a row per giver and a column per taker."""
    lat, lng = np.radians(givers["lat"].to_numpy())[:, None], np.radians(givers["lng"].to_numpy())[:, None]
    to_lat, to_lng = np.radians(takers["lat"].to_numpy())[None, :], np.radians(takers["lng"].to_numpy())[None, :]
    squared = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lng - lng) / 2) ** 2
    return np.rint(2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(squared, 1)))).astype(np.int64)


def _plan_day(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("station_id")
    givers, takers = day[day["net_flow"] < 0], day[day["net_flow"] > 0]
    metres = _metres_between(givers, takers)
    moved = least_distance_moves(metres, -givers["net_flow"].to_numpy(), takers["net_flow"].to_numpy())
    giver, taker = np.nonzero(moved)
    return pd.DataFrame({
        "activity_date": day["activity_date"].iloc[0], "from_station_id": givers["station_id"].to_numpy()[giver],
        "to_station_id": takers["station_id"].to_numpy()[taker], "bikes": moved[giver, taker],
        "distance_m": metres[giver, taker].astype(np.int32)})


def daily_rebalancing_plan(net_flow: DataFrame, places: DataFrame) -> DataFrame:
    """Bikes to carry each day from stations that gained them to those that lost them.

    ``net_flow`` has a row per station and day, ``places`` one per station. As many bikes
    move as the day allows, over the least total distance. Each day is planned in one task,
    from one row per station, with a table of distances between givers and takers: 2000
    stations take about 8 MB for each of the few tables it needs.
    """
    uneven = net_flow.filter(F.col("net_flow") != 0).select("activity_date", "station_id", "net_flow")
    # The rows are few but take long to plan, so tasks are not merged by their size.
    tasks = int(net_flow.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return uneven.join(places, "station_id").repartition(tasks, "activity_date").groupBy(
        "activity_date").applyInPandas(_plan_day, PLAN_SCHEMA)
