"""Departures per station and hour, maintained from the current-era raw stream.

Each micro-batch adds its rides to the stored copies (see :mod:`tripmart.streaming.silver_merge`)
and turns the rides it touches into count changes: a ride's former silver row counts -1 in
its group and the new one +1. A batch's changes are one load of their own, and reading sums
them up, so late rows and corrected copies update past groups and no lateness cutoff ever
drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dedup import keep_latest
from tripmart.operators.filters import mart_eligible
from tripmart.schemas import CURRENT_RAW_SCHEMA, MART_COLUMNS
from tripmart.sources.tables import GOLD_NAMESPACE, Lakehouse
from tripmart.streaming.silver_merge import SilverMerge

KEYS = ["start_station_id", "start_station_name", "trip_date", "trip_hour"]
CHANGES = ["d_trips", "d_member", "d_casual"]


def _contributions(silver_rows: DataFrame, sign: int) -> DataFrame:
    eligible = silver_rows.filter(F.coalesce(mart_eligible(), F.lit(False)))
    return eligible.select(
        "start_station_id", "start_station_name",
        F.to_date("started_at").alias("trip_date"), F.hour("started_at").cast("int").alias("trip_hour"),
        F.lit(sign).alias("d_trips"),
        F.when(F.col("rider_type") == "member", sign).otherwise(0).alias("d_member"),
        F.when(F.col("rider_type") == "casual", sign).otherwise(0).alias("d_casual"))


class StationHourStream:
    def __init__(self, lake: Lakehouse, name: str = "station_hour"):
        self.lake, self.name = lake, f"{name}_changes"
        self.merge = SilverMerge(lake, name=f"{name}_copies")

    def count_changes(self, batch: str) -> None:
        """Store how a batch changes the counts; the same batch again gives the same load."""
        before, new = self.merge.touched(batch)
        after = keep_latest(before.unionByName(new))
        changes = _contributions(self.merge.silver(after), 1).unionByName(_contributions(self.merge.silver(before), -1))
        sums = changes.groupBy(*KEYS).agg(*(F.sum(c).cast("bigint").alias(c) for c in CHANGES))
        self.lake.put_load(sums.filter(" OR ".join(f"{c} <> 0" for c in CHANGES)), GOLD_NAMESPACE, self.name, batch)

    def take(self, raw_path: str, max_files_per_trigger: int = 1000) -> None:
        """Count all files of the raw table that were not taken yet, then stop."""
        self.merge.take("current", raw_path, CURRENT_RAW_SCHEMA, max_files_per_trigger, self.count_changes)

    def read(self) -> DataFrame:
        """The counts: the sum of all batches' changes, without groups that came to nothing."""
        return (self.lake.read(GOLD_NAMESPACE, self.name).groupBy(*KEYS)
                .agg(F.sum("d_trips").cast("bigint").alias("trip_count"),
                     F.sum("d_member").cast("bigint").alias("member_trip_count"),
                     F.sum("d_casual").cast("bigint").alias("casual_trip_count"))
                .filter(F.col("trip_count") > 0)
                .select(*MART_COLUMNS["trips_by_station_hour"]))
