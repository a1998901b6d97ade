"""Row filters of the silver and mart layers.

Each predicate is a Column; a row is kept only when it is true, so a NULL
test drops the row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.config import CURRENT_ERA_START, SERVICE_BOX


def positive_duration() -> Column:
    return F.col("trip_duration_seconds") > 0


def stations_present() -> Column:
    return F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()


def inside_box(box: tuple[float, float, float, float] = SERVICE_BOX) -> Column:
    lat_lo, lat_hi, lng_lo, lng_hi = box
    return (F.col("start_lat").between(lat_lo, lat_hi)
            & F.col("start_lng").between(lng_lo, lng_hi)
            & F.col("end_lat").between(lat_lo, lat_hi)
            & F.col("end_lng").between(lng_lo, lng_hi))


def within_era(era_start: _dt.datetime = CURRENT_ERA_START) -> Column:
    return ~((F.col("schema_era") == "current") & (F.col("started_at") < F.lit(era_start)))


def chronological() -> Column:
    return F.col("started_at") < F.col("ended_at")


def source_slice(token: str | None) -> Column:
    return F.lit(True) if token is None else F.col("source_file").contains(token)


def mart_eligible(require_rider_type: bool = False) -> Column:
    cond = F.col("is_complete_trip") & ~F.col("is_over24hour_trip")
    if require_rider_type:
        cond = cond & F.col("rider_type").isNotNull()
    return cond


def keep(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows whose predicate is true (NULL drops the row)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def filter_positive_duration(df: DataFrame) -> DataFrame:
    return keep(df, positive_duration())


def filter_stations_present(df: DataFrame) -> DataFrame:
    return keep(df, stations_present())


def filter_bounding_box(df: DataFrame, box=SERVICE_BOX) -> DataFrame:
    return keep(df, inside_box(box))


def filter_era_cutoff(df: DataFrame, era_start=CURRENT_ERA_START) -> DataFrame:
    return keep(df, within_era(era_start))


def filter_chronological(df: DataFrame) -> DataFrame:
    return keep(df, chronological())


def filter_source_slice(df: DataFrame, token: str | None) -> DataFrame:
    return df if token is None else keep(df, source_slice(token))


def filter_mart_eligible(df: DataFrame, require_rider_type: bool = False) -> DataFrame:
    return keep(df, mart_eligible(require_rider_type))
