"""Map both raw eras onto the 18 common trip columns with lenient typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import CURRENT_TIME_FORMAT, LEGACY_TIME_FORMATS
from tripmart.functions import (
    duration_seconds,
    parse_timestamp_any,
    parse_timestamp_iso,
    parse_timestamp_millis,
    recode_rider_type,
    safe_bigint,
    safe_double,
    synthetic_ride_id,
    typed_null,
)
from tripmart.schemas import TRIP_COLUMNS


def conform_legacy(raw: DataFrame, formats: tuple[str, ...] = LEGACY_TIME_FORMATS) -> DataFrame:
    """Legacy raw rows as trips; one output row per input row."""
    return raw.select(
        synthetic_ride_id("bikeid", "starttime").alias("ride_id"),
        typed_null("string").alias("rideable_type"),
        parse_timestamp_any("starttime", formats).alias("started_at"),
        parse_timestamp_any("stoptime", formats).alias("ended_at"),
        safe_bigint("tripduration").alias("trip_duration_seconds"),
        F.col("start_station_id"),
        F.col("start_station_name"),
        safe_double("start_station_latitude").alias("start_lat"),
        safe_double("start_station_longitude").alias("start_lng"),
        F.col("end_station_id"),
        F.col("end_station_name"),
        safe_double("end_station_latitude").alias("end_lat"),
        safe_double("end_station_longitude").alias("end_lng"),
        recode_rider_type("usertype").alias("rider_type"),
        F.col("bikeid").alias("bike_id"),
        F.col("source_file"),
        parse_timestamp_iso("ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("schema_era"),
    )


def conform_current(raw: DataFrame, fmt: str = CURRENT_TIME_FORMAT) -> DataFrame:
    """Current raw rows as trips; the duration comes from the ISO parse of both
    texts, so it can be set while ``started_at`` is NULL."""
    return raw.select(
        F.col("ride_id"),
        F.col("rideable_type"),
        parse_timestamp_millis("started_at", fmt).alias("started_at"),
        parse_timestamp_millis("ended_at", fmt).alias("ended_at"),
        duration_seconds("started_at", "ended_at").alias("trip_duration_seconds"),
        F.col("start_station_id"),
        F.col("start_station_name"),
        safe_double("start_lat").alias("start_lat"),
        safe_double("start_lng").alias("start_lng"),
        F.col("end_station_id"),
        F.col("end_station_name"),
        safe_double("end_lat").alias("end_lat"),
        safe_double("end_lng").alias("end_lng"),
        F.col("member_casual").alias("rider_type"),
        typed_null("string").alias("bike_id"),
        F.col("source_file"),
        parse_timestamp_iso("ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("schema_era"),
    )


def union_eras(legacy_trips: DataFrame, current_trips: DataFrame) -> DataFrame:
    """Bag union of the conformed eras, matched by column name."""
    return (legacy_trips.select(*TRIP_COLUMNS)
            .unionByName(current_trips.select(*TRIP_COLUMNS)))


def conformed_trips(legacy_raw: DataFrame, current_raw: DataFrame,
                    legacy_formats: tuple[str, ...] = LEGACY_TIME_FORMATS,
                    current_format: str = CURRENT_TIME_FORMAT) -> DataFrame:
    """Both raw tables conformed and stacked."""
    return union_eras(conform_legacy(legacy_raw, legacy_formats),
                      conform_current(current_raw, current_format))
