"""Column layouts of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Legacy CSV columns, in file order (bound by position).
LEGACY_CSV_COLUMNS: tuple[str, ...] = (
    "tripduration", "starttime", "stoptime",
    "start station id", "start station name",
    "start station latitude", "start station longitude",
    "end station id", "end station name",
    "end station latitude", "end station longitude",
    "bikeid", "usertype", "birth year", "gender",
)

# Current CSV columns, in file order (bound by position).
CURRENT_CSV_COLUMNS: tuple[str, ...] = (
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id",
    "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual",
)

LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "ingestion_timestamp", "schema_era")

ERA_CSV_COLUMNS = {"legacy": LEGACY_CSV_COLUMNS, "current": CURRENT_CSV_COLUMNS}


def table_column_name(csv_name: str) -> str:
    """Raw-table column name of a CSV column: spaces become underscores."""
    return csv_name.replace(" ", "_")


LEGACY_RAW_COLUMNS = tuple(table_column_name(c) for c in LEGACY_CSV_COLUMNS) + LINEAGE_COLUMNS
CURRENT_RAW_COLUMNS = CURRENT_CSV_COLUMNS + LINEAGE_COLUMNS


def all_string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


LEGACY_RAW_SCHEMA = all_string_schema(LEGACY_RAW_COLUMNS)
CURRENT_RAW_SCHEMA = all_string_schema(CURRENT_RAW_COLUMNS)

# The 18 conformed trip columns and their types, in output order.
TRIP_FIELDS: tuple[tuple[str, str], ...] = (
    ("ride_id", "string"),
    ("rideable_type", "string"),
    ("started_at", "timestamp"),
    ("ended_at", "timestamp"),
    ("trip_duration_seconds", "bigint"),
    ("start_station_id", "string"),
    ("start_station_name", "string"),
    ("start_lat", "double"),
    ("start_lng", "double"),
    ("end_station_id", "string"),
    ("end_station_name", "string"),
    ("end_lat", "double"),
    ("end_lng", "double"),
    ("rider_type", "string"),
    ("bike_id", "string"),
    ("source_file", "string"),
    ("ingestion_timestamp", "timestamp"),
    ("schema_era", "string"),
)
TRIP_COLUMNS: tuple[str, ...] = tuple(n for n, _ in TRIP_FIELDS)

# Columns that describe the ride itself (lineage excluded).
TRIP_VALUE_COLUMNS: tuple[str, ...] = tuple(
    c for c in TRIP_COLUMNS if c not in LINEAGE_COLUMNS
)

SILVER_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + ("is_complete_trip", "is_over24hour_trip")

MART_COLUMNS = {
    "trips_by_station_hour": (
        "start_station_id", "start_station_name", "trip_date", "trip_hour",
        "trip_count", "member_trip_count", "casual_trip_count",
    ),
    "member_vs_casual": (
        "trip_date", "rider_type", "trip_count",
        "avg_trip_duration_seconds", "median_trip_duration_seconds",
    ),
    "popular_routes": (
        "start_station_id", "start_station_name", "end_station_id", "end_station_name",
        "trip_count", "avg_trip_duration_seconds",
    ),
    "station_net_flow": (
        "station_id", "station_name", "activity_date",
        "departure_count", "arrival_count", "net_flow",
    ),
}
