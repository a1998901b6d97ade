"""Raw texts that no longer convert, per source month.

Lenient typing turns an unknown time format into NULL, and silver then drops the
ride. Counting such losses by month shows a changed format at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import parse_timestamp_any, parse_timestamp_iso, parse_timestamp_millis, safe_bigint, safe_double
from tripmart.plans.analysis import source_month_key

# For each conformed column: the raw column and how its text is typed.
LEGACY_TYPING = {
    "started_at": ("starttime", parse_timestamp_any),
    "ended_at": ("stoptime", parse_timestamp_any),
    "trip_duration_seconds": ("tripduration", safe_bigint),
    "start_lat": ("start_station_latitude", safe_double),
    "start_lng": ("start_station_longitude", safe_double),
    "end_lat": ("end_station_latitude", safe_double),
    "end_lng": ("end_station_longitude", safe_double),
    "ingestion_timestamp": ("ingestion_timestamp", parse_timestamp_iso),
}
CURRENT_TYPING = {
    "started_at": ("started_at", parse_timestamp_millis),
    "ended_at": ("ended_at", parse_timestamp_millis),
    **{c: (c, safe_double) for c in ("start_lat", "start_lng", "end_lat", "end_lng")},
    "ingestion_timestamp": ("ingestion_timestamp", parse_timestamp_iso),
}


def _losses(raw: DataFrame, era: str, typing: dict) -> DataFrame:
    def lost(text: str, convert) -> Column:
        return F.when(convert(text).isNull(), F.col(text))

    texts = raw.select(source_month_key("source_file").alias("month_key"), *[
        F.struct(F.col(text).alias("text"), lost(text, convert).alias("lost")).alias(name)
        for name, (text, convert) in typing.items()])
    months = texts.groupBy("month_key").agg(*[
        F.struct(F.lit(name).alias("column_name"), F.count(F.col(name)["text"]).alias("texts"),
                 F.count(F.col(name)["lost"]).alias("lost"), F.max(F.col(name)["lost"]).alias("example")).alias(name)
        for name in typing])
    return months.select(F.lit(era).alias("schema_era"), "month_key", F.inline(F.array(*typing))).filter("lost > 0")


def typing_losses_by_month(legacy_raw: DataFrame, current_raw: DataFrame) -> DataFrame:
    """Per era, source month and column: texts, those that typing loses, and one of them."""
    return _losses(legacy_raw, "legacy", LEGACY_TYPING).unionByName(
        _losses(current_raw, "current", CURRENT_TYPING))
