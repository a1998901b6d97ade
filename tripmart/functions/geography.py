"""Distances on the earth as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000


def great_circle_metres(lat, lng, other_lat, other_lng) -> Column:
    """Distance between two places given in degrees, rounded to the nearest metre."""
    half_lat, half_lng = F.radians(other_lat - lat) / 2, F.radians(other_lng - lng) / 2
    squared = (F.pow(F.sin(half_lat), F.lit(2))
               + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lng), F.lit(2)))
    return F.round(2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(squared, F.lit(1.0))))).cast("int")
