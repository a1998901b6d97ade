"""Trip-level column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import OVER_24H_SECONDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def synthetic_ride_id(bikeid, starttime, prefix: str = "legacy") -> Column:
    """``prefix + bikeid + starttime`` with no separator; NULL if either is NULL."""
    return F.concat(F.lit(prefix), _col(bikeid), _col(starttime))


def typed_null(data_type: str) -> Column:
    """A NULL of the given type, for a column one era lacks."""
    return F.lit(None).cast(data_type)


def recode_rider_type(usertype) -> Column:
    """'Subscriber' -> 'member', 'Customer' -> 'casual' (exact), else lower-cased."""
    u = _col(usertype)
    return (F.when(u == "Subscriber", F.lit("member"))
            .when(u == "Customer", F.lit("casual"))
            .otherwise(F.lower(u)))


def flag_complete_trip(start_station_id="start_station_id",
                       end_station_id="end_station_id") -> Column:
    """True when both station ids are present; never NULL."""
    return _col(start_station_id).isNotNull() & _col(end_station_id).isNotNull()


def flag_over_24h(duration="trip_duration_seconds", threshold: int = OVER_24H_SECONDS) -> Column:
    """True when the duration is strictly above ``threshold``; false for NULL."""
    return F.coalesce(_col(duration) > F.lit(threshold), F.lit(False))


def date_and_hour(ts) -> tuple[Column, Column]:
    """UTC calendar date and hour (0-23) of a timestamp."""
    t = _col(ts)
    return F.to_date(t), F.hour(t).cast("int")


def net_difference(departures, arrivals) -> Column:
    """Zero-filled departures minus zero-filled arrivals."""
    return F.coalesce(_col(departures), F.lit(0)) - F.coalesce(_col(arrivals), F.lit(0))
