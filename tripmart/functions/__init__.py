"""Column expressions used across the warehouse (all JVM-side built-ins)."""

from tripmart.functions.numeric import safe_bigint, safe_double
from tripmart.functions.timestamps import (
    duration_seconds,
    parse_timestamp_any,
    parse_timestamp_iso,
    parse_timestamp_millis,
)
from tripmart.functions.trips import (
    date_and_hour,
    flag_complete_trip,
    flag_over_24h,
    net_difference,
    recode_rider_type,
    synthetic_ride_id,
    typed_null,
)

__all__ = [
    "date_and_hour", "duration_seconds", "flag_complete_trip", "flag_over_24h",
    "net_difference", "parse_timestamp_any", "parse_timestamp_iso",
    "parse_timestamp_millis", "recode_rider_type", "safe_bigint", "safe_double",
    "synthetic_ride_id", "typed_null",
]
