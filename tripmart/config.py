"""Defaults of the trip warehouse.  Every job takes these as parameters."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Legacy time formats, tried in this order (first match wins).
LEGACY_TIME_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss.SSSS",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy HH:mm:ss",
    "M/d/yyyy H:mm",
)

# Current-era start and end times carry 1-3 fraction digits.
CURRENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Service-area box: (lat_min, lat_max, lng_min, lng_max), inclusive.
SERVICE_BOX: tuple[float, float, float, float] = (40.4, 41.0, -74.3, -73.6)

# Trips longer than this many seconds are flagged.
OVER_24H_SECONDS = 86400

# First instant of the current schema era; earlier current-era trips are dropped.
CURRENT_ERA_START = _dt.datetime(2020, 1, 1)

# Years whose landed files use each schema.
LEGACY_YEARS: tuple[int, ...] = tuple(range(2014, 2020))
CURRENT_YEARS: tuple[int, ...] = tuple(range(2020, 2027))

# Expected archives: one per year, then one per month.
YEARLY_ARCHIVE_YEARS: tuple[int, int] = (2014, 2023)
MONTHLY_ARCHIVE_RANGE: tuple[str, str] = ("202401", "202605")

# Quick-build slice token.
CI_SLICE_TOKEN = "202401"

# Rider types accepted by the checks.
ACCEPTED_RIDER_TYPES: tuple[str, ...] = ("member", "casual")

# Accepted duration range of the checks, inclusive.
DURATION_RANGE: tuple[int, int] = (1, 999999999)

# Earliest accepted trip time in the checks.
EARLIEST_TRIP_TIME = _dt.datetime(2013, 1, 1)


@dataclass(frozen=True)
class SilverOptions:
    """Parameters of the silver build."""

    legacy_formats: tuple[str, ...] = LEGACY_TIME_FORMATS
    current_format: str = CURRENT_TIME_FORMAT
    box: tuple[float, float, float, float] = SERVICE_BOX
    era_start: _dt.datetime = CURRENT_ERA_START
    over_seconds: int = OVER_24H_SECONDS
    keep_incomplete: bool = False
    slice_token: str | None = None
