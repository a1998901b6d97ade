"""A small hand-worked case through silver and all four marts.

The rows are made up for the test: two stations, A ('Alpha') and B
('Beta'), legacy trips in January 2019 and current-era trips on 2024-01-10,
with one defect or edge per row.
"""

import datetime as dt

import pytest

from tripmart.plans import silver
from tripmart.schemas import CURRENT_RAW_COLUMNS, LEGACY_RAW_COLUMNS

T1 = "2026-06-01T00:00:00+00:00"
T2 = "2026-06-02T00:00:00+00:00"
A = ("A", "Alpha", "40.75", "-73.99")
B = ("B", "Beta", "40.75", "-73.99")


def legacy_row(bike, start, stop, duration, route, usertype):
    s, e = route
    return (duration, start, stop, s[0], s[1], s[2], s[3], e[0], e[1], e[2], e[3],
            str(bike), usertype, "1980", "1", "landing/2019/201901-trips.csv", T1, "legacy")


def current_row(ride, start, end, route, rider, ingested=T1, start_lat=None, start_name=None,
                coords=None, end_id_null=False):
    s, e = route
    slat, slng, elat, elng = coords or (s[2], s[3], e[2], e[3])
    return (ride, "classic_bike", start, end, start_name or s[1], s[0], e[1],
            None if end_id_null else e[0], start_lat or slat, slng, elat, elng, rider,
            "landing/2024/202401-trips.csv", ingested, "current")


D = "2024-01-10"
LEGACY = [
    legacy_row(1, "2019-01-05 08:00:00.1230", "2019-01-05 08:10:00.4560", "600", (A, B), "Subscriber"),
    legacy_row(2, "2019-01-05 08:30:00", "2019-01-05 08:50:00", "1200", (A, B), "Customer"),
    legacy_row(3, "1/5/2019 09:00:00", "1/5/2019 09:05:00", "300", (B, A), "Subscriber"),
    legacy_row(4, "1/5/2019 23:50", "1/6/2019 0:10", "1200", (A, B), "Subscriber"),
    legacy_row(5, "1/5/2019 9:00:00", "1/5/2019 9:05:00", "300", (A, B), "Subscriber"),
    legacy_row(6, "1/5/2019 9:00", "1/5/2019 9:00", "45", (A, B), "Subscriber"),
    legacy_row(7, "2019-01-05 09:00:00", "2019-01-05 09:00:12", "12.0", (A, B), "Customer"),
    legacy_row(8, "2019-01-05 10:00:00", "2019-01-05 10:15:00", "900", (A, A), None),
]
CURRENT = [
    current_row("r1", f"{D} 08:00:00.000", f"{D} 08:10:00.000", (A, B), "member"),
    current_row("r1", f"{D} 08:00:00.000", f"{D} 08:12:00.000", (A, B), "member", ingested=T2),
    current_row("r2", f"{D} 08:00:00.000", f"{D} 08:10:00.000", (A, B), "member"),
    current_row("r2", f"{D} 08:00:00.000", f"{D} 08:10:00.000", (A, B), "member", ingested=T2,
                start_lat="45.5"),
    current_row("r3", f"{D} 09:00:00.900", f"{D} 09:00:01.100", (B, A), "casual"),
    current_row("r4", f"{D} 10:00:00.000", "2024-01-11 10:00:00.000", (A, B), "casual"),
    current_row("r5", f"{D} 10:00:00.000", "2024-01-11 10:00:01.000", (A, B), "casual"),
    current_row("r6", f"{D} 10:00:00.000", f"{D} 10:05:00.000", (A, B), "member", end_id_null=True),
    current_row("r7", "2019-12-31 23:50:00.000", "2020-01-01 00:10:00.000", (A, B), "member"),
    current_row("r8", f"{D} 10:00:00", f"{D} 10:05:00", (A, B), "member"),
    current_row("r9", f"{D} 11:00:00.000", f"{D} 11:05:00.000", (A, B), "member",
                start_name="Alpha (old)", coords=("40.4", "-74.3", "41.0", "-73.6")),
]


@pytest.fixture(scope="module")
def hand_silver(spark):
    legacy = spark.createDataFrame(LEGACY, ", ".join(f"`{c}` string" for c in LEGACY_RAW_COLUMNS))
    current = spark.createDataFrame(CURRENT, ", ".join(f"`{c}` string" for c in CURRENT_RAW_COLUMNS))
    return silver.silver_trips(legacy, current).cache()


def d(s):
    return dt.date.fromisoformat(s)


def test_silver_rows(hand_silver):
    rows = {r["ride_id"]: r for r in hand_silver.collect()}
    assert len(rows) == 10
    assert rows["r1"]["trip_duration_seconds"] == 720
    assert "r2" not in rows
    assert rows["r3"]["trip_duration_seconds"] == 1
    assert rows["r4"]["is_over24hour_trip"] is False
    assert rows["r5"]["is_over24hour_trip"] is True
    assert all(r["is_complete_trip"] for r in rows.values())
    legacy_ids = sorted(k for k in rows if k.startswith("legacy"))
    assert [k[6] for k in legacy_ids] == ["1", "2", "3", "4", "8"]


def test_rejections_and_summary(spark):
    legacy = spark.createDataFrame(LEGACY, ", ".join(f"`{c}` string" for c in LEGACY_RAW_COLUMNS))
    current = spark.createDataFrame(CURRENT, ", ".join(f"`{c}` string" for c in CURRENT_RAW_COLUMNS))
    reasons = {r["ride_id"]: r["reason"] for r in silver.rejected_trips(legacy, current).collect()}
    assert reasons["r2"] == "outside_box"
    assert reasons["r6"] == "missing_station"
    assert reasons["r7"] == "before_era"
    # No fraction: started_at is NULL, so the era test is NULL and fails first.
    assert reasons["r8"] == "before_era"
    assert reasons["legacy72019-01-05 09:00:00"] == "non_positive_duration"
    summary = {(r["schema_era"], r["outcome"]): r["n"]
               for r in silver.silver_rejection_summary(legacy, current).collect()}
    assert summary[("current", "superseded")] == 2
    assert summary[("current", "kept")] == 5
    assert summary[("legacy", "kept")] == 5
    assert sum(v for (e, _), v in summary.items() if e == "current") == len(CURRENT)
    assert sum(v for (e, _), v in summary.items() if e == "legacy") == len(LEGACY)
