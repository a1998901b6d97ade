"""Incremental silver over several appended batches equals a full rebuild."""

import os
import tempfile

from oracle import assert_same_multiset, spark_rows
from tripmart.plans import silver
from tripmart.schemas import CURRENT_RAW_COLUMNS, CURRENT_RAW_SCHEMA, LEGACY_RAW_SCHEMA
from tripmart.sources.tables import Lakehouse
from tripmart.streaming.silver_merge import SilverMerge

T1, T2, T0 = "2026-06-01T00:00:00+00:00", "2026-06-02T00:00:00+00:00", "2026-05-01T00:00:00+00:00"


def row(ride, end, ingested, lat="40.75"):
    return (ride, "classic_bike", "2024-01-10 08:00:00.000", end, "Alpha", "A", "Beta", "B",
            lat, "-73.99", "40.75", "-73.99", "member", "f/202401.csv", ingested, "current")


def test_merge_over_batches(spark):
    # Made-up copies of rides arriving in three appends: a newer copy, a newer
    # invalid copy, and a late copy with an older ingestion time.
    batches = [
        [row("r1", "2024-01-10 08:10:00.000", T1), row("r2", "2024-01-10 08:10:00.000", T1),
         row("r3", "2024-01-10 08:20:00.000", T1)],
        [row("r1", "2024-01-10 08:12:00.000", T2), row("r2", "2024-01-10 08:10:00.000", T2, lat="45.5")],
        [row("r3", "2024-01-10 09:20:00.000", T0), row(None, "2024-01-10 08:30:00.000", T1)],
    ]
    scratch = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    raw_dir = os.path.join(scratch, "raw_current")
    merge = SilverMerge(Lakehouse(spark, os.path.join(scratch, "lake")), "merge_test", n_buckets=4)
    for b in batches:
        spark.createDataFrame(b, CURRENT_RAW_SCHEMA).write.mode("append").parquet(raw_dir)
        merge.take("current", raw_dir, CURRENT_RAW_SCHEMA)
    # A restart with nothing new changes nothing.
    merge.take("current", raw_dir, CURRENT_RAW_SCHEMA)
    everything = spark.read.parquet(raw_dir)
    no_legacy = spark.createDataFrame([], LEGACY_RAW_SCHEMA)
    expected = silver.silver_trips(no_legacy, everything)
    got = merge.read()
    assert_same_multiset(spark_rows(got), spark_rows(expected), "merge")
    # The stored copies are in buckets, so the newest are found without a shuffle.
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    merge.compact()
    assert_same_multiset(spark_rows(merge.read()), spark_rows(expected), "compacted")
    assert_same_multiset(spark_rows(got), spark_rows(expected), "read before")
    ids = {r["ride_id"]: r for r in got.collect()}
    assert set(ids) == {"r1", "r3", None}
    assert ids["r1"]["trip_duration_seconds"] == 720
    assert ids["r3"]["trip_duration_seconds"] == 1200
    assert len(CURRENT_RAW_COLUMNS) == 16
