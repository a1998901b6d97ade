"""Trip analyses built on the raw, conformed and silver tables.

Grouped work is written as two-level aggregates (first by the key and a
finer value, then by the key) so that a key holding a large share of the
rows - the NULL ride id, a hot station or bike - is reduced in every map
task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import synthetic_ride_id
from tripmart.functions.timestamps import parse_timestamp_iso
from tripmart.operators.dedup import keep_latest
from tripmart.operators.filters import filter_mart_eligible
from tripmart.schemas import TRIP_VALUE_COLUMNS
from tripmart.sources.tables import stored

# Groups of rows whose checksums are compared before any rows are.
COMPARED_GROUPS = 16384


def _eq_keys(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def global_totals(legacy_raw: DataFrame, current_raw: DataFrame, silver: DataFrame) -> DataFrame:
    """One row of load and reconciliation totals (three one-row aggregates)."""
    eligible = F.col("is_complete_trip") & ~F.col("is_over24hour_trip")
    legacy = legacy_raw.agg(F.count(F.lit(1)).alias("legacy_rows"))
    current = current_raw.agg(F.count(F.lit(1)).alias("current_rows"))
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(eligible).cast("bigint").alias("eligible_rows"),
        F.sum(F.when(eligible, F.col("trip_duration_seconds"))).cast("bigint")
         .alias("eligible_duration_seconds"))
    return legacy.crossJoin(current).crossJoin(s)


def bronze_duplicate_report(trips: DataFrame) -> DataFrame:
    """Rides held by more than one raw row: copies, loads, versions, latest load."""
    version = F.struct(*[F.col(c) for c in TRIP_VALUE_COLUMNS])
    per_version = (trips.groupBy("ride_id", version.alias("version"))
                   .agg(F.count(F.lit(1)).alias("c"),
                        F.max("ingestion_timestamp").alias("mx")))
    per_ride = (per_version.groupBy("ride_id")
                .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("versions"),
                     F.max("mx").alias("latest_ingestion"))
                .filter(F.col("copies") > 1))
    loads = (trips.filter(F.col("ingestion_timestamp").isNotNull())
             .select("ride_id", "ingestion_timestamp").distinct()
             .groupBy("ride_id").agg(F.count(F.lit(1)).alias("loads")))
    p, l = per_ride.alias("p"), loads.alias("l")
    joined = p.join(l, F.col("p.ride_id").eqNullSafe(F.col("l.ride_id")), "left")
    return joined.select(
        F.col("p.ride_id").alias("ride_id"), "copies",
        F.coalesce(F.col("loads"), F.lit(0)).cast("bigint").alias("loads"),
        F.col("versions").cast("bigint"), "latest_ingestion")


def synthetic_id_collisions(legacy_raw: DataFrame) -> DataFrame:
    """Synthetic legacy ids built from more than one (bikeid, starttime) pair."""
    with_id = legacy_raw.select(synthetic_ride_id("bikeid", "starttime").alias("ride_id"),
                                "bikeid", "starttime")
    pairs = (with_id.filter(F.col("ride_id").isNotNull())
             .groupBy("ride_id", "bikeid", "starttime").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("ride_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("rows"))
            .filter(F.col("pairs") > 1))


def _station_events(trips: DataFrame, time_fn) -> DataFrame:
    start = trips.select(F.col("start_station_id").alias("station_id"),
                         F.col("start_station_name").alias("station_name"),
                         time_fn(F.col("started_at")).alias("t"))
    end = trips.select(F.col("end_station_id").alias("station_id"),
                       F.col("end_station_name").alias("station_name"),
                       time_fn(F.col("ended_at")).alias("t"))
    return start.unionByName(end)


def station_name_history(silver: DataFrame) -> DataFrame:
    """Each station id's names with first and last sighting; the most recently
    seen name (ties: greatest name) is current."""
    events = _station_events(silver, lambda c: c).filter(F.col("station_name").isNotNull())
    names = (events.groupBy("station_id", "station_name")
             .agg(F.min("t").alias("first_seen"), F.max("t").alias("last_seen"),
                  F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("station_id").orderBy(F.col("last_seen").desc_nulls_last(),
                                                 F.col("station_name").desc())
    return (names.withColumn("is_current", F.row_number().over(w) == 1)
            .select("station_id", "station_name", "first_seen", "last_seen", "events",
                    "is_current"))


def station_name_conflicts(silver: DataFrame) -> DataFrame:
    """Station-days where one id appears under several names (eligible trips)."""
    events = (_station_events(filter_mart_eligible(silver), F.to_date)
              .filter(F.col("station_name").isNotNull())
              .withColumnRenamed("t", "activity_date"))
    distinct_names = events.select("station_id", "activity_date", "station_name").distinct()
    return (distinct_names.groupBy("station_id", "activity_date")
            .agg(F.sort_array(F.collect_list("station_name")).alias("names"))
            .withColumn("n_names", F.size("names").cast("int"))
            .filter(F.col("n_names") > 1))


def source_month_key(source_file) -> Column:
    """First six consecutive digits of the file name at the end of the path."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    name = F.element_at(F.split(c, "/"), -1)
    key = F.regexp_extract(name, r"(\d{6})", 1)
    return F.when(key != "", key)


def monthly_reconciliation(legacy_raw: DataFrame, current_raw: DataFrame,
                           silver: DataFrame) -> DataFrame:
    """Raw, silver and eligible rows per era and source month."""
    keys = ["schema_era", "month_key"]
    raw = (legacy_raw.select("schema_era", "source_file")
           .unionByName(current_raw.select("schema_era", "source_file"))
           .select("schema_era", source_month_key("source_file").alias("month_key"))
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows")))
    s = (silver.select("schema_era", source_month_key("source_file").alias("month_key"),
                       (F.col("is_complete_trip") & ~F.col("is_over24hour_trip")).alias("eligible"))
         .groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_rows"),
                             F.count_if("eligible").cast("bigint").alias("eligible_rows")))
    r, t = raw.alias("r"), s.alias("s")
    joined = r.join(t, _eq_keys(r, t, keys), "left")
    return joined.select(
        F.col("r.schema_era").alias("schema_era"), F.col("r.month_key").alias("month_key"),
        "raw_rows",
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("eligible_rows", F.lit(0)).cast("bigint").alias("eligible_rows"))


def duration_quantiles_approx(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate monthly p50/p90/p99 duration per rider type."""
    q = F.percentile_approx("trip_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (filter_mart_eligible(silver, require_rider_type=True)
            .groupBy(F.trunc("started_at", "month").alias("trip_month"), "rider_type")
            .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
            .select("trip_month", "rider_type", "trip_count",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def daily_active_bikes_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and approximate distinct bikes per day (HyperLogLog++)."""
    return (filter_mart_eligible(silver).filter(F.col("bike_id").isNotNull())
            .groupBy(F.to_date("started_at").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("bike_id", rsd).alias("active_bikes")))


def bike_rebalancing_moves(silver: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next start differs from the
    previous end.

    Trips are ordered per (bike, day), so no bike's history is sorted in one
    task; the previous trip of a day's first trip is the last trip of the
    bike's latest earlier day, taken from a one-row-per-(bike, day) table."""
    trips = (filter_mart_eligible(silver).filter(F.col("bike_id").isNotNull())
             .select("bike_id", "ride_id", "started_at", "ended_at",
                     "start_station_id", "end_station_id",
                     F.to_date("started_at").alias("day")))
    in_day = Window.partitionBy("bike_id", "day").orderBy("started_at", "ride_id")
    prev_end = F.struct(F.col("ended_at").alias("ended_at"),
                        F.col("end_station_id").alias("end_station_id"))
    with_prev = trips.withColumn("prev", F.lag(prev_end).over(in_day))
    last_of_day = (trips.groupBy("bike_id", "day")
                   .agg(F.max(F.struct("started_at", "ride_id", "ended_at", "end_station_id"))
                        .alias("last")))
    by_day = Window.partitionBy("bike_id").orderBy("day")
    prev_day = (last_of_day.withColumn("prev_day_last", F.lag("last").over(by_day))
                .select("bike_id", "day",
                        F.struct(F.col("prev_day_last.ended_at").alias("ended_at"),
                                 F.col("prev_day_last.end_station_id").alias("end_station_id"))
                        .alias("prev_day"),
                        F.col("prev_day_last").isNotNull().alias("has_prev_day")))
    joined = with_prev.join(prev_day, ["bike_id", "day"], "left")
    prev = F.when(F.col("prev").isNotNull(), F.col("prev")).when(
        F.col("has_prev_day"), F.col("prev_day"))
    moves = joined.withColumn("p", prev).filter(
        F.col("p").isNotNull() & ~F.col("start_station_id").eqNullSafe(F.col("p.end_station_id")))
    return moves.select(
        "bike_id",
        F.col("p.end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
        F.col("p.ended_at").alias("moved_after"),
        F.col("started_at").alias("moved_before"),
        F.col("ride_id").alias("next_ride_id"))


def over_24h_trips(silver: DataFrame) -> DataFrame:
    """Kept trips longer than 24 hours."""
    return silver.filter(F.col("is_over24hour_trip")).select(
        "ride_id", "schema_era", "start_station_id", "end_station_id", "started_at",
        "ended_at", "trip_duration_seconds", "rider_type", "bike_id")


def ride_corrections(trips: DataFrame) -> DataFrame:
    """Fields a later load changed, newest copy against the best earlier copy.

    Each load's best copy of a ride is found first; the last two are then neighbours.
    """
    loads = keep_latest(trips.filter(F.col("ride_id").isNotNull()), keys=("ride_id", "ingestion_timestamp"))
    by_load = Window.partitionBy("ride_id").orderBy(F.col("ingestion_timestamp").desc_nulls_last())
    pairs = (loads.withColumn("earlier", F.lead(F.struct("ingestion_timestamp", *TRIP_VALUE_COLUMNS)).over(by_load))
             .withColumn("load_rank", F.row_number().over(by_load))
             .filter((F.col("load_rank") == 1) & F.col("earlier.ingestion_timestamp").isNotNull()))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"earlier.{c}")), F.lit(c)) for c in TRIP_VALUE_COLUMNS]))
    return (pairs.select("ride_id", "schema_era", F.col("earlier.ingestion_timestamp").alias("previous_ingestion"),
                         F.col("ingestion_timestamp").alias("latest_ingestion"), changed.alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


def grow_raw_for_reload(raw: DataFrame, reload_text: Column) -> DataFrame:
    """Raw rows plus, once more, every row of each source file's latest load,
    stamped with ``reload_text`` as its ingestion time."""
    ts = parse_timestamp_iso("ingestion_timestamp")
    # One row per file: stored, so that Spark knows its size and leaves the raw rows where they are.
    latest = stored(raw.groupBy("source_file").agg(F.max(ts).alias("_latest")), "latest-loads")
    # A row and its repeat are made side by side, so only the newer one of a ride is ever shuffled.
    own = F.col("ingestion_timestamp")
    times = F.when(ts == F.col("_latest"), F.array(own, reload_text)).otherwise(F.array(own))
    return raw.join(latest, ["source_file"], "left").withColumn("_time", F.explode(times)).withColumn(
        "ingestion_timestamp", F.col("_time")).select(*raw.columns)


def multiset_difference(before: DataFrame, after: DataFrame, mart: str,
                        float_digits: int = 6) -> DataFrame:
    """(mart, rows_before, rows_after, differing) for two versions of a mart;
    doubles are compared after rounding to ``float_digits`` decimals.

    Rows are dealt into groups by their hash. Groups whose checksums agree hold the same
    rows, so only the rows of the other groups are matched one by one.
    """
    cols = [F.round(F.col(f.name), float_digits).alias(f.name)
            if f.dataType.typeName() == "double" else F.col(f.name)
            for f in before.schema.fields]
    # Hashes pass over NULLs, so where they are counts too.
    hashed = [F.col(c) for c in before.columns] + [F.isnull(c) for c in before.columns]
    sides = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))).withColumn(
        "_group", F.pmod(F.xxhash64(*hashed), F.lit(COMPARED_GROUPS)))
    # 40 bits of each hash, so that sums of millions of rows stay within a long.
    sums = [F.sum((F.col("_b") - F.col("_a")) * F.shiftright(F.xxhash64(F.lit(seed), *hashed), 24)).alias(f"_sum{seed}")
            for seed in (1, 2)]
    groups = stored(sides.groupBy("_group").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"), *sums), "mart-checksums")
    unlike = groups.filter("_b <> _a OR _sum1 <> 0 OR _sum2 <> 0").select("_group")
    differing = sides.join(F.broadcast(unlike), "_group", "left_semi").groupBy(*before.columns).agg(
        F.abs(F.sum("_b") - F.sum("_a")).alias("_n")).agg(F.sum("_n").alias("differing"))
    return groups.agg(F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after")).crossJoin(differing).select(
        F.lit(mart).alias("mart"),
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce("differing", F.lit(0)).cast("bigint").alias("differing"))
