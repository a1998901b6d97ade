"""The silver trip table: conformed, deduplicated, validated and flagged.

Deduplication comes first and validation second, so a ride whose newest
copy is invalid disappears even when an older copy was valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import SilverOptions
from tripmart.functions import flag_complete_trip, flag_over_24h
from tripmart.operators import filters as P
from tripmart.operators.dedup import keep_latest
from tripmart.plans.conform import conformed_trips
from tripmart.schemas import SILVER_COLUMNS

# Validation rules in the order they are reported.
REJECTION_RULES = (
    "non_positive_duration",
    "missing_station",
    "outside_box",
    "before_era",
    "not_chronological",
)


def rule_predicates(opts: SilverOptions) -> list[tuple[str, Column]]:
    """(reason, test) pairs; a row passing every test is kept."""
    rules = [
        ("non_positive_duration", P.positive_duration()),
        ("missing_station", P.stations_present()),
        ("outside_box", P.inside_box(opts.box)),
        ("before_era", P.within_era(opts.era_start)),
        ("not_chronological", P.chronological()),
    ]
    if opts.keep_incomplete:
        rules = [r for r in rules if r[0] != "missing_station"]
    return rules


def all_rules_pass(opts: SilverOptions) -> Column:
    cond = F.lit(True)
    for _, test in rule_predicates(opts):
        cond = cond & F.coalesce(test, F.lit(False))
    return cond


def first_failed_rule(opts: SilverOptions) -> Column:
    """Name of the first rule a row fails (a NULL test fails), else NULL."""
    expr = None
    for reason, test in rule_predicates(opts):
        failed = ~F.coalesce(test, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def add_flags(df: DataFrame, opts: SilverOptions) -> DataFrame:
    return (df.withColumn("is_complete_trip", flag_complete_trip())
              .withColumn("is_over24hour_trip", flag_over_24h(threshold=opts.over_seconds)))


def silver_from_trips(trips: DataFrame, opts: SilverOptions = SilverOptions()) -> DataFrame:
    """Silver rows from conformed trips (both eras stacked)."""
    latest = keep_latest(trips)
    valid = latest.filter(all_rules_pass(opts))
    flagged = add_flags(valid, opts).select(*SILVER_COLUMNS)
    return P.filter_source_slice(flagged, opts.slice_token)


def silver_trips(legacy_raw: DataFrame, current_raw: DataFrame,
                 opts: SilverOptions = SilverOptions()) -> DataFrame:
    """Silver trips from the two raw tables."""
    trips = conformed_trips(legacy_raw, current_raw, opts.legacy_formats, opts.current_format)
    return silver_from_trips(trips, opts)


def rejected_trips(legacy_raw: DataFrame, current_raw: DataFrame,
                   opts: SilverOptions = SilverOptions()) -> DataFrame:
    """Newest copies of rides that silver drops, with the first rule each fails."""
    trips = conformed_trips(legacy_raw, current_raw, opts.legacy_formats, opts.current_format)
    latest = keep_latest(trips)
    return (latest.withColumn("reason", first_failed_rule(opts))
                  .filter(F.col("reason").isNotNull())
                  .select("ride_id", "schema_era", "source_file", "reason"))


def silver_rejection_summary(legacy_raw: DataFrame, current_raw: DataFrame,
                             opts: SilverOptions = SilverOptions()) -> DataFrame:
    """Where every raw row ends up: kept, superseded, or the first rule it fails.

    Only the newest copy of each ride is ranked (the skew-safe top-1); every
    other raw row is superseded, so per era superseded = raw rows - survivors
    of that era.  All counts are partial-then-final aggregates."""
    trips = conformed_trips(legacy_raw, current_raw, opts.legacy_formats, opts.current_format)
    survivors = keep_latest(trips)
    outcome = F.coalesce(first_failed_rule(opts), F.lit("kept"))
    by_outcome = (survivors.select("schema_era", outcome.alias("outcome"))
                  .groupBy("schema_era", "outcome").agg(F.count(F.lit(1)).alias("n")))
    raw_rows = trips.groupBy("schema_era", F.lit("superseded").alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    # A few rows per era are left: all raw rows, and the survivors by outcome.
    is_raw = F.col("outcome") == "superseded"
    survivors_of_era = F.coalesce(F.sum(F.when(~is_raw, F.col("n"))).over(Window.partitionBy("schema_era")), F.lit(0))
    return by_outcome.unionByName(raw_rows).withColumn(
        "n", F.when(is_raw, F.col("n") - survivors_of_era).otherwise(F.col("n"))).filter(F.col("n") > 0)
