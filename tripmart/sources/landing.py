"""Month CSVs assembled from archive member lines, and their landing.

A month's records are its members' lines in path order, each member's first
line being its header.  No task sorts or numbers a whole month or a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import CURRENT_YEARS, LEGACY_YEARS
from tripmart.functions.text import (
    decode_utf8,
    drop_final_cr,
    drop_leading_bom,
    expected_header_tokens,
    is_valid_utf8_bytes,
    normalize_header_tokens,
    split_csv_fields,
)
from tripmart.schemas import CURRENT_CSV_COLUMNS, LEGACY_CSV_COLUMNS
from tripmart.sources.archives import routed_members
from tripmart.sources.tables import stored


def era_of_month(month_key, legacy_years=LEGACY_YEARS, current_years=CURRENT_YEARS) -> Column:
    """'legacy' or 'current' from a yyyyMM key's year, else NULL."""
    year = F.substring(F.col(month_key) if isinstance(month_key, str) else month_key, 1, 4).cast("int")
    return (F.when(year.isin(list(legacy_years)), F.lit("legacy"))
            .when(year.isin(list(current_years)), F.lit("current")))


LINE_ORDER = ["month_key", "sort_path", "member_id", "line_no"]


def numbered_lines(routed: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of routed members, copies removed, with their month record number.

    Columns: month_key, member_id, sort_path, is_header, text, record_no (0 for every
    member's first line; 1.. for data lines in month order).  The month header is chosen
    separately (see :func:`month_headers`).

    The lines are shuffled once, by ranges of their order, so a large file spreads over many
    tasks. Each task numbers its own lines; a row per task and file then tells how many
    records come before.
    """
    routed = stored(routed.select("member_id", "month_key", "sort_path"), "routed-members")
    ranged = lines.select("member_id", "line_no", "line_bytes").join(routed, "member_id").repartitionByRange(*LINE_ORDER)
    # Copies are in the same range, so removing them moves no row.
    ordered = ranged.dropDuplicates(LINE_ORDER).sortWithinPartitions(*LINE_ORDER)
    task = F.spark_partition_id()
    placed = stored(ordered.select(
        "month_key", "sort_path", "member_id", drop_final_cr(decode_utf8("line_bytes")).alias("text"),
        task.alias("task"), (F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)).alias("place")),
        "ordered-lines")
    runs = placed.groupBy("month_key", "sort_path", "member_id", "task").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    of_member = Window.partitionBy("month_key", "member_id").orderBy("task")
    earlier = Window.partitionBy("month_key").orderBy("sort_path", "member_id", "task").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("headers", (F.row_number().over(of_member) == 1).cast("int")).withColumn(
        "before", F.coalesce(F.sum(F.col("n") - F.col("headers")).over(earlier), F.lit(0)))
    runs = stored(runs.select("task", "member_id", "first", "headers", "before"), "line-runs")
    inside = F.col("place") - F.col("first")
    is_header = (inside == 0) & (F.col("headers") == 1)
    return placed.join(runs, ["task", "member_id"]).select(
        "month_key", "member_id", "sort_path", is_header.alias("is_header"), "text",
        F.when(is_header, F.lit(0)).otherwise(F.col("before") + inside + 1 - F.col("headers")).cast("bigint").alias("record_no"))


def month_headers(numbered: DataFrame) -> DataFrame:
    """The header line of each month: first line of its first member with lines."""
    heads = numbered.filter("is_header")
    first = F.min(F.struct("sort_path", "member_id", "text"))
    return (heads.groupBy("month_key").agg(first.alias("h"))
            .select("month_key", F.col("h.member_id").alias("member_id"),
                    F.col("h.text").alias("text")))


def combine_month_csvs(objects: DataFrame, members: DataFrame, lines: DataFrame) -> DataFrame:
    """Each month's records under its first file's header, split into fields."""
    numbered = numbered_lines(routed_members(objects, members), lines)
    header = month_headers(numbered).select(
        "month_key", F.lit(0).cast("bigint").alias("record_no"), "member_id",
        split_csv_fields("text").alias("fields"))
    data = numbered.filter(~F.col("is_header")).select(
        "month_key", "record_no", "member_id", split_csv_fields("text").alias("fields"))
    return header.unionByName(data)


def month_summary(routed: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per month with a routed member: file and record counts, header."""
    files = routed.groupBy("month_key").agg(F.count(F.lit(1)).alias("n_files"))
    records = (numbered.filter(~F.col("is_header")).groupBy("month_key")
               .agg(F.count(F.lit(1)).alias("n_records")))
    header = month_headers(numbered).select("month_key", split_csv_fields("text").alias("header"))
    return (files.join(records, ["month_key"], "left").join(header, ["month_key"], "left")
            .select("month_key", F.substring("month_key", 1, 4).alias("year"), "n_files",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    "header"))


def first_lines(lines: DataFrame) -> DataFrame:
    """Each member's first line (by line_no): member_id, line_bytes."""
    first = F.min(F.struct("line_no", "line_bytes"))
    return (lines.groupBy("member_id").agg(first.alias("f"))
            .select("member_id", F.col("f.line_bytes").alias("line_bytes")))


def header_text(line_bytes) -> Column:
    return drop_final_cr(drop_leading_bom(decode_utf8(line_bytes)))


def normalize_header(lines: DataFrame) -> DataFrame:
    """Comparable header tokens of every member with at least one line."""
    return first_lines(lines).select(
        "member_id", normalize_header_tokens(header_text("line_bytes")).alias("tokens"))


def expected_tokens_for(era: Column) -> Column:
    legacy = F.array(*[F.lit(t) for t in expected_header_tokens(LEGACY_CSV_COLUMNS)])
    current = F.array(*[F.lit(t) for t in expected_header_tokens(CURRENT_CSV_COLUMNS)])
    return F.when(era == "legacy", legacy).otherwise(current)


def audit_headers(objects: DataFrame, members: DataFrame, lines: DataFrame) -> DataFrame:
    """Routed files whose header differs from their era's fixed schema."""
    routed = routed_members(objects, members).select("member_id", "month_key")
    heads = first_lines(lines).join(routed, ["member_id"])
    era = F.when(F.substring("month_key", 1, 4).cast("int").isin(list(LEGACY_YEARS)),
                 F.lit("legacy")).otherwise(F.lit("current"))
    text = header_text("line_bytes")
    return (heads.filter(normalize_header_tokens(text) != expected_tokens_for(era))
            .select("member_id", "month_key", text.alias("header")))


def malformed_landing_records(objects: DataFrame, members: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines that are not UTF-8, are empty, or have the wrong field count."""
    routed = stored(routed_members(objects, members).select("member_id", "month_key"), "routed-members")
    first_no = stored(lines.groupBy("member_id").agg(F.min("line_no").alias("_first")), "first-lines")
    data = (lines.dropDuplicates(["member_id", "line_no"])
            .join(routed, ["member_id"]).join(first_no, ["member_id"])
            .filter(F.col("line_no") != F.col("_first")))
    fields = split_csv_fields(drop_final_cr(decode_utf8("line_bytes")))
    legacy = F.substring("month_key", 1, 4).cast("int").isin(list(LEGACY_YEARS))
    expected = F.when(legacy, F.lit(len(LEGACY_CSV_COLUMNS))).otherwise(F.lit(len(CURRENT_CSV_COLUMNS)))
    checked = data.select("member_id", "line_no", "month_key",
                          F.size(fields).cast("int").alias("n_fields"),
                          expected.cast("int").alias("expected"),
                          is_valid_utf8_bytes("line_bytes").alias("_valid"))
    problem = (F.when(~F.col("_valid"), F.lit("bad_utf8"))
               .when(F.col("n_fields") == 0, F.lit("empty"))
               .when(F.col("n_fields") < F.col("expected"), F.lit("short"))
               .when(F.col("n_fields") > F.col("expected"), F.lit("long")))
    return (checked.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .drop("_valid"))


def scan_raw_csv(objects: DataFrame, members: DataFrame, lines: DataFrame,
                 era: str = "current") -> DataFrame:
    """Landed records of one era bound by position to the fixed all-string schema."""
    columns = CURRENT_CSV_COLUMNS if era == "current" else LEGACY_CSV_COLUMNS
    recs = combine_month_csvs(objects, members, lines)
    # The current era has no end here.
    year = F.substring("month_key", 1, 4).cast("int")
    in_era = year >= min(CURRENT_YEARS) if era == "current" else year.isin(list(LEGACY_YEARS))
    recs = recs.filter((F.col("record_no") >= 1) & in_era & (F.size("fields") > 0))

    def field(i: int) -> Column:
        v = F.try_element_at(F.col("fields"), F.lit(i + 1))
        return F.when(v != "", v)

    return recs.select("month_key", "record_no",
                       *[field(i).alias(c.replace(" ", "_")) for i, c in enumerate(columns)])


def scan_by_era(objects: DataFrame, members: DataFrame) -> DataFrame:
    """Schema era of every month that lands."""
    months = routed_members(objects, members).select("month_key").distinct()
    return (months.select("month_key", era_of_month("month_key").alias("era"))
            .filter(F.col("era").isNotNull()))
