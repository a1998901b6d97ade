"""Archive listings: which CSV members of which zip archives feed which month.

Archives are yearly (``2016-tripdata.zip``) or monthly (``202401-tripdata.zip``).
Inside yearly archives months appear as folders or zips named ``1_January``,
``01 - January``, ``202001-tripdata`` and so on, optionally under one
wrapper folder.  Everything here is a column expression over the member
listing, so no archive bytes pass through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.config import MONTHLY_ARCHIVE_RANGE, YEARLY_ARCHIVE_YEARS
from tripmart.session import ensure_checkpoint_dir

# English month names; a name beats the number in front of it.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

# Leading six digits: a yyyyMM key.
SIX_DIGIT_KEY = r"^(\d{6})"
# One or two digits, separators, then a word: '1_January', '01 - January'.
NUMBERED_MONTH = r"^(\d{1,2})[_\-\s]+([A-Za-z]+)"

ZIP_MAGIC_HEX = "504B0304"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(entry_name, year) -> Column:
    """yyyyMM key of an entry name, or NULL when it follows no convention."""
    name, y = _col(entry_name), _col(year)
    six = F.regexp_extract(name, SIX_DIGIT_KEY, 1)
    number = F.regexp_extract(name, NUMBERED_MONTH, 1)
    word = F.lower(F.regexp_extract(name, NUMBERED_MONTH, 2))
    month_from_word = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), word)
    month_number = F.when(number != "", number.cast("int"))
    return (F.when(six != "", six)
            .when((number != "") & (month_from_word > 0),
                  F.concat(y, F.lpad(month_from_word.cast("string"), 2, "0")))
            .when(month_number.between(1, 12), F.concat(y, F.lpad(number, 2, "0"))))


def path_segments(path) -> Column:
    """Non-empty '/'-separated segments of a path (empty array for NULL)."""
    return F.filter(F.split(F.coalesce(_col(path), F.lit("")), "/"), lambda s: s != "")


def entry_name(member_path) -> Column:
    return F.coalesce(F.try_element_at(path_segments(member_path), F.lit(-1)), F.lit(""))


def archive_listing(objects: DataFrame) -> DataFrame:
    """One row per archive object: name, year, cadence and readability."""
    name = F.element_at(F.split("object_path", "/"), -1)
    return objects.select(
        "archive_id", "object_path",
        name.alias("archive"),
        F.substring(name, 1, 4).alias("archive_year"),
        F.when(name.rlike(r"^\d{6}"), F.lit("monthly")).otherwise(F.lit("yearly")).alias("cadence"),
        (F.hex("head_bytes") == ZIP_MAGIC_HEX).alias("readable"),
    )


def member_month_keys(objects: DataFrame, members: DataFrame) -> DataFrame:
    """Month key of every member's entry name under its archive's year."""
    a = archive_listing(objects).select("archive_id", "archive_year")
    return (members.join(a, ["archive_id"], "left")
            .withColumn("entry_name", entry_name("member_path"))
            .select("member_id", "entry_name",
                    month_key("entry_name", F.col("archive_year")).alias("month_key")))


def _kind_at(i: Column) -> Column:
    """'file', 'zip' or 'folder' for the 0-based segment index ``i``."""
    return (F.when(i == F.col("_n") - 1, F.lit("file"))
            .when(i == F.col("_n_cont") - 1, F.lit("zip"))
            .otherwise(F.lit("folder")))


def route_archive_members(objects: DataFrame, members: DataFrame) -> DataFrame:
    """Every file of a readable archive with its month, or why it is skipped.

    Folder entries and nested zips themselves are not files; the entries
    inside nested zips are.  Columns: member_id, archive, month_key,
    skip_reason, plus the routing helpers cadence and sort_path.

    The anchor of a yearly member is its first path segment, or the second
    when the first is a wrapper folder without a month key.  Each step is its
    own column so every expression is evaluated once.
    """
    a = archive_listing(objects).filter(F.col("readable"))
    files = (members.join(a, ["archive_id"])
             .filter(~F.col("is_dir") & ~F.lower(F.col("member_path")).endswith(".zip")))
    year = F.col("archive_year")
    staged = (files
              .withColumn("_cont_segs", path_segments("container"))
              .withColumn("_segs", F.concat(F.col("_cont_segs"), path_segments("member_path")))
              .withColumn("_n_cont", F.size("_cont_segs"))
              .withColumn("_n", F.size("_segs"))
              .withColumn("_last", F.element_at("_segs", -1))
              .withColumn("_first_key", month_key(F.element_at("_segs", 1), year))
              .withColumn("_anchor_idx",
                          F.when(F.col("_first_key").isNull() & (_kind_at(F.lit(0)) == "folder"),
                                 F.lit(1)).otherwise(F.lit(0)))
              .withColumn("_anchor_kind", _kind_at(F.col("_anchor_idx")))
              .withColumn("_anchor_key",
                          F.when(F.col("_anchor_idx") == 0, F.col("_first_key"))
                          .otherwise(month_key(F.element_at("_segs", 2), year))))
    kind, key_col, n_cont = F.col("_anchor_kind"), F.col("_anchor_key"), F.col("_n_cont")
    yearly_reason = (F.when(kind == "file", F.lit("stray_csv"))
                     .when((kind == "zip") & key_col.isNull(), F.lit("unrecognised_zip"))
                     .when((kind == "folder") & key_col.isNull(), F.lit("unrecognised_folder"))
                     .when((kind == "folder") & (n_cont > 0), F.lit("zip_in_month_folder")))
    monthly_reason = F.when(n_cont > 0, F.lit("zip_in_month_folder"))
    is_monthly = F.col("cadence") == "monthly"
    last = F.col("_last")
    reason = (F.when(F.array_contains("_segs", "__MACOSX"), F.lit("metadata"))
              .when(~last.endswith(".csv") | last.startswith("."), F.lit("not_csv"))
              .otherwise(F.when(is_monthly, monthly_reason).otherwise(yearly_reason)))
    sort_path = F.when(F.col("container").isNull(), F.col("member_path")).otherwise(
        F.concat(F.replace(F.col("container"), F.lit(".zip"), F.lit("_extracted")),
                 F.lit("/"), F.col("member_path")))
    routed = staged.withColumn("skip_reason", reason)
    key = F.when(F.col("skip_reason").isNull(),
                 F.when(is_monthly, F.substring("archive", 1, 6)).otherwise(key_col))
    return routed.select(
        "member_id", "archive", key.alias("month_key"), "skip_reason",
        "cadence", sort_path.alias("sort_path"))


def routed_members(objects: DataFrame, members: DataFrame) -> DataFrame:
    """Members assigned to a month: member_id, archive, cadence, month_key, sort_path.

    The routing table has one row per archive member, so it is checkpointed
    (to the session's reliable checkpoint folder): every consumer reads it
    back instead of re-deriving it, and filters on the derived month key
    cannot be pushed into the archive join as a re-inlined condition."""
    ensure_checkpoint_dir(objects.sparkSession)
    return (route_archive_members(objects, members)
            .filter(F.col("month_key").isNotNull())
            .select("member_id", "archive", "cadence", "month_key", "sort_path")
            .checkpoint(eager=True))


def expand_yearly_archives(objects: DataFrame, members: DataFrame) -> DataFrame:
    return (routed_members(objects, members).filter(F.col("cadence") == "yearly")
            .select("archive", "month_key", "member_id"))


def expand_monthly_archives(objects: DataFrame, members: DataFrame) -> DataFrame:
    return (routed_members(objects, members).filter(F.col("cadence") == "monthly")
            .select("archive", "month_key", "member_id"))


def expected_archives(spark, years: tuple[int, int] = YEARLY_ARCHIVE_YEARS,
                      months: tuple[str, str] = MONTHLY_ARCHIVE_RANGE) -> DataFrame:
    """Names of the expected archives, built as a Spark calendar."""
    y0, y1 = years
    m0 = _dt.date(int(months[0][:4]), int(months[0][4:]), 1)
    m1 = _dt.date(int(months[1][:4]), int(months[1][4:]), 1)
    one = spark.range(1)
    yearly = one.select(F.explode(F.sequence(F.lit(y0), F.lit(y1))).alias("y")).select(
        F.concat(F.col("y").cast("string"), F.lit("-tripdata.zip")).alias("archive"),
        F.lit("yearly").alias("cadence"))
    monthly = one.select(F.explode(F.sequence(F.lit(m0), F.lit(m1), F.expr("interval 1 month")))
                         .alias("m")).select(
        F.concat(F.date_format("m", "yyyyMM"), F.lit("-tripdata.zip")).alias("archive"),
        F.lit("monthly").alias("cadence"))
    return yearly.unionByName(monthly)


def archive_coverage(objects: DataFrame, members: DataFrame,
                     years: tuple[int, int] = YEARLY_ARCHIVE_YEARS,
                     months: tuple[str, str] = MONTHLY_ARCHIVE_RANGE) -> DataFrame:
    """Every expected archive as loaded, missing, unreadable or empty."""
    spark = objects.sparkSession
    present = (archive_listing(objects).groupBy("archive")
               .agg(F.max(F.col("readable").cast("int")).alias("readable")))
    routed = (routed_members(objects, members).groupBy("archive")
              .agg(F.count_distinct("month_key").alias("n_months")))
    exp = expected_archives(spark, years, months)
    j = exp.join(present, ["archive"], "left").join(routed, ["archive"], "left")
    status = (F.when(F.col("readable").isNull(), F.lit("missing"))
              .when(F.col("readable") == 0, F.lit("unreadable"))
              .when(F.coalesce(F.col("n_months"), F.lit(0)) == 0, F.lit("empty"))
              .otherwise(F.lit("loaded")))
    return j.select("archive", "cadence", status.alias("status"),
                    F.when(status == "loaded", F.col("n_months")).otherwise(F.lit(0))
                     .cast("bigint").alias("n_months"))
