"""Landing month files and loading them into the raw ("bronze") tables."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.config import CURRENT_YEARS, LEGACY_YEARS
from tripmart.functions import parse_timestamp_iso
from tripmart.functions.text import split_csv_fields
from tripmart.operators.checks import check_not_null
from tripmart.plans.analysis import source_month_key
from tripmart.schemas import (
    CURRENT_CSV_COLUMNS,
    LEGACY_CSV_COLUMNS,
    LINEAGE_COLUMNS,
    all_string_schema,
    table_column_name,
)
from tripmart.session import fresh_name
from tripmart.sources.archives import archive_coverage, routed_members
from tripmart.sources.landing import audit_headers, era_of_month, month_headers, month_summary, numbered_lines
from tripmart.sources.tables import RAW_NAMESPACE, Lakehouse

LANDING_NAMESPACE = "landing"
RAW_TABLES = {"legacy": "trips_raw_legacy", "current": "trips_raw_current"}
ERA_YEARS = {"legacy": LEGACY_YEARS, "current": CURRENT_YEARS}
ERA_COLUMNS = {"legacy": LEGACY_CSV_COLUMNS, "current": CURRENT_CSV_COLUMNS}

# Records per part file of a landed month.
PART_RECORDS = 1_000_000


def iso_utc(ts: _dt.datetime) -> str:
    """ISO-8601 UTC text of a run time."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc).isoformat()


def landed_lines(numbered: DataFrame, part_records: int = PART_RECORDS) -> DataFrame:
    """(year, month, part, record_no, text) of every landed line; part 0 is the month's header."""
    header = month_headers(numbered).select("month_key", F.lit(0).cast("bigint").alias("record_no"),
                                            "text")
    data = numbered.filter(~F.col("is_header")).select("month_key", "record_no", "text")
    part = F.ceil(F.col("record_no") / part_records)
    return (header.unionByName(data)
            .select(F.substring("month_key", 1, 4).alias("year"), F.col("month_key").alias("month"),
                    F.lpad(part.cast("string"), 6, "0").alias("part"), "record_no", "text"))


def write_landing(numbered: DataFrame, lake: Lakehouse, name: str = "months",
                  part_records: int = PART_RECORDS) -> None:
    """Each month as CSV under ``year=YYYY/month=YYYYMM``, in ordered part files.

    Joined in order, a month's files are one CSV: the first holds the header, each of the
    others up to ``part_records`` records. Only the months written are replaced, all at once.
    """
    folder = lake.new_folder(LANDING_NAMESPACE, name)
    (landed_lines(numbered, part_records)
     .repartition("month", "part")
     .sortWithinPartitions("year", "month", "part", "record_no")
     .select("year", "month", "part", "text")
     .write.partitionBy("year", "month", "part").text(folder))
    # One short text per month.
    months = [r["month_key"] for r in numbered.select("month_key").distinct().collect()]
    lake.put_parts(LANDING_NAMESPACE, name, {m: f"{folder}/year={m[:4]}/month={m}" for m in months},
                   all_string_schema(["value"]), "text")


def archives_to_landing(objects: DataFrame, members: DataFrame, lines: DataFrame,
                        lake: Lakehouse, name: str = "months") -> DataFrame:
    """Land every month with a routed member and report archive coverage.

    Returns one row per landed month (month_key, year, n_files, n_records,
    header).  Unreadable, missing or empty archives only show in the coverage
    report stored as ``landing.archive_coverage``."""
    routed = routed_members(objects, members)
    numbered = numbered_lines(routed, lines)
    write_landing(numbered, lake, name)
    lake.overwrite(archive_coverage(objects, members), LANDING_NAMESPACE, "archive_coverage")
    return month_summary(routed, numbered)


def _landed(lake: Lakehouse, name: str, years: Iterable[int]) -> DataFrame:
    """The lines of landed months of some years: month, part, value and source_file, the month's folder."""
    wanted = {str(y) for y in years}
    folders = [f for m, f in lake.parts(LANDING_NAMESPACE, name).items() if m[:4] in wanted]
    file = F.col("_metadata.file_path")
    empty = lake.spark.createDataFrame([], all_string_schema(["month", "part", "value", "source_file"]))
    # Lines end at a line feed alone: a carriage return belongs to its record.
    return empty if not folders else (
        lake.spark.read.option("recursiveFileLookup", "true").text(folders, lineSep="\n").select(
            F.regexp_extract(file, r"month=(\d{6})", 1).alias("month"), F.regexp_extract(file, r"part=(\d+)", 1).alias("part"),
            "value", F.regexp_replace(file, "/part=[^/]*/[^/]*$", "").alias("source_file")))


def bound_records(lines: DataFrame, era: str, added: dict[str, dict[int, list[str]]] | None = None) -> DataFrame:
    """Landed lines as records of an era, bound to its columns by position.

    Headers and empty lines are skipped, short records padded with NULL and long ones cut,
    but for ``added`` columns: for each name, the months that have it at which position.
    """
    fields = lines.filter(F.col("part") > "000000").withColumn("fields", split_csv_fields("value")).filter(F.size("fields") > 0)

    def field(position: int) -> Column:
        value = F.try_element_at("fields", F.lit(position + 1))
        return F.when(value != "", value)

    columns = [field(i).alias(table_column_name(c)) for i, c in enumerate(ERA_COLUMNS[era])]
    for name, places in (added or {}).items():
        columns.append(F.coalesce(*[F.when(F.col("month").isin(months), field(i)) for i, months in places.items()]).alias(name))
    return fields.select(*columns, "source_file")


def scan_landed(lake: Lakehouse, name: str, era: str, years: tuple[int, ...] | None = None) -> DataFrame:
    """Landed records of one era with its all-string columns and ``source_file``."""
    return bound_records(_landed(lake, name, years or ERA_YEARS[era]), era)


def added_columns(lake: Lakehouse, name: str, era: str, years: tuple[int, ...] | None = None) -> dict[str, dict[int, list[str]]]:
    """Columns that landed months have beyond their era's: name, then position, then months.

    A header field names its column, trimmed and in lower case. Names that are empty, a
    column of the raw table, or taken by an earlier field of the same header add nothing.
    """
    headers = _landed(lake, name, years or ERA_YEARS[era]).filter(F.col("part") == "000000")
    first = len(ERA_COLUMNS[era])
    # One row for each month with a longer header.
    wide = headers.select("month", split_csv_fields("value").alias("fields")).filter(F.size("fields") > first).collect()
    found: dict[str, dict[int, list[str]]] = {}
    for month, fields in sorted(wide):
        taken = {*map(table_column_name, ERA_COLUMNS[era]), *LINEAGE_COLUMNS, ""}
        for position, field in enumerate(fields[first:], first):
            column = field.strip().lower()
            if column not in taken:
                taken.add(column)
                found.setdefault(column, {}).setdefault(position, []).append(month)
    return found


def add_lineage(df: DataFrame, era: str, ingestion_text: str | Column) -> DataFrame:
    """source_file (already present), one ingestion time for the load, era."""
    stamp = ingestion_text if isinstance(ingestion_text, Column) else F.lit(ingestion_text)
    return df.withColumn("ingestion_timestamp", stamp).withColumn("schema_era", F.lit(era))


def load_name(run_time: _dt.datetime) -> str:
    """The name under which a run's landing and its loads are stored."""
    return re.sub(r"[^0-9A-Za-z]+", "-", iso_utc(run_time)).strip("-")


def load_raw(lake: Lakehouse, name: str, run_time: _dt.datetime,
             years: dict[str, tuple[int, ...]] | None = None, keep_added: bool = False,
             namespace: str = RAW_NAMESPACE) -> dict[str, DataFrame]:
    """Append each era's landed records to its raw table; returns the rows as stored.

    ``years`` says which years' files belong to which era. The row count of each era
    is observed during the write itself and stored in ``ops.raw_loads``, with each
    landed year that no era takes. Repeating a run replaces what it wrote before.
    With ``keep_added``, columns that a month's files add are kept as well.
    """
    out, counts, years = {}, [], years or ERA_YEARS
    stamp, load = iso_utc(run_time), load_name(run_time)
    for era, table in RAW_TABLES.items():
        added = added_columns(lake, name, era, years[era]) if keep_added else None
        rows = add_lineage(bound_records(_landed(lake, name, years[era]), era, added), era, stamp)
        obs = Observation(f"rows_{era}")
        out[era] = lake.put_load(rows.observe(obs, F.count(F.lit(1)).alias("n")), namespace, table, load)
        counts.append((stamp, era, None, int(obs.get.get("n", 0))))
    taken = {y for some in years.values() for y in some}
    landed = {int(month[:4]) for month in lake.parts(LANDING_NAMESPACE, name)}
    counts += [(stamp, "left out", year, None) for year in sorted(landed - taken)]
    report = lake.spark.createDataFrame(counts, "run_time string, era string, year int, n_rows bigint")
    lake.put_load(report, "ops", "raw_loads", load)
    return out


def load_with_added_columns(lake: Lakehouse, known: dict[str, DataFrame], name: str, run_time: _dt.datetime,
                            namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Append landed months with the columns they add, and count each column's values.

    ``known`` rows of each era are in the tables ``<namespace>.<table>`` as well. Returns
    schema_era, column_name and filled, read back from the tables by name.
    """
    for era, table in RAW_TABLES.items():
        lake.put_load(known[era], namespace, table, "delivered")
    load_raw(lake, name, run_time, keep_added=True, namespace=namespace)
    counts = []
    for era, table in RAW_TABLES.items():
        filled = check_not_null(lake.spark.table(f"`{namespace}`.`{table}`"), present=True)
        counts.append(filled.select(F.lit(era).alias("schema_era"), "column_name", F.col("failures").alias("filled")))
    return reduce(DataFrame.unionByName, counts)


def _last_loads(lake: Lakehouse, known: dict[str, DataFrame]) -> DataFrame:
    """When each source month was last loaded: month_key, last_load."""
    tables = list(known.values())
    tables += [lake.read(RAW_NAMESPACE, t) for t in RAW_TABLES.values() if lake.exists(RAW_NAMESPACE, t)]
    parts = [t.groupBy(source_month_key("source_file").alias("month_key"))
             .agg(F.max(parse_timestamp_iso("ingestion_timestamp")).alias("last_load")) for t in tables]
    return reduce(DataFrame.unionByName, parts).groupBy("month_key").agg(F.max("last_load").alias("last_load"))


def load_changed_months(lake: Lakehouse, objects: DataFrame, members: DataFrame, lines: DataFrame,
                        known: dict[str, DataFrame], run_time: _dt.datetime,
                        months: Sequence[str] | None = None) -> DataFrame:
    """Append chosen months to the raw tables and report every month that could land.

    Without ``months``, those are chosen that were never loaded or whose archives
    changed since. ``known`` holds raw tables per era that exist besides the lake's.
    The chosen months' header audit is stored as ``landing.changed_months_audit``.
    """
    routed = routed_members(objects, members)
    archives = objects.select(F.element_at(F.split("object_path", "/"), -1).alias("archive"), "modified_at")
    landed = (routed.join(archives, "archive").groupBy("month_key").agg(F.max("modified_at").alias("modified_at"))
              .withColumn("schema_era", era_of_month("month_key")))
    if months is None:
        due = landed.join(_last_loads(lake, known), "month_key", "left").filter(
            F.col("last_load").isNull() | (F.col("modified_at") > F.col("last_load")))
    else:
        due = landed.filter(F.col("month_key").isin(list(months)))
    # One short text per month at most.
    chosen = [r["month_key"] for r in due.filter(F.col("schema_era").isNotNull()).select("month_key").collect()]
    is_chosen = F.col("month_key").isin(chosen)
    lake.overwrite(audit_headers(objects, members, lines).filter(is_chosen), "landing", "changed_months_audit")
    numbered = numbered_lines(routed.filter(is_chosen), lines)
    appended = lake.spark.createDataFrame([], "month_key string, n bigint")
    if not numbered.isEmpty():
        name = f"changed-months-{load_name(run_time)}"
        write_landing(numbered, lake, name)
        for rows in load_raw(lake, name, run_time).values():
            appended = appended.unionByName(rows.groupBy(source_month_key("source_file").alias("month_key"))
                                            .agg(F.count(F.lit(1)).alias("n")))
    status = (F.when(F.col("schema_era").isNull(), F.lit("no_era")).when(is_chosen, F.lit("loaded"))
              .otherwise(F.lit("skipped")))
    report = landed.join(appended, "month_key", "left").select(
        "month_key", "schema_era", status.alias("status"), F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_appended"))
    return lake.put_load(report, "ops", "month_loads", load_name(run_time))


def without_repeats(raw: DataFrame) -> DataFrame:
    """Raw rows without their repeats: of rows that differ in nothing but their ingestion
    time, the one with the latest stays as it is. Times that do not parse count as earliest."""
    values = [c for c in raw.columns if c != "ingestion_timestamp"]
    time = F.struct(parse_timestamp_iso("ingestion_timestamp").alias("time"), F.col("ingestion_timestamp").alias("text"))
    return raw.groupBy(*values).agg(F.max(time).alias("latest")).select(
        *[F.col("latest.text").alias(c) if c == "ingestion_timestamp" else F.col(c) for c in raw.columns])


def compact_raw_tables(lake: Lakehouse, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Replace both stored raw tables by their rows without repeats; rows before and after per month.

    Each table is switched at once when its new rows are all written, so a stop at any time
    leaves the old table or the new one. Loads that others append meanwhile stay.
    """
    counts = []
    for era, table in RAW_TABLES.items():
        loads = list(lake.parts(namespace, table))
        before = lake.read(namespace, table, loads)
        after = lake.put_load(without_repeats(before), namespace, table, fresh_name("compacted"), drop=loads)
        for column, rows in (("rows_before", before), ("rows_after", after)):
            counts.append(rows.groupBy(source_month_key("source_file").alias("month_key")).agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(era).alias("schema_era"), "month_key", F.lit(column).alias("counted"), "n"))
    number = [F.coalesce(F.sum(F.when(F.col("counted") == c, F.col("n"))), F.lit(0)).alias(c) for c in ("rows_before", "rows_after")]
    return reduce(DataFrame.unionByName, counts).groupBy("schema_era", "month_key").agg(*number)
