"""Append newly landed month files to the raw tables as they arrive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import normalize_header_tokens
from tripmart.sources.bronze import ERA_YEARS, LANDING_NAMESPACE, RAW_TABLES, add_lineage, bound_records, iso_utc
from tripmart.sources.landing import expected_tokens_for, header_text
from tripmart.sources.tables import RAW_NAMESPACE, Lakehouse


class BronzeStream:
    """A stream over the landed files that appends each to its era's raw table.

    Every micro-batch is one load of each raw table, named after the batch: when a batch
    comes again after a stop, it replaces what it wrote before. Files whose header differs
    from their era's are listed in ``ops.<name>_audit``, files of years that no era takes in
    ``ops.<name>_left_out``.
    """

    def __init__(self, lake: Lakehouse, landed: str = "months", name: str = "bronze_stream"):
        self.lake, self.name = lake, name
        self.folder = lake.path(LANDING_NAMESPACE, landed)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        stamp, load = iso_utc(_dt.datetime.now(_dt.timezone.utc)), f"{self.name}-{batch_id}"
        year = F.substring("month", 1, 4).cast("int")
        era = F.when(year.isin(list(ERA_YEARS["legacy"])), "legacy").when(year.isin(list(ERA_YEARS["current"])), "current")
        batch = batch.withColumn("era", era)
        headers = batch.filter(F.col("part") == "000000")
        odd = headers.filter(normalize_header_tokens(header_text(F.col("value").cast("binary"))) != expected_tokens_for(era))
        self.lake.put_load(odd.select("source_file", "era", F.col("value").alias("header")), "ops", f"{self.name}_audit", load)
        left_out = headers.filter(F.col("era").isNull()).select("source_file", "month")
        self.lake.put_load(left_out, "ops", f"{self.name}_left_out", load)
        for name, table in RAW_TABLES.items():
            rows = add_lineage(bound_records(batch.filter(F.col("era") == name), name), name, stamp)
            self.lake.put_load(rows, RAW_NAMESPACE, table, load)

    def run_available(self, max_files_per_trigger: int = 1000) -> None:
        """Take every file not yet taken, then stop."""
        file = F.col("_metadata.file_path")
        lines = (self.lake.spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
                 .option("maxFilesPerTrigger", max_files_per_trigger).text(self.folder))
        stream = lines.select(
            F.regexp_extract(file, r"month=(\d{6})", 1).alias("month"), F.regexp_extract(file, r"part=(\d+)", 1).alias("part"),
            "value", F.regexp_replace(file, "/part=[^/]*/[^/]*$", "").alias("source_file"))
        (stream.writeStream.foreachBatch(self._append)
         .option("checkpointLocation", self.lake.path("streams", self.name))
         .trigger(availableNow=True).start().awaitTermination())

    def read(self, era: str) -> DataFrame:
        """The rows that this stream appended to an era's raw table."""
        loads = [x for x in self.lake.parts(RAW_NAMESPACE, RAW_TABLES[era]) if x.startswith(f"{self.name}-")]
        return self.lake.read(RAW_NAMESPACE, RAW_TABLES[era], loads)
