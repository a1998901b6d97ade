"""Keep silver current by adding newly appended raw rows, instead of rebuilding it.

Stored are copies of rides, valid or not, in buckets of ``ride_id``. A micro-batch adds the
newest copy of each of its rides in a partition of its own, so its cost follows its own size.
Reading keeps the newest of all copies per ride, for which the buckets spare the shuffle, and
then validates: the result equals a full rebuild. A late copy with an older ingestion time
changes nothing, and a newer invalid copy removes the ride. A batch that comes again after a
stop replaces its own partition.

:meth:`SilverMerge.compact` folds all copies into one per ride; run it now and then.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.config import SilverOptions
from tripmart.operators.dedup import keep_latest
from tripmart.plans.conform import conform_current, conform_legacy
from tripmart.plans.silver import add_flags, all_rules_pass
from tripmart.schemas import SILVER_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS
from tripmart.sources.tables import SILVER_NAMESPACE, Lakehouse

BUCKETS = 64
CONFORM = {"legacy": conform_legacy, "current": conform_current}


class SilverMerge:
    """Incremental silver over append-only raw trip tables."""

    def __init__(self, lake: Lakehouse, name: str = "silver_copies", n_buckets: int = BUCKETS,
                 opts: SilverOptions = SilverOptions()):
        self.lake, self.name, self.n_buckets, self.opts = lake, name, n_buckets, opts

    def _table(self, folder: str) -> str:
        """The catalog's name for the bucketed copies in ``folder``."""
        name = f"`{SILVER_NAMESPACE}`.`{self.name}_{os.path.basename(folder).replace('-', '_')}`"
        if not self.lake.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{c}` {t}" for c, t in TRIP_FIELDS)
            self.lake.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{SILVER_NAMESPACE}`")
            self.lake.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}, batch STRING) USING parquet PARTITIONED BY (batch) "
                f"CLUSTERED BY (ride_id) INTO {self.n_buckets} BUCKETS LOCATION '{folder}'")
        return name

    def _write(self, trips: DataFrame, folder: str, batch: str) -> None:
        """Add the newest copy of each ride; one file for each bucket."""
        # Rows are dealt to their buckets once; the newest copies are found there.
        rows = keep_latest(trips.select(*TRIP_COLUMNS).repartition(self.n_buckets, "ride_id"))
        table = self._table(folder)
        # A stream's batches belong to a session of their own.
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch = '{batch}') SELECT * FROM {{rows}}", rows=rows)
        self.lake.spark.catalog.refreshTable(table)

    def _folder(self) -> str:
        """Where the copies are; a first version is made if there is none."""
        parts = self.lake.parts(SILVER_NAMESPACE, self.name)
        if not parts:
            self._switch(self.lake.new_folder(SILVER_NAMESPACE, self.name))
            parts = self.lake.parts(SILVER_NAMESPACE, self.name)
        return parts["copies"]

    def _switch(self, folder: str) -> None:
        self.lake.put_parts(SILVER_NAMESPACE, self.name, {"copies": folder}, StructType(), "bucketed")

    def add(self, trips: DataFrame, batch: str) -> None:
        """Store a batch of conformed trips; the same batch again replaces the earlier one."""
        self._write(trips, self._folder(), batch)

    def latest(self) -> DataFrame:
        """The newest copy of every ride, valid or not."""
        return keep_latest(self._copies().drop("batch"))

    def _copies(self) -> DataFrame:
        return self.lake.spark.table(self._table(self._folder()))

    def touched(self, batch: str) -> tuple[DataFrame, DataFrame]:
        """The rides of the last ``batch`` as they were before it, and as the batch has them."""
        copies = self._copies()
        new = copies.filter(F.col("batch") == batch).drop("batch")
        ids = new.select(F.col("ride_id").alias("id"))
        before = copies.filter(F.col("batch") != batch).drop("batch").join(ids, F.col("ride_id").eqNullSafe(F.col("id")), "left_semi")
        return keep_latest(before), new

    def silver(self, latest: DataFrame) -> DataFrame:
        """Silver rows of the newest copies; a ride whose newest copy is invalid has none."""
        return add_flags(latest.filter(all_rules_pass(self.opts)), self.opts).select(*SILVER_COLUMNS)

    def read(self) -> DataFrame:
        """The silver table as it stands."""
        return self.silver(self.latest())

    def compact(self) -> None:
        """Fold all batches into one, in a new folder; results read before stay readable.

        Run it while no batch is being added.
        """
        folder = self.lake.new_folder(SILVER_NAMESPACE, self.name)
        self._write(self.latest(), folder, "compacted")
        self._switch(folder)

    def take(self, era: str, raw_path: str, schema: StructType, max_files_per_trigger: int = 1000,
             after: Callable[[str], None] | None = None) -> None:
        """Add all files of a raw table that were not taken yet, then stop.

        ``after(batch)`` runs once a batch is stored, and again if the batch comes again.
        """
        def handle(rows: DataFrame, batch_id: int) -> None:
            batch = f"{era}-{batch_id}"
            self.add(CONFORM[era](rows), batch)
            if after is not None:
                after(batch)

        reader = self.lake.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
        if raw_path.endswith(".parquet") and self._is_file(raw_path):
            # A single Parquet file: stream its folder, keeping only that file.
            raw_path, name = os.path.split(raw_path)
            reader = reader.option("pathGlobFilter", name)
        (reader.parquet(raw_path).writeStream.foreachBatch(handle)
         .option("checkpointLocation", self.lake.path("streams", f"{self.name}_{era}"))
         .trigger(availableNow=True).start().awaitTermination())

    def _is_file(self, path: str) -> bool:
        place = self.lake.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = place.getFileSystem(self.lake.spark._jsc.hadoopConfiguration())
        return fs.exists(place) and fs.getFileStatus(place).isFile()
