"""Helpers shared by the text operators: Arrow batches, stored stages, hashes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import ensure_checkpoint_dir, fresh_name

SLICE_BYTES = 3 << 20
BROADCAST_ROWS = 1_000_000

# The characters that separate words: space, tab, newline, VT, FF and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sliced(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes, one row at least.

    What a task builds for a slice then stays small however long the texts are.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, batch.num_rows * limit // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, object]],
               schema: str, limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` mapped by ``function``, which turns a slice into its output columns by name."""
    arrow = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, limit):
            columns = function(part)
            arrays = [columns[f.name] if isinstance(columns[f.name], (pa.Array, pa.ChunkedArray))
                      else pa.array(columns[f.name], f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor never repeats the work
    before them. The folder stays: the result may be read at any later time.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), fresh_name(name))
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df``, stored with a number for each row, and the name of that column, new to ``df``."""
    key = "row_key"
    while key in map(str.lower, df.columns):
        key = f"_{key}"
    return store(df.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key


def held_out(key: Column) -> Column:
    """True for the third of rows kept for measuring accuracy: crc32(key as text) mod 3 is 1."""
    return F.coalesce(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1,
                      F.lit(False))


def uniform(key: Column, seed: int) -> Column:
    """A repeatable number in (0, 1) for each key."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double")
    return (bits + 0.5) / float(1 << 53)


def sample_rows(df: DataFrame, key: str, limit: int, seed: int = 11) -> DataFrame:
    """About ``limit`` rows (all, if fewer), chosen by a hash of ``key``; for fitting models."""
    total = df.count()
    return df if total <= limit else df.where(uniform(F.col(key), seed) < limit / total)


def broadcast_if_few(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked to be sent to all tasks if it has few rows, else as it is.

    For narrow, stored tables: a million rows of two numbers take some 20 MB. Larger
    ones are joined by shuffling both sides.
    """
    return F.broadcast(df) if df.count() <= limit else df
