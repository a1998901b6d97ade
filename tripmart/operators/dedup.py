"""Keep the newest copy of each ride."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first_order(df: DataFrame, time_col: str = "ingestion_timestamp",
                       tie_cols: Sequence[str] | None = None,
                       exclude: Sequence[str] = ()) -> list[Column]:
    """Order putting the newest copy first: latest time (NULL last), then the
    greatest ``source_file`` and then the greatest remaining columns (NULL lowest),
    so the winner never depends on partitioning."""
    if tie_cols is None:
        first = [c for c in ("source_file",) if c in df.columns]
        rest = [c for c in df.columns if c not in (time_col, *first, *exclude)]
        tie_cols = first + rest
    return [F.col(time_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_cols]


def keep_latest(df: DataFrame, keys: Sequence[str] = ("ride_id",),
                time_col: str = "ingestion_timestamp") -> DataFrame:
    """Top-1 row per key by :func:`newest_first_order`; NULL keys form one group.

    Written as ``row_number() == 1`` so Spark plans a ``WindowGroupLimit`` on
    both sides of the shuffle: each map task keeps one row per key before
    anything is exchanged, which also tames a hot key.
    """
    order = newest_first_order(df, time_col, exclude=keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_copy_rank", F.row_number().over(w))
              .filter(F.col("_copy_rank") == 1)
              .drop("_copy_rank"))
