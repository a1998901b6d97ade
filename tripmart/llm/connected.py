"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import store


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (a, b).

    Alternating stars: each node's neighbours are attached to the smallest node
    around it, first those above it, then those below, until every component is one
    star. Rounds grow with the logarithm of the size; a node with very many
    neighbours is only ever a row per neighbour.
    """
    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    while True:
        both = links.unionAll(links.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        # Neighbours above the node go to the smallest node around it.
        large = links.join(lowest, F.col("b") == F.col("node")).select("a", F.col("low").alias("b"))
        large = store(large.where("a > b").distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        # The node and its neighbours below go to the smallest of them.
        small = large.join(lowest, F.col("a") == F.col("node")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("link")).select("link.*")
        small = store(small.where("a > b").distinct(), "links")
        state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        if small.agg(state).head() == links.agg(state).head():
            break
        links = small
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
