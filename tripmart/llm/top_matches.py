"""Exact top-k search by inner product, with a threshold that all parts share.

The vectors are divided into parts by dimension; a score is the sum of the parts'
scores. Three phases find each query's best rows without computing all totals:

1. Each part lists the rows with its highest scores. The k-th best total among the
   listed rows is a safe cutoff: no result can be lower.
2. The cutoff goes to all parts. A row whose total reaches it must have at least an
   equal share of it in one part, so each part reports only such rows.
3. The totals of the reported rows are computed in full, and the k best stay.

Queries are taken in blocks of bounded size. Of equal vectors only those with the
smallest ids can be results, so no more of them are searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import sliced, store

PARTS = 2
QUERY_BLOCK = 4096
# Rows are scored in steps that keep a task's score matrix at 16 million entries.
SCORES_AT_ONCE = 1 << 24


def integer_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    scale: float = 256.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, the columns to ``keep``, and ``ints``: floor(scale * x) of each component x.

    Vectors that are null or have a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & finite).select(
        F.col(key).cast("long").alias("vec_id"), *keep,
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("ints"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, queries))
    ordered = queries[order]
    first = np.searchsorted(ordered, ordered, "left")
    return order[np.arange(len(order)) - first < k]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best other rows.

    ``vectors`` has vec_id and ints; ``is_query`` picks the queries among them. Ties
    go to the smaller vec_id. Shorter vectors count as ending in zeros.
    """
    spark = vectors.sparkSession
    equal = Window.partitionBy("ints").orderBy("vec_id")
    # A limit on the rank alone lets Spark cut each group before it is shuffled.
    searched = store(vectors.withColumn("place", F.dense_rank().over(equal)).where(
        F.col("place") <= k + 1).select("vec_id", "ints").distinct(), "integer-vectors")
    queries = store(vectors.where(is_query).select("vec_id", "ints").distinct(), "queries")
    number = queries.count()
    width, largest = searched.agg(
        F.max(F.size("ints")), F.max(F.array_max(F.transform("ints", F.abs)))).head()
    blocks = max(1, -(-(number or 0) // QUERY_BLOCK))
    # Sums below 2**53 are exact as floating-point numbers, which multiply faster.
    exact = np.float64 if (width or 0) * (largest or 0) ** 2 < 1 << 53 else np.int64
    found = []
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "ints")
        table = some.toArrow().combine_chunks()
        if table.num_rows:
            ids = table.column("vec_id").to_numpy()
            values = matrix(table.column("ints").combine_chunks(), width).astype(exact)
            found.append(_search(searched, ids, values, k))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionAll, found)


def _search(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The three phases for one block of queries."""
    width = queries.shape[1]
    cuts = np.linspace(0, width, PARTS + 1).astype(int)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in sliced(batches):
            size = max(1, SCORES_AT_ONCE // len(ids))
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                yield some, matrix(some.column(1), width).astype(queries.dtype)

    def list_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase 1: each part's k best rows for every query, over a whole task."""
        kept = [tuple(np.empty(0, np.int64) for _ in range(3)) for _ in range(PARTS)]
        for batch, values in steps(batches):
            own = batch.column(0).to_numpy()
            near = min(k + 1, len(own))
            for part in range(PARTS):
                cut = slice(cuts[part], cuts[part + 1])
                scores = queries[:, cut] @ values[:, cut].T
                top = np.argpartition(-scores, near - 1, axis=1)[:, :near]
                who = np.repeat(np.arange(len(ids)), near)
                new = (who, own[top.ravel()], np.take_along_axis(scores, top, 1).ravel().astype(np.int64))
                other = new[1] != ids[who]
                joined = [np.concatenate([a, b[other]]) for a, b in zip(kept[part], new, strict=True)]
                best = _best(*joined, k)
                kept[part] = tuple(x[best] for x in joined)
        for part, (who, own, scores) in enumerate(kept):
            yield pa.RecordBatch.from_arrays(
                [pa.array(who), pa.array(own), pa.array(scores), pa.array(np.full(len(who), part))],
                ["query", "vec_id", "score", "part"])

    def report(cutoff: np.ndarray) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Phase 2: for each row, the queries for which some part reaches its share."""
            for batch, values in steps(batches):
                reached = np.zeros((len(values), len(ids)), bool)
                for part in range(PARTS):
                    cut = slice(cuts[part], cuts[part + 1])
                    reached |= (values[:, cut] @ queries[:, cut].T) * PARTS >= cutoff
                sizes = reached.sum(1)
                who = pa.array(np.nonzero(reached)[1].astype(np.int32))
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                hit = pa.array(sizes > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, who)],
                    ["vec_id", "ints", "queries"]).filter(hit)
        return run

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase 3: totals in full; a task passes on no more than k rows for each query."""
        kept = tuple(np.empty(0, np.int64) for _ in range(3))
        for batch, values in steps(batches):
            who = batch.column(2).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(values)), batch.column(2).value_lengths().to_numpy())
            scores = np.concatenate([np.empty(0, np.int64)] + [
                np.einsum("ij,ij->i", queries[who[a : a + 100_000]], values[row[a : a + 100_000]]).astype(np.int64)
                for a in range(0, len(who), 100_000)])
            own = batch.column(0).to_numpy()[row]
            other = own != ids[who]
            joined = [np.concatenate([a, b[other]]) for a, b in zip(kept, (who, own, scores), strict=True)]
            best = _best(*joined, k)
            kept = tuple(x[best] for x in joined)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, kept)), ["query", "vec_id", "score"])

    totals = "query long, vec_id long, score long"
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

    def ranked(reported: DataFrame) -> DataFrame:
        return reported.mapInArrow(resolve, totals).distinct() \
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    by_part = Window.partitionBy("query", "part").orderBy(F.desc("score"), "vec_id")
    listed = rows.mapInArrow(list_best, totals + ", part long") \
        .withColumn("place", F.row_number().over(by_part)).where(F.col("place") <= k) \
        .groupBy("vec_id").agg(F.collect_set(F.col("query").cast("int")).alias("queries"))
    cutoff = np.full(len(ids), -np.inf)
    for query, score, count in ranked(rows.join(listed, "vec_id").select("vec_id", "ints", "queries")) \
            .groupBy("query").agg(F.min("score"), F.count("*")).collect():
        if count == k:
            cutoff[query] = score
    names = rows.sparkSession.createDataFrame(
        [(n, int(x)) for n, x in enumerate(ids)], "query long, query_id long")
    best = ranked(rows.mapInArrow(report(cutoff), "vec_id long, ints array<long>, queries array<int>"))
    return store(best.join(names, "query").select("query_id", "rank", "vec_id", "score"), "top-matches")
