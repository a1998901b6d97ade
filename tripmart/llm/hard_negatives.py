"""Negatives that are nearly as similar to an anchor as its positives, for contrastive training.

Each task sorts its vectors into buckets of similar length. A bucket keeps, for every
coordinate of the vectors scaled to length one, the values in order. A score that matters
to an anchor means at least a certain cosine in the bucket, hence an angle; the values that
a vector within that angle can have in the anchor's focus coordinates, the largest ones,
form ranges in the ordered lists. Only vectors in the ranges of all focus coordinates are
scored, exactly and in whole numbers.

The required score rises as better rows are found. Anchors are taken in blocks of bounded
size, each of which is searched for among all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import store
from tripmart.llm.top_matches import matrix

ANCHOR_BLOCK = 4096
BUCKET_ROWS = 4096
TASK_ROWS = 8 * BUCKET_ROWS
FOCUS = 3
_MARGIN = 1e-9


class LengthBucket:
    """Vectors of similar length with their ordered coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.shortest, self.longest = lengths.min(), lengths.max()
        self.units = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
        self.order = self.units.argsort(1)
        self.values = np.take_along_axis(self.units, self.order, 1)

    def candidates(self, focus: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that can have this cosine or more with an anchor, by its ``focus`` coordinates."""
        if cosine <= -1:
            return np.arange(len(self.ids))
        reach, angles = np.arccos(cosine), np.arccos(np.clip(units, -1, 1))
        low = np.cos(np.minimum(np.pi, angles + reach)) - _MARGIN
        high = np.cos(np.maximum(0, angles - reach)) + _MARGIN
        ranges = [(np.searchsorted(self.values[f], a, "left"), np.searchsorted(self.values[f], b, "right"))
                  for f, a, b in zip(focus, low, high, strict=True)]
        narrow = min(range(len(ranges)), key=lambda i: ranges[i][1] - ranges[i][0])
        found = self.order[focus[narrow], slice(*ranges[narrow])]
        for i, f in enumerate(focus):
            if i != narrow and ranges[i][1] - ranges[i][0] < len(self.ids):
                values = self.units[f][found]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found

    def required_cosine(self, score: float, length: float) -> float:
        """The least cosine of any row that reaches ``score`` with an anchor of this ``length``."""
        other = self.longest if score > 0 else self.shortest
        if length * other == 0:
            return 2.0 if score > 0 else -1.0
        return score / (length * other) - _MARGIN

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        found = self.vectors[rows] @ anchor if len(rows) * 8 < len(self.ids) else (self.vectors @ anchor)[rows]
        return found.astype(np.int64)


def _buckets(batches: Iterator[pa.RecordBatch], width: int, kind: type) -> Iterator[LengthBucket]:
    """A task's rows in buckets, longest vectors first among some ten thousand rows at a time."""
    def cut(rows: list[pa.RecordBatch]) -> Iterator[LengthBucket]:
        table = pa.Table.from_batches(rows).combine_chunks()
        vectors = matrix(table.column(2).combine_chunks(), width).astype(kind)
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        ids, labels = table.column(0).to_numpy(), table.column(1).to_numpy()
        for at in range(0, len(order), BUCKET_ROWS):
            some = order[at : at + BUCKET_ROWS]
            yield LengthBucket(ids[some], labels[some], vectors[some], lengths[some])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, TASK_ROWS):
            waiting.append(batch.slice(at, TASK_ROWS))
            if sum(x.num_rows for x in waiting) >= TASK_ROWS:
                yield from cut(waiting)
                waiting = []
    if waiting:
        yield from cut(waiting)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= -np.partition(-scores, k - 1)[k - 1])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search(rows: DataFrame, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], same_label: bool,
            lowest: np.ndarray, highest: np.ndarray, k: int) -> DataFrame:
    """The k best rows for each anchor and each of its score ranges: anchor, slot, vec_id, score, place.

    ``lowest`` and ``highest`` have a row for each anchor and a column for each range.
    """
    everything = rows.sparkSession.sparkContext.broadcast((*anchors, lowest, highest))
    none = np.empty(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, lowest, highest = everything.value
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
        kept: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        required = lowest.copy()
        active = np.flatnonzero((lowest <= highest).any(1))
        for bucket in _buckets(batches, vectors.shape[1], vectors.dtype.type):
            for a in active:
                slots = np.flatnonzero(lowest[a] <= highest[a])
                cosine = bucket.required_cosine(required[a, slots].min(), lengths[a])
                if cosine > 1:
                    continue
                found = bucket.candidates(focus[a], units[a, focus[a]], cosine)
                found = found[((bucket.labels[found] == labels[a]) == same_label) & (bucket.ids[found] != ids[a])]
                if not len(found):
                    continue
                scores = bucket.scores(found, vectors[a])
                for slot in slots:
                    good = (scores >= required[a, slot]) & (scores <= highest[a, slot])
                    if not good.any():
                        continue
                    own, values = kept.get((a, slot), (none, none))
                    own, values = np.append(own, bucket.ids[found[good]]), np.append(values, scores[good])
                    best = _best(own, values, k)
                    kept[a, slot] = own[best], values[best]
                    if len(best) == k:
                        required[a, slot] = values[best[-1]]
        for some in np.array_split(np.arange(len(kept)), -(-len(kept) // 4096)) if kept else ():
            keys = [list(kept)[i] for i in some]
            sizes = [len(kept[key][0]) for key in keys]
            who, slot = np.repeat(np.array(keys), sizes, axis=0).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(who), pa.array(slot), pa.array(np.concatenate([kept[key][0] for key in keys])),
                 pa.array(np.concatenate([kept[key][1] for key in keys]))], ["anchor", "slot", "vec_id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, "anchor long, slot long, vec_id long, score long") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and ints (see :func:`tripmart.llm.top_matches.integer_vectors`);
    ``is_anchor`` picks the anchors. An anchor's positives are the other rows of its label
    with the highest inner products. For each, the best rows of other labels are returned
    whose score is ``least_percent`` to ``most_percent`` of the positive's. Ties go to the
    smaller vec_id. Rows with a null take no part, equal rows count once, and shorter vectors
    count as ending in zeros.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "ints").dropna()
    # Of equal vectors of a label only those with the smallest ids can be results.
    equal = Window.partitionBy("label", "ints").orderBy("vec_id")
    rows = store(vectors.withColumn("place", F.dense_rank().over(equal)).where(
        F.col("place") <= max(positives, negatives) + 1).select("vec_id", "label", "ints").distinct(), "labelled-vectors")
    anchors = store(vectors.where(is_anchor).distinct(), "anchors")
    width, largest = vectors.agg(F.max(F.size("ints")), F.max(F.array_max(F.transform("ints", F.abs)))).head()
    # Sums below 2**53 are exact as floating-point numbers, which multiply faster.
    kind = np.float64 if (width or 0) * (largest or 0) ** 2 < 1 << 53 else np.int64
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    found = []
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if table.num_rows:
            some = (table.column("vec_id").to_numpy(), table.column("label").to_numpy(),
                    matrix(table.column("ints").combine_chunks(), width).astype(kind))
            found.append(_mine(rows, some, positives, negatives, least_percent, most_percent))
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def _mine(rows: DataFrame, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], positives: int, negatives: int,
          least_percent: int, most_percent: int) -> DataFrame:
    """Positives, then negatives, for one block of anchors."""
    ids = anchors[0]
    far = np.iinfo(np.int64).max // 256
    similar = _search(rows, anchors, True, np.full((len(ids), 1), -far), np.full((len(ids), 1), far), positives) \
        .select("anchor", (F.col("place") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score")).toArrow()
    lowest, highest = np.full((len(ids), positives), 1), np.zeros((len(ids), positives), np.int64)
    place = similar.column("anchor").to_numpy(), similar.column("slot").to_numpy()
    score = similar.column("positive_score").to_numpy()
    lowest[place] = -(-score * least_percent // 100)
    highest[place] = score * most_percent // 100
    named = similar.append_column("anchor_id", pa.array(ids[place[0]]))
    found = _search(rows, anchors, False, lowest, highest, negatives)
    return store(found.join(rows.sparkSession.createDataFrame(named), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score")), "hard-negatives")
