"""Quality scores by a vote of the most similar labelled texts.

Texts become latent-semantic vectors: hashed character trigrams, weighted by how
rare they are, and terms for repeated windows of words, projected on the leading
directions of a labelled sample. The sample's vectors go to all tasks; their number
is a parameter. Every document is compared with all of them in blocks, and its
nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import map_slices, sample_rows, sliced
from tripmart.llm.text_arrays import code_points, trigrams

TERMS = 4096
# Terms behind the hashed ones: share of repeated windows, in steps.
REPEATS = 8
REPEAT_WEIGHT = 4.0
DIMENSIONS = 64
LABELLED = 4000
NEIGHBOURS = 15
SHARPNESS = 8
SLICE = 1 << 20


def term_counts(texts: list[str]) -> np.ndarray:
    """A row of damped term counts, of length 1, for each text; zero for empty texts."""
    points, starts = code_points(texts)
    width = TERMS + REPEATS
    grams = trigrams(points)
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    inner = np.ones(len(points), bool)
    inner[starts[1:] - 1] = False
    bucket = (grams % TERMS).astype(np.int64)
    rows = np.bincount((text_of * width + bucket)[inner], minlength=len(texts) * width)
    rows = np.log1p(rows.reshape(-1, width)).astype(np.float32)
    for row, share in enumerate(_repeated_share(points, grams, text_of, len(texts))):
        rows[row, TERMS : TERMS + int(share * REPEATS)] = REPEAT_WEIGHT
    return rows


def _repeated_share(points: np.ndarray, grams: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """The share of each text's windows of three words that occur in it before."""
    visible = (points > 32).astype(np.int8)
    begins = np.flatnonzero(np.diff(visible, prepend=0) == 1)
    if len(begins) < 3:
        return np.zeros(texts)
    words = np.add.reduceat(np.where(visible > 0, grams * (grams | np.uint64(1)), np.uint64(0)), begins)
    owner = text_of[begins]
    whole = owner[2:] == owner[:-2]
    windows = (words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
               + owner[2:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[whole]
    _, first = np.unique(windows, return_index=True)
    total = np.bincount(owner[2:][whole], minlength=texts)
    return 1 - np.bincount(owner[2:][whole][first], minlength=texts) / np.maximum(total, 1) - (total == 0)


@dataclass
class NeighbourModel:
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        found = (rows * self.weights) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str]) -> np.ndarray:
        """For each text, the labels' mean over its neighbours, weighted by similarity."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(texts), prior)
        cosines = self.project(term_counts(texts)) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.labels))
        who = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosines, who, 1), 0).astype(np.float64) ** SHARPNESS
        return ((weight * self.labels[who]).sum(1) + 1e-6 * prior) / (weight.sum(1) + 1e-6)


def fit_neighbours(docs: DataFrame, labels: DataFrame, label: str = "quality",
                   limit: int = LABELLED) -> NeighbourModel:
    """Learn from about ``limit`` rows of ``labels`` (doc_id, 0 or 1) and their documents' texts."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
    chosen = sample_rows(known, "doc_id", limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, SLICE):
            rows = term_counts(batch.column(1).to_pylist()).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in rows], pa.binary())], ["label", "terms"])

    # The sample has a stated size, so it may go to every task.
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = texts.mapInArrow(count, "label double, terms binary").toPandas()
    found = found.sort_values(["terms", "label"], ignore_index=True)
    rows = np.frombuffer(b"".join(found["terms"]), np.float16).reshape(-1, TERMS + REPEATS).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype(np.float32)
    weights[TERMS:] = 1.0
    directions = leading_directions(rows * weights, min(DIMENSIONS, len(rows)))
    model = NeighbourModel(weights, directions, np.empty((0, directions.shape[1]), np.float32),
                           found["label"].to_numpy(np.float64))
    model.vectors = model.project(rows)
    return model


def leading_directions(rows: np.ndarray, size: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors, by a randomised range finder with power rounds."""
    start = np.random.default_rng(5).standard_normal((rows.shape[1], size + 10)).astype(np.float32)
    basis = start
    for _ in range(rounds):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, right = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ right.T)[:, :size]


def score_quality(docs: DataFrame, model: NeighbourModel, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Each row's key with a ``score`` from 0 to 1; null and empty texts get the labels' mean."""
    def score(batch: pa.RecordBatch) -> dict[str, object]:
        found = [model.scores([x or "" for x in part.column(1).to_pylist()])
                 for part in sliced(iter([batch]), SLICE)]
        return {key: batch.column(0), "score": np.clip(np.concatenate(found), 0, 1)}

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, F.col(text).cast("string").alias("text")), score,
                      f"`{key}` {kind}, score double")
