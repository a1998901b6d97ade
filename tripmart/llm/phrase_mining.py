"""Phrases of two to four words that occur together more often than their parts explain.

Words become ids, and texts are stored as ids. Frequent phrases are found level by
level: a phrase can only be frequent if the phrase without its last word is, so a
double-array trie of the frequent phrases of one length goes to all tasks, which walk
it from all places of their texts at once and report how these phrases go on. A last
walk over the trie of all candidates counts the states reached; the sums over all
tasks are the phrases' exact frequencies.

Tries hold a bounded number of phrases. More of them are counted one trie after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import map_slices, sliced, store
from tripmart.llm.phrase_trie import PhraseTrie

LONGEST = 4
LEAST = 30
TOP = 2000
SHARE_INSIDE = 80
PHRASES_AT_ONCE = 4_000_000
# Splitting texts takes some sixty times their size.
SLICE_BYTES = 1 << 20
UNKNOWN = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
_BREAKS = np.isin(np.arange(128), [*map(ord, ".,;:!?"), *range(10, 14)])
_SPACES = np.isin(np.arange(128), [9, 32])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def split_words(texts: list[str], langs: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, A-Z in lower case.

    Returns the joined text, each word's begin and end in it, a 64-bit hash of each word
    and its language, and whether the word begins a piece, that is follows a punctuation
    mark, a line break or another text.
    """
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    low = np.minimum(points, 127)
    breaks = _BREAKS[low]
    visible = ~(breaks | _SPACES[low])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], visible, [False]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return joined, begins, ends, np.empty(0, np.uint64), np.empty(0, bool)
    sizes = ends - begins
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    hashes = np.add.reduceat(_mix(points[visible] + (place.astype(np.uint64) << np.uint64(21))), first)
    starts = np.cumsum([0, *(len(x) + 1 for x in texts[:-1])])
    salts = np.array([_name_hash(x) for x in langs], np.uint64)
    hashes = _mix(hashes ^ salts[np.searchsorted(starts, begins, "right") - 1])
    pieces = np.cumsum(breaks)[begins]
    return joined, begins, ends, hashes, np.diff(pieces, prepend=-1) != 0


def _name_hash(name: str) -> int:
    codes = np.array([*map(ord, name)], np.uint64)
    return int(_mix(codes + (np.arange(len(codes), dtype=np.uint64) << np.uint64(21)) + _SHIFT).sum())


def _texts_and_langs(batch: pa.RecordBatch) -> tuple[list[str], list[str]]:
    return ([x or "" for x in batch.column(0).to_pylist()],
            [UNKNOWN if x is None else x for x in batch.column(1).to_pylist()])


def _count_words(batch: pa.RecordBatch) -> dict[str, object]:
    """Each different word with its count, and a row without a word for each language's total."""
    texts, langs = _texts_and_langs(batch)
    joined, begins, ends, hashes, _ = split_words(texts, langs)
    starts = np.cumsum([0, *(len(x) + 1 for x in texts[:-1])])
    owner = np.searchsorted(starts, begins, "right") - 1
    unique, at, counts = np.unique(hashes, return_index=True, return_counts=True)
    words = [joined[a:b] for a, b in zip(begins[at].tolist(), ends[at].tolist(), strict=True)]
    names, of_text = np.unique(np.array(langs, object), return_inverse=True)
    totals = np.bincount(of_text[owner], minlength=len(names)) if len(owner) else np.zeros(len(names), np.int64)
    return {"lang": [langs[i] for i in owner[at].tolist()] + list(names),
            "word": [x.translate(_LOWER) for x in words] + [None] * len(names),
            "hash": np.concatenate([unique.view(np.int64), np.zeros(len(names), np.int64)]),
            "n": np.concatenate([counts, totals])}


_LOWER = {c: c + 32 for c in range(65, 91)}


def _phrases_of(rows: DataFrame) -> np.ndarray:
    """The ``words`` of all rows as a matrix filled up with -1."""
    words = rows.select("words").toArrow().column(0).combine_chunks()
    out = np.full((len(words), LONGEST), -1, np.int64)
    sizes = words.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(LONGEST) < sizes[:, None]] = words.flatten().to_numpy(zero_copy_only=False)
    return out


def _portions(phrases: DataFrame, limit: int) -> Iterator[np.ndarray]:
    """All ``phrases``, at most about ``limit`` at a time."""
    parts = -(-phrases.count() // limit)
    for part in range(parts):
        yield _phrases_of(phrases.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part))


def _reach(ids: DataFrame, phrases: np.ndarray, n_words: int, length: int | None) -> DataFrame:
    """How often ``phrases`` occur, or with a ``length``: how phrases of so many words go on.

    Returns ``words`` and ``n``; of continuations only those that are frequent.
    """
    spark = ids.sparkSession
    trie = spark.sparkContext.broadcast(PhraseTrie(phrases, n_words))
    rows = spark.sparkContext.broadcast(phrases)
    step = np.int64(n_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trie.value
        counts = np.zeros(len(rows.value), np.int64)
        for batch in batches:
            for data in batch.column(0):
                words = np.frombuffer(data.as_py(), np.int32)
                if length is None:
                    for _, states in known.walk(words, LONGEST):
                        ends = known.phrase[states]
                        counts += np.bincount(ends[ends >= 0], minlength=len(counts))
                    continue
                *_, (places, states) = known.walk(words, length)
                ends = known.phrase[states]
                on = np.append(words, np.int32(-1))[np.minimum(places + length, len(words))]
                going = (ends >= 0) & (on >= 0)
                keys, n = np.unique(ends[going].astype(np.int64) * step + on[going], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])
        if length is None:
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["key", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            if length is None:
                found = rows.value[keys]
            else:
                found = rows.value[keys // step].copy()
                found[:, length] = keys % step
            sizes = (found >= 0).sum(1)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            words = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[found >= 0].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([words, batch.column(1)], ["words", "n"])

    sums = ids.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return sums.where(F.col("n") >= LEAST).mapInArrow(name, "words array<int>, n long")


def frequent_phrases(docs: DataFrame, at_once: int = PHRASES_AT_ONCE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Totals per language, frequent words with their ids, and frequent phrases with their counts."""
    texts = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counted = store(map_slices(texts, _count_words, "lang string, word string, hash long, n long", SLICE_BYTES)
                    .groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
                    .where((F.col("n") >= LEAST) | F.col("word").isNull()), "word-counts")
    totals = counted.where("word IS NULL").select("lang", "n")
    words = counted.where("word IS NOT NULL")
    # Eight bytes for each word that is frequent in its language.
    hashes = np.sort(words.select("hash").toArrow().column(0).to_numpy().view(np.uint64))
    known = docs.sparkSession.sparkContext.broadcast(hashes)

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        _, _, _, found, new_piece = split_words(*_texts_and_langs(batch))
        ids = np.minimum(np.searchsorted(known.value, found), max(0, len(known.value) - 1)).astype(np.int32)
        if not len(known.value):
            return {"ids": []}
        ids[known.value[ids] != found] = -1
        ids = np.insert(ids, np.flatnonzero(new_piece), -1)
        return {"ids": [ids[(ids >= 0) | np.append(ids[1:] >= 0, False)].tobytes()]}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.searchsorted(known.value, batch.column(2).to_numpy().view(np.uint64)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(ids), *batch.columns[:2], batch.column(3)],
                                             ["id", "lang", "word", "n"])

    words = store(words.mapInArrow(number, "id int, lang string, word string, n long"), "words")
    ids = store(map_slices(texts, encode, "ids binary", SLICE_BYTES), "word-ids")
    level = words.select(F.array("id").alias("words"))
    levels = []
    for length in range(1, LONGEST):
        found = [_reach(ids, some, len(hashes), length) for some in _portions(level, at_once)]
        if not found:
            break
        level = store(reduce(DataFrame.unionAll, found), f"phrases-{length + 1}")
        levels.append(level)
    empty = docs.sparkSession.createDataFrame([], "words array<int>, n long")
    candidates = reduce(DataFrame.unionAll, levels, empty)
    counts = [_reach(ids, some, len(hashes), None) for some in _portions(candidates, at_once)]
    return totals, words, store(reduce(DataFrame.unionAll, counts, empty), "phrases")


def _parts(words: Column, sizes: Column) -> Column:
    """All contiguous parts of ``words`` with one of ``sizes``."""
    return F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: F.slice(words, start, size))))


def mine_phrases(docs: DataFrame, top: int = TOP, at_once: int = PHRASES_AT_ONCE) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often the phrase occurs. It is cut in two where its parts, which occur
    ``l`` and ``r`` times, explain it best; the score is floor(2000000 * a / (l + r)).
    ``n`` counts all words of the language. Phrases of fewer than 30 occurrences are left
    out, as are those that mostly occur inside one longer phrase. Null texts have no
    words; a null ``lang`` counts as "und". Other columns play no part.
    """
    totals, words, phrases = frequent_phrases(docs, at_once)
    inside = phrases.where(F.size("words") > 2).select(
        F.explode(_parts(F.col("words"), F.sequence(F.lit(2), F.size("words") - 1))).alias("words"), "n") \
        .groupBy("words").agg(F.max("n").alias("longer"))
    kept = phrases.join(inside, "words", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < SHARE_INSIDE * F.col("n")))
    counts = phrases.unionAll(words.select(F.array("id"), "n"))
    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")) \
        .withColumn("left", F.slice("words", F.lit(1), F.col("cut"))) \
        .withColumn("right", F.slice("words", F.col("cut") + 1, F.size("words")))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.withColumn("score", score.cast("long")).groupBy("words", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("words", "a", "best.*")
    named = scored.select("*", F.posexplode("words").alias("place", "id")).join(
        words.select("id", "lang", "word"), "id").groupBy("words", "a", "l", "r", "score", "lang").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x.word), " ")
        .alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
