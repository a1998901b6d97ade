"""Language identification that follows a text's changes of language.

The model counts letter trigrams per language. Each word gets one score per
language; only languages that use the word's script are candidates. The best path
through the words, with a penalty for each change of language (Viterbi), labels
the spans of a text, and the language with the most letters labels the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import map_slices, sample_rows, sliced
from tripmart.llm.text_arrays import code_points, letters, trigrams

BUCKETS = 1 << 16
SAMPLE_DOCUMENTS = 20_000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
# First code points of script ranges; a range ends where the next one begins.
SCRIPT_STARTS = {
    "latin": 0x0, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590,
    "arabic": 0x600, "indic": 0x900, "thai": 0xE00, "tibetan": 0xF00, "georgian": 0x10A0,
    "hangul jamo": 0x1100, "ethiopic": 0x1200, "more": 0x13A0, "latin additions": 0x1E00,
    "greek additions": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "hangul signs": 0x3130,
    "han": 0x3400, "hangul": 0xAC00, "compatibility": 0xD7B0,
}
_STARTS = np.array(list(SCRIPT_STARTS.values()))
# Ranges that belong to the same script get its number.
_SCRIPT = np.arange(len(_STARTS))
for _more, _main in (("latin additions", "latin"), ("greek additions", "greek")):
    _SCRIPT[list(SCRIPT_STARTS).index(_more)] = list(SCRIPT_STARTS).index(_main)


def scripts(points: np.ndarray) -> np.ndarray:
    """The script number of each code point."""
    return _SCRIPT[np.searchsorted(_STARTS, points, "right") - 1]


@dataclass
class LanguageModel:
    """Learned languages, scores per trigram bucket, and the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def fit_languages(docs: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from doc_id, text and lang of about ``limit`` rows in which neither is null."""
    rows = sample_rows(docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"]), "doc_id", limit)
    width = BUCKETS + len(_STARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in sliced(batches):
            low, starts = code_points(batch.column(0).to_pylist())
            low = letters(low)
            grams = (trigrams(low) % BUCKETS).astype(np.int64)
            for lang, a, b in zip(batch.column(1).to_pylist(), starts, starts[1:], strict=False):
                here = low[a:b] > 0
                total = totals.setdefault(lang, np.zeros(width, np.int64))
                total[:BUCKETS] += np.bincount(grams[a:b][here], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(scripts(low[a:b][here]), minlength=len(_STARTS))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                ["lang", "bucket", "n"])

    counts = rows.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((width, len(languages)))
    table[counts["bucket"].to_numpy(np.int64), counts["lang"].map(languages.index).to_numpy(np.int64)] = counts["n"]
    seen, script = table[:BUCKETS], table[BUCKETS:]
    scores = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    return LanguageModel(languages, scores.astype(np.float32), script > 0.01 * script.sum(0))


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language for each word, all texts at once.

    ``scores`` has the words' rows, text by text; ``counts`` the number of words of
    each text. Texts go in order of length, so that those still running stand first.
    """
    order = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), "left")
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    stays = np.ones(scores.shape, bool)
    came_from = np.zeros(len(scores), np.int16)
    for step in range(longest):
        here = begins[: running[step]] + step
        now = best[: running[step]]
        if step:
            top = now.argmax(1)
            floor = now[np.arange(len(now)), top] - np.float32(penalty)
            came_from[here] = top
            stays[here] = now >= floor[:, None]
            np.maximum(now, floor[:, None], out=now)
            now -= floor[:, None]
        now += scores[here]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(1).astype(np.int16)
    for step in range(longest - 1, -1, -1):
        here = begins[: running[step]] + step
        now = state[: running[step]]
        labels[here] = now
        state[: running[step]] = np.where(stays[here, now], now, came_from[here])
    return labels


def label_texts(texts: list[str], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Language, its share of the letters, and the spans (start, end, lang) of each text."""
    points, starts = code_points(texts)
    low = letters(points)
    is_letter = low > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_letter, [False]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins) or not model.languages:
        return [(UNKNOWN, 0.0, [])] * len(texts)
    at = np.flatnonzero(is_letter)
    sizes = ends - begins
    first = np.cumsum(sizes) - sizes
    scores = np.add.reduceat(model.scores[(trigrams(low)[at] % BUCKETS).astype(np.int64)], first, axis=0)
    allowed = model.uses[scripts(low[begins])]
    allowed |= ~allowed.any(1)[:, None]
    scores -= scores.max(1)[:, None]
    scores[~allowed] = -1000.0
    text_of = np.searchsorted(starts, begins, "right") - 1
    labels = label_words(scores, np.bincount(text_of, minlength=len(texts)))
    width = len(model.languages)
    totals = np.bincount(text_of * width + labels, sizes, len(texts) * width).reshape(-1, width)
    changed = np.flatnonzero(np.diff(text_of * width + labels, prepend=-1))
    spans: list[list[dict]] = [[] for _ in texts]
    for a, b in zip(changed.tolist(), [*(changed[1:] - 1).tolist(), len(labels) - 1], strict=True):
        t = text_of[a]
        spans[t].append({"start": int(begins[a] - starts[t]), "end": int(ends[b] - starts[t]),
                         "lang": model.languages[labels[a]]})
    # Signs such as emoji can hold marks, which join letters but are none.
    return [(model.languages[row.argmax()], float(row.max() / row.sum()), found) if found and has_letter(text)
            else (UNKNOWN, 0.0, []) for text, row, found in zip(texts, totals, spans, strict=True)]


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Each row's key with ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the share of letters in spans of that language. Texts that are null
    or have no letters are ``und`` with score 0.
    """
    def label(batch: pa.RecordBatch) -> dict[str, object]:
        found = label_texts([x or "" for x in batch.column(1).to_pylist()], model)
        lang, score, spans = zip(*found, strict=True)
        return {key: batch.column(0), "lang_pred": lang, "score": score, "spans": spans}

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, F.col(text).cast("string").alias("text")), label,
                      f"`{key}` {kind}, lang_pred string, score double, "
                      "spans array<struct<start:long,end:long,lang:string>>")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` whose text has a language, with ``lang`` set to it; other columns stay.

    If the model has learned no language, all texts with letters stay, ``lang`` as it is.
    """
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            if not model.languages:
                yield batch.filter(pa.array([has_letter(x or "") for x in batch.column(text).to_pylist()]))
                continue
            found = [x for x, _, _ in label_texts([x or "" for x in batch.column(text).to_pylist()], model)]
            field = batch.schema.field(lang)
            yield batch.set_column(lang, field, pa.array(found, field.type)).filter(
                pa.array([x != UNKNOWN for x in found]))

    return docs.mapInArrow(run, docs.schema)
