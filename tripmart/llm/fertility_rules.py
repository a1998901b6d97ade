"""Quality rules from a public vocabulary: how well does it fit a text?

Running prose in a language that a vocabulary covers gives a steady number of
letters per token, few tokens that stand for single bytes, and a token entropy
that grows with length. Tables of symbols, shouting and text that repeats itself
fall outside these bands. Each script has its own bands, as vocabularies favour
some scripts; texts in scripts that the vocabulary spells in bytes are not judged
by them.

Languages of one script differ by more than prose differs from a table of words, so
each language's fewest letters per token follow from the median of all its texts.
Digits are left out there: vocabularies spell numbers one by one in any text. Texts of unknown language are held to the script's band alone.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import WORD_PATTERN, broadcast_if_few, map_slices, store
from tripmart.llm.piece_encoding import SPACE, PieceEncoder, encoder_of, read_model

# Per script: fewest and most letters per token, largest share of byte tokens.
BANDS = {
    "latin": (1.5, 9.0, 0.15),
    "cyrillic": (0.9, 9.0, 0.2),
    "greek": (0.5, 9.0, 0.4),
    "other": (0.4, 9.0, 0.6),
}
SCRIPTS = tuple(BANDS)
# Prose has at least this share of its language's median letters per token, tables have less.
MEDIAN_SHARE = 0.91
# Entropy in bits must reach the smaller of these: a constant, a share of log2(tokens).
ENTROPY_FLOOR = (4.5, 0.5)
# Measures of shorter texts vary more: with fewer tokens, all bands widen by the square root.
TOKENS_FULL = 64
WINDOW = 5

_WORD = re.compile(WORD_PATTERN)
_BETWEEN_WORDS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[str] | list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more in the list, the first one included."""
    if len(words) <= window:
        return 0
    # Equal windows have equal sums of hashes, so only windows that share a sum are compared.
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    size = len(words) - window + 1
    sums = sum(hashes[i : i + size] * (2 * i + 3) for i in range(window))
    ordered = np.sort(sums)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return 0
    starts = np.flatnonzero(np.isin(sums, shared)).tolist()
    grams = [tuple(words[i : i + window]) for i in starts]
    counts = Counter(grams)
    covered = end = 0
    for start, gram in zip(starts, grams, strict=True):
        if counts[gram] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and _WORD.search(line))


def script_of(character: str) -> str:
    """The script of a letter, as far as the bands tell them apart."""
    name = unicodedata.name(character, "").split(" ")[0].lower()
    return name if name in BANDS else "other"


def band_width(tokens: int) -> float:
    """How much wider than for long texts the bands are for a text of so many tokens."""
    return max(1.0, (TOKENS_FULL / tokens) ** 0.5)


class TokenTraits:
    """Letters and script of every token of a vocabulary."""

    def __init__(self, encoder: PieceEncoder):
        size = len(encoder.output)
        self.encoder = encoder
        self.letters = np.zeros(size)
        self.script = np.full(size, -1)
        self.counted = np.ones(size, bool)
        self.counted[[encoder.byte_ids[b] for b in b"\t\n\r"]] = False
        self.digits = np.zeros(size, bool)
        for piece, i in encoder.ids.items():
            letters = [c for c in piece if c.isalnum()]
            self.letters[i] = len(letters)
            self.counted[i] = piece.strip(SPACE) != ""
            self.digits[i] = any(map(str.isdigit, piece))
            if letters and letters[0].isalpha():
                self.script[i] = SCRIPTS.index(script_of(letters[0]))

    def measure(self, text: str) -> tuple[str, float, float, float, bool, float | None]:
        """Script, letters per token, share of byte tokens, entropy in bits, and the verdict.

        The last value is the letters per token without digits, more by the bands' width, to
        be compared with other texts of the language; None if the text is spelled in bytes.
        """
        ids, counts = np.unique(self.encoder.encode(text), return_counts=True)
        counted = self.counted[ids]
        ids, counts = ids[counted], counts[counted]
        if not len(ids):
            return "other", 0.0, 0.0, 0.0, True, None
        size = int(counts.sum())
        share = counts / size
        entropy = max(0.0, float(-(share * np.log2(share)).sum()))
        scripts = self.script[ids]
        known = scripts >= 0
        script = SCRIPTS[np.bincount(scripts[known], counts[known]).argmax()] if known.any() else "other"
        in_letters = self.letters[ids] * counts
        letters = float(in_letters.sum() / size)
        in_bytes = float(counts[self.encoder.is_byte[ids]].sum() / size)
        width = band_width(size)
        least, most, bytes_most = BANDS[script][0] / width, BANDS[script][1] * width, BANDS[script][2] * width
        kept = letters <= most and entropy * width >= min(ENTROPY_FLOOR[0], ENTROPY_FLOOR[1] * np.log2(size))
        if in_bytes > bytes_most:
            shown = "".join(text.split())
            kept = kept and sum(map(str.isalpha, shown)) > len(shown) / 2
        else:
            kept = kept and letters >= least
        plain = ~self.digits[ids]
        compared = float(in_letters[plain].sum() / counts[plain].sum() * width) \
            if plain.any() and in_bytes <= bytes_most else None
        return script, letters, in_bytes, entropy, bool(kept), compared


@lru_cache(maxsize=2)
def _traits(model: bytes) -> TokenTraits:
    return TokenTraits(encoder_of(model))


def language_medians(measured: DataFrame) -> DataFrame:
    """The median letters per token of each language and script, to two digits.

    Short texts and those that other rules reject are left out, and copies count once.
    """
    texts = measured.where("kept AND compared IS NOT NULL AND language IS NOT NULL").where(
        F.col("n_words") >= TOKENS_FULL).select(
        "language", "script", "compared", "token_entropy").distinct()
    counts = texts.groupBy("language", "script", F.round("compared", 2).alias("letters")).count()
    return counts.groupBy("language", "script").agg(F.percentile("letters", 0.5, F.col("count")).alias("median"))


def judge_documents(docs: DataFrame, model_path: str, key: str = "doc_id",
                    text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, token measures and the verdict ``kept`` for every whole text.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20% of
    their words in repeated windows; they are never kept. Null texts have no words.
    """
    model = read_model(model_path)

    def judge(batch: pa.RecordBatch) -> dict[str, object]:
        traits = _traits(model)
        rows = []
        for text in batch.column(1).to_pylist():
            text = text or ""
            # Bytes are split at the same six characters as the word pattern, str at more.
            words = text.encode().split()
            repeated = repeated_words(words)
            failed = len(words) < 10 or 100 * repeated > 20 * len(words)
            script, letters, in_bytes, entropy, kept, compared = traits.measure(text)
            rows.append((len(words), len(text) - sum(map(text.count, _BETWEEN_WORDS)), sum(map(text.count, _SYMBOLS)),
                         repeated_lines(text), repeated, failed, kept and not failed,
                         script, letters, in_bytes, entropy, compared))
        return dict(zip([*names, "compared"], zip(*rows, strict=True), strict=True)) | {
            key: batch.column(0), "language": batch.column(2)}

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "kept", "script", "letters_per_token", "byte_share", "token_entropy"]
    kind = docs.schema[key].dataType.simpleString()
    measured = store(map_slices(
        docs.select(key, F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("language")),
        judge,
        f"`{key}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, script string, "
        "letters_per_token double, byte_share double, token_entropy double, "
        "compared double, language string"), "fertility")
    medians = broadcast_if_few(store(language_medians(measured), "fertility-medians"))
    sparse = F.col("compared") < MEDIAN_SHARE * F.col("median")
    return measured.join(medians, ["language", "script"], "left").withColumn(
        "kept", F.col("kept") & ~F.coalesce(sparse, F.lit(False))).select(key, *names)
