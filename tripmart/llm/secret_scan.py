"""Find credentials in texts, and judge values in credential contexts by guess cost.

Three fixed patterns find assignments, access keys and long hexadecimal strings.
Values in wider contexts ("pwd:", "login =>", "user:...@host") are secrets only if
they are hard to guess: dynamic programming finds the cheapest way to build the
value from words, dates, repeats, keyboard walks and single characters, and the
value counts when even that takes many guesses.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import map_slices, sliced
from tripmart.llm.piece_encoding import SPACE, encoder_of, read_model

KINDS = ("assign", "access", "hex", "guess")
# Powers of ten of guesses from which on a value counts as a secret.
GUESSES = 9.0
LONGEST_WORD = 24
MASK = "[secret]"

_HINT = re.compile(r"pass|secret|token|api_?key|pwd|login|credential|auth|://", re.I | re.A)
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|login|credentials?|auth)"""
    r"""["']?[ \t]*(?:=>|:=|[:=])[ \t]*["']?([^\s"'<>]{6,})|://[^\s/:@]*:([^\s/:@]{6,})@""",
    re.I | re.A)
# Ways to write a date, with their costs: year first, day first (with one digit or two), the year alone.
_DATES = [(re.compile(pattern), cost) for pattern, cost in (
    (r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])", 4.3),
    (r"[1-9]([-/.]?)(?:0[1-9]|1[0-2])\1(?:19|20)\d\d", 4.3),
    (r"(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\1(?:19|20)\d\d", 4.3),
    (r"(?:19|20)\d\d", 2.0))]
# Repeats and walks begin anywhere and end anywhere within so many characters.
LONGEST_RUN = 64
_LEET = str.maketrans("0134578@$!", "oieastbasi")
# Rows of keys and plain sequences that fingers and minds walk along.
_WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {(a, b) for row in _WALKS for line in (row, row[::-1]) for a, b in zip(line, line[1:], strict=False)}
# Passwords that everyone tries first.
_COMMON = ("password", "letmein", "welcome", "admin", "changeme", "secret", "master", "dragon",
           "monkey", "iloveyou", "sunshine", "princess", "football", "login", "example")


class GuessCost:
    """Cost of guessing a value, as a power of ten; ``ranks`` orders words by how common they are."""

    def __init__(self, ranks: dict[str, int]):
        self.words = {w: math.log10(r + 1) for w, r in ranks.items() if 3 <= len(w) <= LONGEST_WORD}
        self.words |= {w: math.log10(i + 2) for i, w in enumerate(_COMMON)}

    def spans(self, value: str) -> list[list[tuple[int, float]]]:
        """For each start, the ends of patterns that begin there, with their costs."""
        lower = value.lower()
        plain = lower.translate(_LEET)
        size = len(value)
        found: list[list[tuple[int, float]]] = [[(i + 1, 1.0 if value[i].isdigit() else 1.4)]
                                                for i in range(size)]
        for start in range(size):
            if value[start].isdigit():
                found[start] += [(m.end(), cost) for date, cost in _DATES if (m := date.match(value, start))]
            for end in range(start + 3, min(size, start + LONGEST_WORD) + 1):
                for text, extra in ((lower, 0.0), (plain, 0.5)):
                    if (cost := self.words.get(text[start:end])) is not None:
                        changed = value[start:end] != lower[start:end]
                        found[start].append((end, cost + extra + 0.3 * changed))
            for step in (1, 2, 3, 4):
                end = start + step
                while end < min(size, start + LONGEST_RUN) and value[end] == value[end - step]:
                    end += 1
                    if end - start >= max(3, 2 * step):
                        found[start].append((end, 1.2 * step + math.log10((end - start) / step)))
            end = start + 1
            while end < min(size, start + LONGEST_RUN) and (lower[end - 1], lower[end]) in _NEXT:
                end += 1
                if end - start >= 3:
                    found[start].append((end, 1.5 + math.log10(end - start)))
        return found

    def cost(self, value: str) -> float:
        """The cheapest way to put the value together; each further part doubles the guesses."""
        best = [0.0] + [math.inf] * len(value)
        for start, ends in enumerate(self.spans(value)):
            for end, cost in ends:
                best[end] = min(best[end], best[start] + cost + (0.3 if start and end - start > 1 else 0.0))
        return best[-1]


@lru_cache(maxsize=2)
def _costs(model: bytes) -> GuessCost:
    pieces = encoder_of(model).ids
    return GuessCost({p[1:].lower(): i for p, i in reversed(pieces.items())
                      if p[:1] == SPACE and p[1:].isalpha()})


def find_spans(text: str, costs: GuessCost) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then kind; ends are exclusive."""
    spans = [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20] \
        if "AKIA" in text else []
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if _HINT.search(text):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        for match in _CONTEXT.finditer(text):
            start, end = match.span(1 if match[1] else 2)
            end = start + len(text[start:end].rstrip(".,;:)]}"))
            inside = any(a <= start and end <= b for _, a, b in spans)
            if end - start >= 6 and not inside and costs.cost(text[start:end]) >= GUESSES:
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, vocabulary_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each row's key and its ``secrets``: kind, start and end in characters.

    ``vocabulary_path`` is a SentencePiece model, whose order of words tells how
    common they are. Null and empty texts have no secrets.
    """
    model = read_model(vocabulary_path)

    def scan(batch: pa.RecordBatch) -> dict[str, object]:
        costs = _costs(model)
        return {key: batch.column(0), "secrets": [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(x or "", costs)]
            for x in batch.column(1).to_pylist()]}

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, F.col(text).cast("string").alias("text")), scan,
                      f"`{key}` {kind}, secrets array<struct<kind:string,start:long,end:long>>")


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and other columns stay."""
    model = read_model(vocabulary_path)
    at = docs.columns.index(text)

    def run(batches):
        costs = _costs(model)
        for batch in sliced(batches):
            clean = [x and mask_spans(x, find_spans(x, costs)) for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
