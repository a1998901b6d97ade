"""SentencePiece (BPE) encoding and decoding by a table of prefixes.

The encoding of a word is unique, and so is the last token of each of its
prefixes. The encoder walks the word once with an automaton over all pieces. A
piece that ends at a position is the last token of that prefix if it begins the
word, or if it is compatible with the last token of the prefix before it: two
tokens are compatible when merging their joined text gives back exactly those
two. The ids are then read off the table from the end backwards.

Most words need no such walk: where each character fits one byte, compiled code
for byte pairs makes the same merges in the same order, much faster.

Texts are cut where no piece can reach across, before each run of spaces, and
the ids of recent words are kept in a table of bounded size.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import map_slices
from tripmart.llm.recent import Recent, relax_collector

SPACE = "▁"
WORDS_KEPT = 250_000
PARTS_KEPT = 250_000
PAIRS_KEPT = 500_000

_PART = re.compile(rf"{SPACE}*[^\W\d_]+|{SPACE}+|[\W\d_]")
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes and decodes exactly as the model's own library does.

    Models must be BPE with byte fallback and must keep the text as it is, apart
    from spaces and a space put in front; others raise ValueError.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if library.normalize("ﬁ ①  x ") != f"{SPACE}ﬁ{SPACE}①{SPACE}{SPACE}x{SPACE}" \
                or not all(map(library.is_byte, self.byte_ids)):
            raise ValueError("the model changes texts or has no byte fallback")
        self.is_byte = np.zeros(size, bool)
        self.is_byte[self.byte_ids] = True
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.output = [b""] * size
        # For each piece, whether it may follow another one (tests made so far).
        self.fits: dict[str, dict[str, bool]] = {}
        self.tests = 0
        automaton = ahocorasick.Automaton()
        for i in range(size):
            piece = library.id_to_piece(i)
            if self.is_byte[i]:
                self.output[i] = bytes([int(piece[3:5], 16)])
            elif library.is_unknown(i):
                self.output[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                self.output[i] = piece.replace(SPACE, " ").encode()
                self.ids[piece] = i
                self.rank[piece] = -library.get_score(i)
                self.fits[piece] = {}
                automaton.add_word(piece, (piece, len(piece), self.fits[piece]))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the model has pieces that reach over a space")
        automaton.make_automaton()
        self.matches = automaton.iter
        self.letters = frozenset(piece for piece in self.ids if len(piece) == 1)
        # Neighbouring characters within pieces: words are cut between any others.
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.parts = Recent(lambda x: array("i", self.encode_word(x)).tobytes(), PARTS_KEPT)
        # In Latin-1 a character is one byte; those without a piece are spelled in UTF-8, as ASCII is.
        self.charset = "latin-1" if self.letters.issuperset(map(chr, range(128, 256))) else "ascii"
        self.merge = self._byte_merger()
        self.words = Recent(self._encode_new if self.merge else self._encode_parts, WORDS_KEPT)

    def _byte_merger(self) -> Callable[[bytes], list[int]] | None:
        """Merges a word given as one byte for each character; None if its ids could differ.

        Pieces of several spaces are left out, so the word may have one space, at its start.
        """
        ranks = {bytes([c]): i for c, i in enumerate(self.byte_ids)}
        longer = []
        for piece, i in self.ids.items():
            try:
                data = piece.replace(SPACE, " ").encode(self.charset)
            except UnicodeEncodeError:
                continue
            if b"  " not in data:
                ranks[data] = i
                if len(data) > 1:
                    longer.append((i, self.rank[piece], data))
        longer.sort()
        if any(a[1] >= b[1] for a, b in zip(longer, longer[1:], strict=False)):
            return None
        merge = tiktoken.Encoding("pieces", pat_str=".+", mergeable_ranks=ranks,
                                  special_tokens={})._core_bpe.encode_single_piece
        # A text that is a piece is taken whole, so merging must lead to each piece; behind a
        # byte that no piece holds, it is merged step by step.
        if any(merge(b"\0" + data) != [ranks[b"\0"], i] for i, _, data in longer):
            return None
        return merge

    def merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: best rank first, then leftmost."""
        parts, rank = list(text), self.rank.get
        while len(parts) > 1:
            ranks = [rank(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if (best := min(ranks)) == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _test(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before`` (empty: may begin a word)."""
        self.tests += 1
        if self.tests % PAIRS_KEPT == 0:
            for tests in self.fits.values():
                tests.clear()
        found = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.fits[piece][before] = found
        return found

    def _encode_new(self, word: str) -> bytes:
        """Ids of a word with a space before it."""
        try:
            return array("i", self.merge(b" " + word.encode(self.charset))).tobytes()
        except UnicodeEncodeError:
            return self._encode_parts(word)

    def _encode_parts(self, word: str) -> bytes:
        """Ids of a word with a space before it, from its letters and its other characters."""
        if word.isalpha():
            return self.parts[SPACE + word]
        parts = _PART.findall(SPACE + word)
        for a, b in zip(parts, parts[1:], strict=False):
            if a[-1] + b[0] in self.joined:
                return self.parts[SPACE + word]
        return b"".join(map(self.parts.__getitem__, parts))

    def encode_word(self, word: str) -> list[int]:
        """The ids of a text with spaces at its start only."""
        if not self.letters.issuperset(word):
            return [i for known, part in _runs(word, self.letters)
                    for i in (self.encode_word(part) if known
                              else map(self.byte_ids.__getitem__, part.encode()))]
        last: list[str | None] = [None] * (len(word) + 1)
        last[0] = ""
        for end, (piece, length, fits) in self.matches(word):
            if last[end + 1] is None and (before := last[end + 1 - length]) is not None and (
                    fits[before] if before in fits else self._test(before, piece)):
                last[end + 1] = piece
        at, ids = len(word), []
        while at:
            piece = last[at]
            ids.append(self.ids[piece])
            at -= len(piece)
        return ids[::-1]

    def units(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it (written without the first one)."""
        if SPACE not in text and "  " not in text and text[-1:] != " " and text[:1] != " ":
            return text.split(" ") if text else []
        marked = SPACE + text.replace(" ", SPACE)
        return [x[1:] for x in _UNIT.findall(marked)] if text else []

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.units(text))), np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of any ids; bytes that are no valid UTF-8 become U+FFFD one by one."""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids
        data = b"".join(map(self.output.__getitem__, ids))
        if ids and not self.is_byte[ids[0]] and data[:1] == b" " and self.output[ids[0]][:2] != b" \xe2\x81\x87":
            data = data[1:]
        return data.decode("utf-8", "one_by_one")


def _runs(word: str, letters: frozenset[str]) -> list[tuple[bool, str]]:
    """The word cut into runs of known and unknown characters."""
    runs: list[tuple[bool, str]] = []
    start = 0
    for at in range(1, len(word) + 1):
        if at == len(word) or (word[at] in letters) != (word[start] in letters):
            runs.append((word[start] in letters, word[start:at]))
            start = at
    return runs


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_by_one", _one_by_one)


@lru_cache(maxsize=2)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once in each Python process."""
    relax_collector()
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """A tokenizer file's bytes; they travel with the tasks, so executors need no such file."""
    with open(path, "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, model_path: str, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Each row's key, the ids of its whole text, and the text that the ids give back.

    Null and empty texts have no ids and decode to an empty text. Other columns
    are left out, rows with equal or null keys stay apart.
    """
    model = read_model(model_path)

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        encoder = encoder_of(model)
        ids = [encoder.encode(x or "") for x in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32)
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        return {key: batch.column(0), "decoded": list(map(encoder.decode, ids)),
                "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, F.col(text).cast("string").alias("text")), encode,
                      f"`{key}` {kind}, ids array<int>, decoded string")
