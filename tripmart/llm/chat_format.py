r"""Conversations as training text, with a mask of the tokens that a model should learn.

A conversation begins with ``<s>``. User turns stand between ``[INST]`` and ``[/INST]``;
assistant turns end with ``</s>``, and so do turns of other roles, which begin with
``[ROLE]name[/ROLE]``. Where a text itself holds such a mark, a backslash goes in behind
its bracket (one more if there are some), so that marks are only ever the template's and
every text can be read back.

A conversation is encoded once as a whole. The mask follows from offsets: the spans of the
assistant's texts and those of the tokens are both in order, so a binary search finds the
tokens that share characters with each text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.batches import sliced
from tripmart.llm.piece_encoding import read_model

LEARNED_ROLE = "assistant"
# Longer conversations are cut between turns: by turn number, so that many tasks can
# share one, and by characters, so that a task holds little at a time.
TURNS_TOGETHER = 4096
CHARS_TOGETHER = 4_000_000

_MARK = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|ROLE\]))")
_SCHEMA = ("conv_id long, block long, part int, n_turns long, formatted string, ids array<int>, "
           "loss_mask array<boolean>, loss_spans array<struct<start:long,end:long>>")


def escape(text: str) -> str:
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted (role, text) pairs, and where the assistant's texts lie in it."""
    parts, spans, at = ["<s>"], [], 3
    for role, text in turns:
        body = escape(text)
        before, after = {"user": ("[INST]", "[/INST]"), LEARNED_ROLE: ("", "</s>")}.get(
            role, (f"[ROLE]{escape(role)}[/ROLE]", "</s>"))
        if role == LEARNED_ROLE:
            spans.append((at + len(before), at + len(before) + len(body)))
        parts += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that :func:`render` formatted."""
    turns, at = [], 3
    while at < len(formatted):
        role, end = LEARNED_ROLE, "</s>"
        if formatted.startswith("[INST]", at):
            role, end, at = "user", "[/INST]", at + 6
        elif formatted.startswith("[ROLE]", at):
            named = formatted.index("[/ROLE]", at)
            role, at = unescape(formatted[at + 6 : named]), named + 7
        stop = formatted.index(end, at)
        turns.append((role, unescape(formatted[at:stop])))
        at = stop + len(end)
    return turns


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens share characters with ``spans``, and the characters shared.

    Both are rows of (start, end) in order; the tokens leave no gap between them.
    """
    spans = spans[spans[:, 1] > spans[:, 0]]
    first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    edges = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last, -1)
    shared = np.stack([np.maximum(offsets[first, 0], spans[:, 0]), np.minimum(offsets[last - 1, 1], spans[:, 1])], 1)
    return np.cumsum(edges[:-1]) > 0, shared


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> Tokenizer:
    fields = json.loads(definition)
    # Offsets must cover the spaces before words too.
    for part in ("pre_tokenizer", "post_processor"):
        if "trim_offsets" in (fields.get(part) or {}):
            fields[part]["trim_offsets"] = False
    tokenizer = Tokenizer.from_str(json.dumps(fields))
    # Texts that spell a token of the tokenizer's own stay texts.
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text; one row per turn) for training.

    Returns conv_id, block and part (0 and 0 but for very long conversations), n_turns,
    formatted, ids, loss_mask (one value per id) and loss_spans, the characters under the
    mask. Turns are in the order of turn (null first), then role, then text; repeated rows
    are turns of their own. Null roles and texts are empty. Other columns play no part.
    """
    definition = read_model(tokenizer_path)

    def encode(found: list[tuple]) -> pa.RecordBatch:
        rendered = [render(x[3]) for x in found]
        tokens = _tokenizer(definition).encode_batch([x for x, _ in rendered], add_special_tokens=False)
        rows = []
        for (conv, block, part, said), (text, spans), some in zip(found, rendered, tokens, strict=True):
            mask, shared = mask_tokens(np.array(some.offsets, np.int64).reshape(-1, 2),
                                       np.array(spans, np.int64).reshape(-1, 2))
            rows.append((conv, block, part, len(said), text, some.ids, mask,
                         [{"start": a, "end": b} for a, b in shared.tolist()]))
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["conv_id", "block", "part", "n_turns", "formatted", "ids", "loss_mask", "loss_spans"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()),
             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []
        said: list[tuple[str, str]] = []
        key, part, size, waiting = None, 0, 0, 0
        for batch in sliced(batches):
            for conv, block, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if said and ((conv, block) != key or size > CHARS_TOGETHER):
                    ready.append((*key, part, said))
                    part, said, size = (part + 1 if (conv, block) == key else 0), [], 0
                    if waiting > CHARS_TOGETHER:
                        yield encode(ready)
                        ready, waiting = [], 0
                key = conv, block
                said.append((role or "", text or ""))
                size += len(said[-1][1]) + 16
                waiting += len(said[-1][1]) + 16
        if said:
            yield encode([*ready, (*key, part, said)])

    block = F.floor(F.col("turn") / TURNS_TOGETHER).cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), block.alias("block"), "turn",
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    return ordered.select("conv_id", "block", "role", "text").mapInArrow(run, _SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and mask.

    ``turns_sha256`` is over role, line break, text and line break of every turn;
    ``loss_sha256`` over the text under the mask, ``loss_chars`` characters long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        key, state = None, None

        def finished() -> tuple:
            turns, loss, n_turns, chars, formatted_chars = state
            return key, n_turns, turns.hexdigest(), chars, loss.hexdigest(), formatted_chars

        for batch in sliced(batches):
            for conv, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if state is None or conv != key:
                    if state is not None:
                        rows.append(finished())
                    key, state = conv, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                said = parse(text)
                state[0].update("".join(f"{role}\n{words}\n" for role, words in said).encode())
                learned = "".join(unescape(text[x["start"] : x["end"]]) for x in spans)
                state[1].update(learned.encode())
                for at, more in ((2, len(said)), (3, len(learned)), (4, len(text))):
                    state[at] += more
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names)
                rows = []
        if state is not None:
            rows.append(finished())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.select("conv_id", "block", "part", "formatted", "loss_spans").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "block", "part")
    return ordered.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
