"""Token ids of a corpus in compressed blocks that can be decoded in parallel.

An archive is a folder with two Parquet tables: ``frequencies``, the one table
all blocks share, and ``blocks``, whose rows follow the order of the documents.
A block holds the ids of whole documents, about a million, coded by
:mod:`tripmart.llm.range_coding`, and the keys and lengths of its documents.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.batches import broadcast_if_few, map_slices, sliced, store
from tripmart.llm.piece_encoding import read_model
from tripmart.llm.range_coding import FrequencyTable, decode_block, encode_block
from tripmart.llm.recent import Recent, relax_collector

BLOCK_IDS = 1 << 20
PARTITION_IDS = 1 << 22
WORDS_KEPT = 400_000

BLOCKS = ("part int, block int, ids_before long, n_ids long, doc_ids binary, doc_known binary, "
          "lengths binary, payload binary")
_BEFORE_SPACE = re.compile(r" (?:\s|$)")
# The split pattern of byte-level vocabularies.
_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Byte-level vocabularies spell bytes that can be seen as themselves, others from U+0100 on.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _SEEN} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _SEEN)}


class WordTokenizer:
    """A byte-level BPE tokenizer that looks up the ids of words it has met lately.

    Its split pattern always cuts before a space that a visible character follows.
    Words new to the table are split by the pattern and their parts merged in the order of
    the vocabulary's ids, as byte-level BPE defines them. Texts with other spaces, or with a token that was added to the model's
    vocabulary, go through the tokenizer whole.
    """

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_buffer(definition)
        fields = json.loads(definition)
        self.added = [x["content"] for x in fields.get("added_tokens") or ()]
        if fields["normalizer"] or not isinstance(self.library.pre_tokenizer, ByteLevel):
            raise ValueError("not a plain byte-level tokenizer")
        vocabulary = fields["model"]["vocab"]
        merged = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in fields["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary is not in the order of its merges")
        ranks = {bytes(map(_BYTES.__getitem__, x)): i for x, i in vocabulary.items() if x not in self.added}
        self.merge = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=ranks,
                                       special_tokens={})._core_bpe.encode_single_piece
        self.words = Recent(self._split, WORDS_KEPT, repeated=True)

    def _split(self, word: str) -> bytes:
        """Ids of a word with a space before it."""
        if word.isalpha():
            return array("I", self.merge(b" " + word.encode())).tobytes()
        return array("I", [i for x in _PATTERN.findall(" " + word) for i in self.merge(x.encode())]).tobytes()

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [None if _BEFORE_SPACE.search(x) or any(map(x.__contains__, self.added)) else x.split(" ")
                 for x in texts]
        heads = self.whole([text if x is None else x[0] for x, text in zip(split, texts, strict=True)])
        known = self.words.__getitem__
        return [head + b"".join(map(known, x[1:])) if x else head for head, x in zip(heads, split, strict=True)]


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> WordTokenizer:
    relax_collector()
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``doc_id`` and the text's ids with ``end_id`` behind them, packed to save space."""
    definition = read_model(tokenizer_path)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        end = np.uint32(end_id).tobytes()
        found = _tokenizer(definition).encode([x or "" for x in batch.column(1).to_pylist()])
        return {"doc_id": batch.column(0), "ids": [pack(x + end) for x in found]}

    return map_slices(docs.select(F.col(key).cast("long").alias("doc_id"),
                                  F.col(text).cast("string").alias("text")),
                      run, "doc_id long, ids binary")


def pack(data: bytes) -> bytes:
    """Ids with their low and high halves apart, compressed."""
    halves = np.frombuffer(data, np.uint16).reshape(-1, 2).T
    return zstandard.compress(halves.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.decompress(data), np.uint16).reshape(2, -1)
    return np.ascontiguousarray(halves.T).view(np.uint32).ravel()


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one number for each id of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in sliced(batches):
            some = np.bincount(np.concatenate([unpack(x) for x in batch.column(0).to_pylist()]))
            if len(some) > len(counts):
                some, counts = counts, some
            counts[: len(some)] += some
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    return counts


def write_archive(tokens: DataFrame, path: str) -> None:
    """Write documents' packed ids as an archive, ordered by ``doc_id`` (null first)."""
    spark = tokens.sparkSession
    counts = count_ids(tokens)
    spark.createDataFrame([(counts.astype("<i8").tobytes(),)], "counts binary") \
        .coalesce(1).write.parquet(os.path.join(path, "frequencies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = FrequencyTable(counts), TaskContext.get().partitionId()
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        size = before = block = 0

        def row() -> pa.RecordBatch:
            values = (part, block, before, size,
                      np.array([k or 0 for k in keys], "<i8").tobytes(),
                      np.array([k is not None for k in keys]).tobytes(),
                      np.array(list(map(len, ids)), "<i8").tobytes(),
                      encode_block(np.concatenate(ids), table))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names)

        names = [x.split()[0] for x in BLOCKS.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                ids.append(unpack(data.as_py()))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield row()
                    keys, ids, before, block, size = [], [], before + size, block + 1, 0
        if keys:
            yield row()

    parts = max(1, -(-int(counts.sum()) // PARTITION_IDS))
    ordered = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.select("doc_id", "ids").mapInArrow(run, BLOCKS).write \
        .option("compression", "none").parquet(os.path.join(path, "blocks"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids as binary (little-endian, 32 bits) and the number of ids before it."""
    counts = np.frombuffer(
        spark.read.parquet(os.path.join(path, "frequencies")).head()["counts"], "<i8")
    blocks = spark.read.schema(BLOCKS).parquet(os.path.join(path, "blocks"))
    # One row for each partition of the write, which holds millions of ids.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = store(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")), "archive-parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        for batch in batches:
            for at in range(batch.num_rows):
                row = {k: v[0] for k, v in batch.slice(at, 1).to_pydict().items()}
                data = decode_block(row["payload"], table).astype("<u4", copy=False)
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.concatenate([[0], np.cumsum(lengths)])
                known = np.frombuffer(row["doc_known"], bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=~known),
                    pa.array(row["part_start"] + row["ids_before"] + ends[:-1]),
                    pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)],
                             pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(broadcast_if_few(starts), "part").mapInArrow(run, "doc_id long, start long, ids binary")


def archive_documents(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> DataFrame:
    """Tokenize ``docs``, write the archive to ``path`` and read it back.

    Null and empty texts hold the end id alone; an empty table gives an empty archive.
    """
    write_archive(store(tokenize(docs, tokenizer_path, end_id), "token-ids"), path)
    return read_archive(docs.sparkSession, path)


