"""Join texts whose sets of five-word shingles are similar (Jaccard index).

Candidates come from a MinHash LSH forest: each text has a label of hash values in
every tree, and texts that share a prefix of their labels meet in a node. Within a
node, the comparison begins with the longest common prefixes and shortens them step
by step, down to the depth at which the trees together reach the target recall for
pairs at the threshold. Groups already found at a longer prefix are not compared
again. All candidates are then verified with their complete sets of shingles.

Copies of a text take part once. Large nodes and groups are cut into blocks that are
compared two by two, in tasks of bounded size; what leaves a task are links that
hold a group together and counts per text, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import broadcast_if_few, map_slices, store, with_row_key
from tripmart.llm.connected import components
from tripmart.llm.text_arrays import code_points

WINDOW = 5
THRESHOLD = 0.8
RECALL = 0.999
TREES = 20
DEPTH = 8
NODE_BLOCK = 4096
GROUP_BLOCK = 512
TASK_ROWS = 2048

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(31)
_RANDOM = np.random.default_rng(2024)
_FACTORS = _RANDOM.integers(1, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, np.uint32)


def _mix(values: np.ndarray, factor: np.uint64 = _MIX) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * factor
    return values ^ (values >> _SHIFT)


def shingles(texts: list[str], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all texts' word windows, and how many each text has.

    A text of fewer words has one shingle of all its words; without words it has none.
    """
    points, starts = code_points(texts)
    visible = (points != 32) & ((points < 9) | (points > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], visible, [False]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    at = np.flatnonzero(visible)
    sizes = ends - begins
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(at)) - np.repeat(first, sizes)
    words = _mix(np.add.reduceat(_mix(points[at] + (place.astype(np.uint64) << np.uint64(21))), first))
    owner = np.searchsorted(starts, begins, "right") - 1
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(window, np.uint64)])
    owners = np.concatenate([owner, np.full(window, -1)])
    for k in range(window):
        same = owners[k : k + len(words)] == owner
        total += np.where(same, padded[k : k + len(words)], np.uint64(0)) * np.uint64(2 * k + 3)
    new = np.diff(owner, prepend=-1) != 0
    whole = new | (owners[window - 1 : window - 1 + len(words)] == owner)
    return _mix(total[whole]), np.bincount(owner[whole], minlength=len(texts))


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text that has shingles."""
    counts = counts[counts > 0]
    first = np.cumsum(counts) - counts
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(counts), len(_FACTORS)), np.uint32)
    for n, (factor, mask) in enumerate(zip(_FACTORS, _MASKS, strict=True)):
        out[:, n] = np.minimum.reduceat((high ^ mask) * factor, first) if len(counts) else 0
    return out


def shortest_prefix(threshold: float, recall: float = RECALL) -> int:
    """The greatest depth at which a pair at the threshold meets in some tree often enough."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


def _sketch(batch: pa.RecordBatch) -> dict[str, object]:
    hashes, counts = shingles([x or "" for x in batch.column(1).to_pylist()])
    some = counts > 0
    first = (np.cumsum(counts) - counts)[some]
    sums = [np.zeros(len(counts), np.uint64) for _ in range(2)]
    if len(first):
        sums[0][some] = np.add.reduceat(_mix(hashes), first)
        sums[1][some] = np.add.reduceat(_mix(hashes, _MIX2), first)
    rows = iter(signatures(hashes, counts))
    return {"doc_id": batch.column(0), "first": sums[0].view(np.int64), "second": sums[1].view(np.int64),
            "signature": [next(rows).tobytes() if x else None for x in some]}


def _in_blocks(rows: DataFrame, keys: list[str], node: str, size: Column, limit: int) -> DataFrame:
    """Deal large groups over pairs of blocks of about ``limit`` rows; ``unit`` names the pair."""
    blocks = F.ceil(size / limit).cast("int")
    own = F.pmod(F.xxhash64(node, F.lit(3)), blocks).cast("int")
    return (
        rows.withColumn("blocks", blocks).withColumn("block", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64(*keys, F.least("block", "with"), F.greatest("block", "with")))
        .withColumn("crossing", F.col("block") != F.col("with"))
        .drop("blocks", "with"))


def _by_unit(rows: DataFrame, function: Callable, schema: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Apply ``function`` to each unit's rows; many small units share a task's group."""
    groups = max(1, rows.count() // task_rows)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        unit = table.column("unit").to_numpy()
        order = np.lexsort((table.column("node").to_numpy(), unit))
        cuts = np.flatnonzero(np.diff(unit[order])) + 1
        found = [x for some in np.split(order, cuts) if len(some) > 1 for x in [function(table, some)] if x]
        return pa.concat_tables(found) if found else empty

    empty = pa.table({n: pa.array([], pa.int64()) for n in (x.split()[0] for x in schema.split(", "))})
    return rows.withColumn("task", F.pmod("unit", F.lit(groups))).groupBy("task").applyInArrow(run, schema)


def _same_node(depth: int, least: float) -> Callable:
    """Links between texts of a node whose signatures agree in a share of ``least`` or more."""
    def run(table: pa.Table, some: np.ndarray) -> pa.Table | None:
        nodes = table.column("node").to_numpy()[some]
        rows = np.frombuffer(b"".join(table.column("signature").take(pa.array(some)).to_pylist()), np.uint32)
        rows = rows.reshape(len(some), -1)
        tree = int(table.column("tree")[int(some[0])].as_py())
        label = rows[:, tree * DEPTH : (tree + 1) * DEPTH]
        order = np.lexsort(label.T[::-1])
        rows, label, nodes = rows[order].astype(np.uint8), label[order], nodes[order]
        shared = np.cumprod(label[1:] == label[:-1], axis=1).sum(1)
        group = np.arange(len(nodes))
        links: list[tuple[int, int]] = []
        for prefix in range(DEPTH, depth - 1, -1):
            for run_ in np.split(np.arange(len(nodes)), np.flatnonzero(shared < prefix) + 1):
                for one in run_ if len(run_) > 1 else ():
                    rest = run_[group[run_] != group[one]]
                    if not len(rest):
                        break
                    alike = rest[(rows[rest] == rows[one]).mean(1) >= least]
                    for other in alike[np.unique(group[alike], return_index=True)[1]]:
                        links.append((nodes[one], nodes[other]))
                        group[group == group[other]] = group[one]
        return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]},
                        pa.schema([("a", pa.int64()), ("b", pa.int64())])) if links else None
    return run


def _verify(threshold: float) -> Callable:
    """How many similar texts each text has (rows a, a, n), and links that hold groups together (a, b, 0)."""
    def run(table: pa.Table, some: np.ndarray) -> pa.Table | None:
        nodes, block = (table.column(c).to_numpy()[some] for c in ("node", "block"))
        crossing = table.column("crossing")[int(some[0])].as_py()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").take(pa.array(some)).to_pylist()]
        sizes = np.array(list(map(len, sets)))
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(codes.max() + 1, np.int32)
        counts = np.zeros(len(nodes), np.int64)
        group = np.arange(len(nodes))
        links: list[tuple[int, int]] = []
        for one in range(len(nodes) - 1):
            own = codes[starts[one] : starts[one] + sizes[one]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes[starts[one + 1] :]], starts[one + 1 :] - starts[one + 1])
            marked[own] = 0
            alike = common >= threshold * (sizes[one] + sizes[one + 1 :] - common) - 1e-9
            if crossing:
                alike &= block[one + 1 :] != block[one]
            others = np.flatnonzero(alike) + one + 1
            counts[one] += len(others)
            counts[others] += 1
            new = others[group[others] != group[one]]
            for other in new[np.unique(group[new], return_index=True)[1]]:
                links.append((nodes[one], nodes[other]))
                group[group == group[other]] = group[one]
        linked = np.flatnonzero(counts)
        left, right = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": np.concatenate([nodes[linked], np.array(left, np.int64)]),
                         "b": np.concatenate([nodes[linked], np.array(right, np.int64)]),
                         "n": np.concatenate([counts[linked], np.zeros(len(left), np.int64)])}) \
            if len(linked) else None
    return run


def _shingle_sets(batch: pa.RecordBatch) -> dict[str, object]:
    hashes, counts = shingles([x or "" for x in batch.column(2).to_pylist()])
    ends = np.cumsum(counts)
    return {"node": batch.column(0), "group": batch.column(1),
            "shingles": [np.unique(hashes[b - n : b]).tobytes() for b, n in zip(ends, counts, strict=True)]}


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each document's ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest doc_id among the texts that links connect,
    ``n_links`` the number of different texts with a Jaccard index of ``threshold``
    or more to this one, ``n_copies`` the number of documents with the same words.
    Texts without words are alone in their class. Documents should have a doc_id of
    their own; those whose doc_id is null are matched as copies only.
    """
    depth = shortest_prefix(threshold)
    # Signatures only sort out what cannot be similar: a pair at the threshold agrees in
    # fewer values than this once in a hundred million times.
    width = TREES * DEPTH
    least = threshold - 6 * math.sqrt(threshold * (1 - threshold) / width)
    sketches = store(map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _sketch,
                                "doc_id long, first long, second long, signature binary"), "sketches")
    worded = sketches.where(F.col("signature").isNotNull())
    texts = store(worded.groupBy("first", "second").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_copies"),
        F.any_value("signature").alias("signature")), "texts")
    nodes = texts.where(F.col("node").isNotNull()).select("node", "signature")
    # A prefix is part of the signature's bytes: four for each hash value.
    keys = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.xxhash64(t, F.substring("signature", t * 4 * DEPTH + 1, F.lit(4 * depth))).alias("key"))))
        .alias("x")).select("node", "x.*")
    shared = keys.groupBy("tree", "key").agg(F.count("*").alias("size")).where("size > 1")
    meeting = store(keys.join(shared, ["tree", "key"]), "tree-nodes")
    units = _in_blocks(meeting, ["tree", "key"], "node", F.col("size"), NODE_BLOCK)
    candidates = components(_by_unit(units.join(nodes, "node").select("node", "unit", "tree", "signature"),
                                     _same_node(depth, least), "a long, b long"))
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    grouped = store(candidates.join(sizes, "component").select("node", "component", "size"), "candidates")
    few = broadcast_if_few(grouped.select("node", F.struct("component", "size").alias("group")))
    sets = map_slices(
        docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(few, "node").select("node", "group", "text"),
        _shingle_sets, "node long, group struct<component:long,size:long>, shingles binary")
    units = _in_blocks(store(sets, "shingle-sets").select("node", "group.*", "shingles"), ["component"], "node",
                       F.col("size"), GROUP_BLOCK)
    verified = store(_by_unit(units.select("node", "unit", "block", "crossing", "shingles"), _verify(threshold),
                              "a long, b long, n long"), "verified")
    classes = components(verified.where("a != b")).withColumnRenamed("component", "class_id")
    counts = verified.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    named = texts.select("first", "second", "node", "n_copies").join(classes, "node", "left").join(counts, "node", "left")
    return sketches.select("doc_id", F.when(F.col("signature").isNotNull(), F.col("first")).alias("first"), "second").join(
        named, ["first", "second"], "left").select(
        "doc_id", F.coalesce("class_id", "node", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without all but one document of each class of similar texts.

    Rows are told apart by their place, not by doc_id: of equal rows one stays, and rows
    with a null doc_id are compared like all others. Texts without words all stay.
    """
    rows, key = with_row_key(docs)
    classes = similar_texts(rows.select(F.col(key).alias("doc_id"), "text"), threshold)
    others = store(classes.where("doc_id != class_id").select(F.col("doc_id").alias(key)), "repeated")
    return rows.join(broadcast_if_few(others), key, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
