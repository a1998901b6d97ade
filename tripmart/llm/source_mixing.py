"""Mix sources to target weights by weighted sampling without replacement.

A source's target is reached with complete passes over its documents, then with
a part of one more pass. For that part, each document draws an exponential key
divided by its quality weight (the scheme of Efraimidis and Spirakis), and the
smallest keys are taken until their words fill what is left of the target.

No source is sorted as a whole. Keys become 40-bit ranks; sums over 1,024 parts of
the rank range show in which part the budget runs out, that part is divided once
more, and only the documents in the last small part are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import WORD_PATTERN, broadcast_if_few, store, uniform, with_row_key

RANK_BITS = 40
PART_BITS = 10
ROUNDS = 2


LEAST_WEIGHT = 0.2


def quality_weight(text: Column, words: Column) -> Column:
    """1 for texts whose words have a usual length, 0.2 for others and for very short texts."""
    length = F.try_divide(F.length(text), words)
    return F.when((words >= 10) & length.between(3.5, 12), 1.0).otherwise(LEAST_WEIGHT)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size).

    Sources ordered by name, null last, have the ``weights`` in turn. They divide
    ``share`` times all words by weight; none gets more than ``cap`` times its own
    words, and what that leaves over is divided among the others likewise. All this
    means one common level: target = min(cap * size, level * weight).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    everything = Window.partitionBy()
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(everything) \
        - F.coalesce(F.sum(F.col("source_size") * cap).over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = F.max("level").over(everything)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                (place + 1).cast("int")))
        .withColumn("full_at", F.col("source_size") * cap / F.col("weight"))
        .withColumn("level", left / weight_left)
        .select("source", "source_size",
                F.least(F.col("source_size") * cap, level * F.col("weight")).alias("target"))
    )


def _join(docs: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "its_source")
    return docs.join(named, F.col("source").eqNullSafe(F.col("its_source")), "inner").drop("its_source")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                cap: float = 2.0, seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: ``copies``, and ``taken`` words.

    Needs doc_id, text and source. Returns these with size, source_size, target,
    copies and taken, without the text, and the columns to ``keep``. Null texts have no words; documents without
    words are never taken. Equal rows are told apart only by their order, which
    does not matter. The same rows give the same mix however they are partitioned.
    """
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    # Scaled by the least weight, keys of all weights spread over the whole range of ranks.
    key = -F.log(uniform(F.col("doc_id"), seed)) * LEAST_WEIGHT / quality_weight(F.col("text"), F.col("size"))
    sized = store(
        docs.select(*keep, "doc_id", "source", "text", words.alias("size")).select(
            *keep, "doc_id", "source", "size",
            F.least(F.floor((1 - F.exp(-key)) * float(1 << RANK_BITS)),
                    F.lit((1 << RANK_BITS) - 1)).cast("long").alias("rank")),
        "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    # The part of the ranks, [low, low + 2**bits), in which the budget "rest" runs out;
    # "before" counts the words of lower ranks.
    edge = store(source_targets(sizes, weights, share, cap).select(
        "source", "source_size", "target", passes.cast("long").alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("before")), "source-targets")
    bits = RANK_BITS
    for _ in range(ROUNDS):
        inside = _join(sized, edge.select("source", "low")).where(
            F.col("rank").between(F.col("low"), F.col("low") + F.lit((1 << bits) - 1)))
        bits -= PART_BITS
        start = F.shiftleft(F.shiftright("rank", bits), bits)
        sums = inside.groupBy("source", start.alias("start")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("start")) - F.col("words")
        cut = (
            _join(sums.withColumn("earlier", running), edge.select("source", "rest", "before"))
            .where(F.col("before") + F.col("earlier") <= F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("start", "earlier")).alias("cut")))
        edge = store(_join(edge, cut).select(
            "source", "source_size", "target", "passes", "rest", F.col("cut.start").alias("low"),
            (F.col("before") + F.col("cut.earlier")).alias("before")), "source-targets")
    placed = _join(sized, edge)
    last = F.col("low") + F.lit((1 << bits) - 1)
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    # A document is in when more than half of it fits.
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    chosen = (
        placed.where(F.col("rank").between(F.col("low"), last)).withColumn("more", middle <= F.col("rest"))
        .unionByName(placed.where(~F.col("rank").between(F.col("low"), last))
                     .withColumn("more", F.col("rank") < F.col("low"))))
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("more").cast("long")).otherwise(0)
    return chosen.select(*keep, "doc_id", "source", "size", "source_size", "target",
                         copies.cast("long").alias("copies"),
                         (copies * F.col("size")).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as often as a mix of all takes them, with the columns of ``docs``.

    ``options`` are those of :func:`mix_sources`. Each row is taken by itself: rows with the
    same doc_id or a null one are neither lost nor taken for one another.
    """
    rows, key = with_row_key(docs)
    mix = mix_sources(rows.select(key, "doc_id", "text", "source"), keep=(key,), **options)
    copies = store(mix.where("copies > 0").select(
        key, F.array_repeat(F.lit(True), F.col("copies").cast("int")).alias(f"{key}_copies")), "copies")
    repeated = rows.join(broadcast_if_few(copies), key)
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(f"{key}_copies").alias(key)).drop(key)
