"""The corpus operators applied to whole tables, each as ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    chat_format,
    fertility_rules,
    hard_negatives,
    language_id,
    neighbour_quality,
    ngram_join,
    phrase_mining,
    piece_encoding,
    secret_scan,
    source_mixing,
    token_archive,
    top_matches,
    warc_source,
)
from tripmart.llm.batches import held_out
from tripmart.session import ensure_checkpoint_dir, fresh_name

# The id that ends a document in a token archive.
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces_model() -> str:
    return tokenizer_file("piece_bpe_32k.model")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again, as digests."""
    found = piece_encoding.encode_and_decode(_table(spark, root, "documents"), pieces_model())
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans of fixed patterns and all."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"), pieces_model())

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s.kind != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count("guess"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, tokenizer fertility and the verdict for every document."""
    return fertility_rules.judge_documents(_table(spark, root, "documents"), pieces_model())


def document_token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as an archive and report what it holds per document."""
    path = os.path.join(ensure_checkpoint_dir(spark), fresh_name("token-archive"))
    read = token_archive.archive_documents(_table(spark, root, "documents"),
                                           tokenizer_file("byte_bpe_50k.json"), path, END_ID)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mix = source_mixing.mix_sources(_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC records, repeated payloads once, and read them back checked."""
    path = os.path.join(ensure_checkpoint_dir(spark), fresh_name("warc"))
    warc_source.write_pages(_table(spark, root, "pages"), path)
    return warc_source.read_records(spark, path, payload="verify").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language_id.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = neighbour_quality.score_quality(docs, neighbour_quality.fit_neighbours(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five rows most similar to every fiftieth embedding, searched among all rows."""
    vectors = top_matches.integer_vectors(_table(spark, root, "embeddings"))
    return top_matches.top_matches(vectors, F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents, with each document's number of links."""
    return ngram_join.similar_texts(_table(spark, root, "documents"))


def similar_negatives(embeddings: DataFrame) -> DataFrame:
    """For every fiftieth embedding, its most similar rows of other labels, by its positives."""
    vectors = top_matches.integer_vectors(embeddings, keep=("label",))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def training_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations for training and report what the result holds of each."""
    formatted = chat_format.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json"))
    return chat_format.digest_conversations(formatted)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together most."""
    return phrase_mining.mine_phrases(_table(spark, root, "documents"))
