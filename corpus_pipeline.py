"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all documents that the stage
before it kept; its result is written as Parquet and read back for the next one:

1. ``language``: sets each document's language; texts without any go.
2. ``near_duplicates``: keeps one document of each group of similar texts.
3. ``secrets``: masks credentials in the texts.
4. ``mix``: repeats or leaves out documents so that sources reach their weights.
5. ``encode``: SentencePiece ids of every text, with the text they decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import language_id, ngram_join, piece_encoding, secret_scan, source_mixing
from tripmart.llm.jobs import pieces_model
from tripmart.session import ensure_checkpoint_dir, fresh_name


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return language_id.keep_identified(docs, language_id.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return secret_scan.mask_secrets(docs, pieces_model())


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return source_mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return piece_encoding.encode_and_decode(docs, pieces_model())


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; their results stay in the checkpoint folder."""
    folder = os.path.join(ensure_checkpoint_dir(spark), fresh_name("corpus"))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
