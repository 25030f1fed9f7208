"""The corpus pipeline: from raw documents to token ids, in stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is written
to the shared folder as Parquet and read back as the next stage's documents, so a lost
executor never costs more than the stage at work. All stages but the last keep the
columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm import bpe, jaccard, mixing, paragraphs, quality
from editflow.llm.tables import corpus_table
from editflow.session import run_dir


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are mostly bad lines."""
    return quality.clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return jaccard.one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of paragraphs that repeat across documents."""
    return paragraphs.without_repeated_paragraphs(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source, some more than once, until its target is met."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers, and a digest of the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.round_trip(docs, file).select(
        "doc_id", "n_tokens", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [("quality rules", clean), ("near copies", drop_near_copies), ("repeated passages", drop_repeated_passages),
          ("mixing", mix), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder, docs = run_dir(spark, "corpus"), corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
