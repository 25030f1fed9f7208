"""The corpus operators applied to the landed tables of a folder, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm import (bpe, importance, jaccard, mixing, neighbours, paragraphs, pieces, quality, quality_model, runs,
                          substrings, toxicity, warc)
from editflow.llm.tables import corpus_table
from editflow.session import run_dir


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with each source's target."""
    mix = mixing.mix_sources(corpus_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of each document and whether line-first cleaning keeps it."""
    measures = quality.judged(corpus_table(spark, folder, "documents"))
    return measures.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "lost_chars")


def encode_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text they decode to.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.round_trip(corpus_table(spark, folder, "documents"), file)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives, index them, and report each page as read back."""
    archives = run_dir(spark, "warc")
    warc.write_archive(corpus_table(spark, folder, "pages"), archives)
    warc.write_index(spark, archives)
    return warc.read_captures(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labels that are not held out."""
    return toxicity.score_toxicity(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from the labels that are not held out."""
    return quality_model.score_quality(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in 100-byte strings seen earlier, and a digest of the rest."""
    cleaned = substrings.without_repeats(corpus_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    embeddings = corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return jaccard.similar_groups(corpus_table(spark, folder, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and passages that repeat earlier text, and where that text is."""
    return paragraphs.repeated_paragraphs(corpus_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of five percent of the documents, those whose n-grams resemble the benchmark's texts."""
    drawn = importance.resampled(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in each text: how many, the strongest one, and digests of all of them
    and of the text without their repetitions."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    strongest = F.col("strongest")
    return runs.repeated_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), strongest["start"].alias("start"),
        strongest["length"].alias("length"), strongest["period"].alias("period"),
        F.floor(F.lit(1000) * strongest["length"] / strongest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256)
        .alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")


def encode_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Count of the SentencePiece ids of each document, and digests of the ids and of the text they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = pieces.round_trip(corpus_table(spark, folder, "documents"), file)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
