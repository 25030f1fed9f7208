"""Jobs over landed topic messages, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.operators import topic as ops
from editflow.operators.metrics import report_from_counts
from editflow.operators.records import typed_edits
from editflow.operators.snapshot import decode_counts, report_of
from editflow.session import run_dir
from editflow.sources.tables import read_table, stream_landed_table
from editflow.streaming import jobs
from editflow.streaming.counts import MAIN_HASH, read_history


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records", balance=True)


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_landed_table(spark, folder, "topic_records")


def edit_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a typed edit, appended by a checkpointed stream to an archive table."""
    path = jobs.run_archive(_stream(spark, folder), run_dir(spark, "edit_archive"))
    return spark.read.parquet(path)


def topic_decode_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per decode outcome with distinct values."""
    return ops.decode_profile(_records(spark, folder))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return ops.offset_gaps(_records(spark, folder))


def topic_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages reaching the broker more than ten minutes after their edit."""
    return ops.late_records(_records(spark, folder))


def topic_duplicate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once."""
    return ops.duplicate_values(_records(spark, folder))


def topic_partition_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and bad values per partition and broker minute."""
    return ops.partition_throughput(_records(spark, folder))


def topic_edit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running class counts over the topic stream, read back from hash ``edit_counts``."""
    store = jobs.run_topic_counts(_stream(spark, folder), run_dir(spark, "topic_edit_counts"))
    return decode_counts(store.read_hash(MAIN_HASH)).select("edit_type", "count")


def batch_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """The complete counts of every micro-batch of the count stream."""
    run = run_dir(spark, "batch_count_history")
    jobs.run_topic_counts(_stream(spark, folder), run)
    return read_history(spark, f"{run}/history")


def batch_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures after every micro-batch of the count stream."""
    return report_from_counts(batch_count_history(spark, folder), keys=["batch_id"])


def stream_snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot store's final state after the count stream."""
    store = jobs.run_topic_counts(_stream(spark, folder), run_dir(spark, "stream_snapshot_publish"))
    return store.current().select("key", "field", "value")


def topic_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard row derived from hash ``edit_counts`` after the count stream."""
    store = jobs.run_topic_counts(_stream(spark, folder), run_dir(spark, "topic_to_report"))
    return report_of(store.read_hash(MAIN_HASH), MAIN_HASH)


def stream_server_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running class counts per site from the topic stream."""
    store = jobs.run_site_counts(_stream(spark, folder), run_dir(spark, "stream_server_counts"))
    return decode_counts(store.current()).select(F.col("key").alias("server_name"), "edit_type", "count")


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per event hour and class from the topic stream, late ones revising their hour."""
    table = jobs.run_hourly_counts(_stream(spark, folder), run_dir(spark, "stream_hourly_counts"))
    return table.current()


def stream_dedup_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct payload once, with the least broker time among its copies."""
    payloads = jobs.run_distinct_payloads(_stream(spark, folder), run_dir(spark, "stream_dedup_edits"))
    return payloads.current().select("value", "first_time")


def stream_late_drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly class counts by event time with a bounded wait for late messages."""
    path = jobs.run_late_drop_counts(_stream(spark, folder), run_dir(spark, "stream_late_drop_counts"))
    return spark.read.parquet(path)


def stream_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Editor sessions from the topic stream, closed by the watermark."""
    path = jobs.run_session_windows(_stream(spark, folder), run_dir(spark, "stream_session_windows"))
    return spark.read.parquet(path)


def topic_typed_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edits of every message, batch, with event time read as milliseconds."""
    return typed_edits(_records(spark, folder))


