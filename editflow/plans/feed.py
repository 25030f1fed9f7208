"""Jobs over landed feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.operators import events
from editflow.operators import feed as ops
from editflow.operators.metrics import count_by_type
from editflow.session import run_dir
from editflow.sources.feed import write_capture_text
from editflow.sources.snapshot_store import SnapshotStore
from editflow.sources.tables import read_table, stream_landed_table
from editflow.operators.snapshot import encode_counts, report_of
from editflow.streaming.jobs import run_feed_ingest, run_text_ingest

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines", balance=True)


def extract_frames(spark: SparkSession, folder: str) -> DataFrame:
    """JSON text of data lines and bare JSON lines, framing stripped."""
    return ops.extract_frames(_lines(spark, folder))


def valid_json_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames that are exactly one JSON value, with the value's kind."""
    return ops.valid_json_frames(ops.extract_frames(_lines(spark, folder)))


def feed_line_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines with a 150-character preview, other lines whole."""
    return ops.triage_lines(_lines(spark, folder))


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payloads, appended by a checkpointed stream over the landed line files
    to an output folder; returns what was written."""
    run = run_dir(spark, "feed_ingest")
    path = run_feed_ingest(stream_landed_table(spark, folder, "feed_lines"), run)
    return spark.read.parquet(path).select("capture_id", "line_no", "payload")


def landed_text_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payloads of captures landed as plain text files, which a checkpointed stream reads."""
    run = run_dir(spark, "landed_text_ingest")
    write_capture_text(_lines(spark, folder), f"{run}/captures")
    return spark.read.parquet(run_text_ingest(spark, f"{run}/captures", run)).select("capture_id", "payload")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped lines with the first check each fails, written to a quarantine table."""
    path = run_dir(spark, "ingest_rejects") + "/quarantine"
    rejects = ops.reject_lines(_lines(spark, folder))
    rejects.write.partitionBy("reason").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select("capture_id", "line_no", "reason", "line")


def feed_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines counted by class, set into hash ``edit_counts``, and reported."""
    counts = count_by_type(ops.accept_lines(_lines(spark, folder)).select("edit_type"))
    store = SnapshotStore(spark, run_dir(spark, "feed_to_report") + "/store")
    store.set_fields(encode_counts(counts, "edit_counts", always_set=("Bot", "Human")), batch_id=0)
    return report_of(store.read_hash("edit_counts"), "edit_counts").drop("key", "status")


def ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture: lines dropped at each producer check, and lines accepted."""
    return ops.ingest_funnel(_lines(spark, folder))


def capture_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture: lines by kind, accepted lines, invalid UTF-8 and time covered."""
    return ops.capture_stats(_lines(spark, folder))


def feed_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted frames received on more than one line."""
    return ops.duplicate_frames(_lines(spark, folder))


def feed_receive_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lag of accepted events per capture and hour."""
    return ops.receive_lag(_lines(spark, folder))


def multi_line_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of two or more consecutive data lines in a capture, and whether joining
    their frames with a line feed recovers an edit."""
    return ops.multi_line_runs(_lines(spark, folder))


def stream_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts of accepted lines kept by a checkpointed stream over landed feed
    files, read back from hash ``edit_counts``."""
    from editflow.operators.snapshot import decode_counts
    from editflow.streaming.jobs import run_feed_counts

    store = run_feed_counts(stream_landed_table(spark, folder, "feed_lines"),
                            run_dir(spark, "stream_feed_counts"))
    counts = decode_counts(store.read_hash("edit_counts"))
    return counts.where(F.col("count") > 0).select("edit_type", "count")


def feed_pipeline_report(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard row after streaming landed feed lines through acceptance, the
    payload topic and the running counts into hash ``edit_counts``."""
    from editflow.streaming.jobs import run_feed_pipeline

    store = run_feed_pipeline(stream_landed_table(spark, folder, "feed_lines"),
                              run_dir(spark, "feed_pipeline_report"))
    return report_of(store.read_hash("edit_counts"), "edit_counts")


def change_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full change events of accepted lines, one typed row each, written as a table."""
    path = run_dir(spark, "change_event_table") + "/events"
    events.change_events(_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def content_change_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that bots and people add and remove on each site."""
    return events.content_change(events.change_events(_lines(spark, folder)))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Times in which no collector received anything for over thirty seconds."""
    return events.feed_outages(read_table(spark, folder, "feed_lines"))
