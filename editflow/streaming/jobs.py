"""The streaming jobs over the edit topic and the feed.

Each job takes a streaming DataFrame of landed records (from the broker source,
or from landed files via ``sources.tables``), a run folder on shared storage for
its checkpoint and outputs, and runs until its input is drained
(``available_now``) or forever (``processing_time``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from editflow.functions.time import event_seconds, hour_of_seconds, seconds_to_timestamp
from editflow.operators.feed import accept_lines, drop_blank_lines
from editflow.operators.metrics import count_by_type
from editflow.operators.records import typed_edits
from editflow.schemas import TOPIC_RECORDS
from editflow.sources.feed import capture_of, feed_line_scan
from editflow.sources.snapshot_store import SnapshotStore
from editflow.sources.versioned import VersionedTable
from editflow.sources.tables import LANDED_FILES_PER_TRIGGER, MAX_FILE_AGE
from editflow.streaming.counts import MAIN_HASH, CountPublisher, start_counts, topic_label_counts
from editflow.streaming.tables import append_to_files, await_query, session_setting, upsert_stream

DEFAULT_TIMEOUT = 3600.0


def run_topic_counts(records: DataFrame, run: str, key: str = MAIN_HASH, on_error: str = "raise",
                     timeout: float = DEFAULT_TIMEOUT) -> SnapshotStore:
    """Count topic messages by class and set the hash ``key`` after every batch.

    Also keeps each batch's complete counts in ``<run>/history``. Returns the store.
    """
    spark = records.sparkSession
    store = SnapshotStore(spark, f"{run}/store")
    publisher = CountPublisher(store, key, history_path=f"{run}/history", on_error=on_error)
    query = start_counts(topic_label_counts(records), publisher, f"{run}/checkpoints/counts")
    await_query(query, timeout)
    return store


def run_feed_counts(lines: DataFrame, run: str, key: str = MAIN_HASH,
                    timeout: float = DEFAULT_TIMEOUT) -> SnapshotStore:
    """Accept landed feed lines as the producer does, count them by class and set the
    hash ``key`` after every batch, skipping the topic."""
    store = SnapshotStore(lines.sparkSession, f"{run}/store")
    counts = count_by_type(accept_lines(lines).select("edit_type"))
    publisher = CountPublisher(store, key, always_set=("Bot", "Human"))
    query = start_counts(counts, publisher, f"{run}/checkpoints/feed_counts")
    await_query(query, timeout)
    return store


def run_feed_ingest(lines: DataFrame, run: str, timeout: float = DEFAULT_TIMEOUT) -> str:
    """Validate landed feed lines and append the accepted payloads to ``<run>/payloads``.

    Each output row keeps the line's capture and position, the payload as JSON
    text and as UTF-8 bytes (``value``, the message body for the topic).
    """
    payloads = (accept_lines(lines)
                .select("capture_id", "line_no", "payload",
                        F.col("payload").cast("binary").alias("value")))
    path = f"{run}/payloads"
    await_query(append_to_files(payloads, path, f"{run}/checkpoints/ingest"), timeout)
    return path


PAYLOADS = StructType([StructField("capture_id", LongType()), StructField("line_no", LongType()),
                       StructField("payload", StringType()),
                       StructField("value", TOPIC_RECORDS["value"].dataType)])


def run_feed_pipeline(lines: DataFrame, run: str, key: str = MAIN_HASH,
                      timeout: float = DEFAULT_TIMEOUT) -> SnapshotStore:
    """The whole flow from landed feed lines to the snapshot hash, as two streams.

    The first stream accepts lines and appends payloads to ``<run>/payloads``,
    which stands in for the edit topic; the second reads those payload files as
    they land, counts Bot and Human messages and sets hash ``key`` after every
    batch. Both keep their progress in checkpoints under ``run``.
    """
    spark = lines.sparkSession
    path = run_feed_ingest(lines, run, timeout)
    messages = spark.readStream.schema(PAYLOADS).option("maxFileAge", MAX_FILE_AGE).parquet(path)
    return run_topic_counts(messages, run, key=key, timeout=timeout)


def run_text_ingest(spark: SparkSession, landing: str, run: str, max_files_per_trigger: int = LANDED_FILES_PER_TRIGGER,
                    timeout: float = DEFAULT_TIMEOUT) -> str:
    """Validate the lines of landed text files and append the accepted payloads to ``<run>/payloads``.

    Each row has the ``capture_id`` that the file's path names, the payload as JSON text, and
    as UTF-8 bytes (``value``). Files are tracked in the checkpoint: new ones are picked up as
    they land, and a restart neither loses nor repeats one.
    """
    lines = feed_line_scan(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    payloads = (accept_lines(drop_blank_lines(lines).withColumn("capture_id", capture_of(F.col("file"))))
                .select("capture_id", "payload", F.col("payload").cast("binary").alias("value")))
    path = f"{run}/payloads"
    await_query(append_to_files(payloads, path, f"{run}/checkpoints/text_ingest"), timeout)
    return path


def publish_payloads(lines: DataFrame, servers: str, topic: str, checkpoint: str,
                     processing_time: str = "10 seconds"):
    """Start validating landed feed lines and publishing the accepted payloads to the
    edit topic as unkeyed messages, through Spark's Kafka sink (the connector must
    be on the classpath). Landed files are tracked in the checkpoint, so a restart
    neither loses nor repeats a file."""
    messages = accept_lines(lines).select(F.col("payload").cast("binary").alias("value"))
    return (messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time).start())


def archive_query(records: DataFrame, run: str, available_now: bool = True):
    """Start appending typed edits of topic messages to ``<run>/archive``."""
    edits = typed_edits(records)
    return append_to_files(edits, f"{run}/archive", f"{run}/checkpoints/archive",
                           available_now=available_now)


def run_archive(records: DataFrame, run: str, timeout: float = DEFAULT_TIMEOUT) -> str:
    """Append every topic message as a typed edit, with partition and offset as lineage."""
    await_query(archive_query(records, run), timeout)
    return f"{run}/archive"


PAYLOAD_TABLE = StructType([StructField("digest", StringType()),
                            StructField("value", TOPIC_RECORDS["value"].dataType),
                            StructField("first_time", TimestampType()),
                            StructField("batch_id", LongType())])


class PayloadPublisher:
    """``foreachBatch`` sink that keeps one row per distinct payload in ``table``, with the least
    broker time among its copies, and passes each payload on once.

    What is new is told by the stored rows alone, found by the payload's digest. A row keeps
    the batch that brought it, so a replayed batch passes the same payloads on again, into
    the same partition of ``passed_on``. A copy that was stamped earlier but read later only
    lowers the stored time.
    """

    def __init__(self, table: VersionedTable, passed_on: str):
        self.table = table
        self.passed_on = passed_on

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.where(F.octet_length("value") > 0).groupBy("value").agg(F.min("timestamp").alias("first_time"))
                  .withColumn("digest", F.sha2("value", 256)))
        if self.table.latest_version() is not None:  # an empty table is not searched, so the rows are used once
            firsts.persist()
        try:
            stored = self.table.rows_like(firsts).select(
                "digest", F.col("first_time").alias("stored_time"), F.col("batch_id").alias("stored_batch"),
                F.lit(True).alias("is_stored"))
            both = firsts.join(stored, "digest", "left")
            is_new = F.col("stored_batch").isNull() | (F.col("stored_batch") == batch_id)
            lower = F.col("stored_time").isNull() | (F.col("first_time") < F.col("stored_time"))
            changed = both.where(is_new | lower).select(
                "digest", "value", F.least("first_time", "stored_time").alias("first_time"),
                F.coalesce("stored_batch", F.lit(batch_id)).cast("bigint").alias("batch_id"), "is_stored").persist()
            try:
                (changed.where(F.col("batch_id") == batch_id).select("value", "first_time", "batch_id")
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(self.passed_on))
                self.table.upsert(changed, stored="is_stored")
            finally:
                changed.unpersist()
        finally:
            firsts.unpersist()


def run_distinct_payloads(records: DataFrame, run: str, buckets: int = 32,
                          timeout: float = DEFAULT_TIMEOUT) -> VersionedTable:
    """Keep every distinct non-empty payload once, with the least broker time among its copies.

    Returns the table of payloads, which holds one row for each after every batch. Newly met
    payloads also go to ``<run>/passed_on``, each once, for consumers that follow the stream.
    ``buckets`` should give buckets of some hundred MB: a batch reads the digests of all
    stored payloads in those it touches, but writes only its own new rows.
    """
    table = VersionedTable(records.sparkSession, f"{run}/payload_table", PAYLOAD_TABLE, ["digest"],
                           buckets=buckets, append_new=True)
    query = (records.select("value", "timestamp").writeStream
             .foreachBatch(PayloadPublisher(table, f"{run}/passed_on"))
             .option("checkpointLocation", f"{run}/checkpoints/payloads").trigger(availableNow=True).start())
    await_query(query, timeout)
    return table


HOURLY = StructType([StructField("window_start", TimestampType()),
                     StructField("edit_type", StringType()),
                     StructField("count", LongType())])


def run_hourly_counts(records: DataFrame, run: str, timeout: float = DEFAULT_TIMEOUT) -> VersionedTable:
    """Count messages per UTC hour of payload event time (epoch seconds) and class,
    upserting the changed hours into a versioned hourly table after every batch.
    Late messages revise their hour; none is dropped."""
    edits = typed_edits(records.select("value"), keep=())
    hourly = (edits.where(F.col("timestamp").isNotNull())
              .groupBy(hour_of_seconds(F.col("timestamp")).alias("window_start"), "edit_type")
              .agg(F.count(F.lit(1)).alias("count")))
    table = VersionedTable(records.sparkSession, f"{run}/hourly", HOURLY, ["window_start", "edit_type"])
    await_query(upsert_stream(hourly, table, f"{run}/checkpoints/hourly"), timeout)
    return table


class SiteHashPublisher:
    """``foreachBatch`` sink that sets the changed counts of each site in the hash named after it."""

    def __init__(self, store: SnapshotStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.set_fields(batch.select(F.col("server_name").alias("key"), F.col("edit_type").alias("field"),
                                           F.col("count").cast("string").alias("value")), batch_id)


def run_site_counts(records: DataFrame, run: str, timeout: float = DEFAULT_TIMEOUT) -> SnapshotStore:
    """Running counts per site, published after every batch as one hash per site with the
    fields Bot and Human. Messages without a site share the hash whose key is null."""
    edits = typed_edits(records.select("value"), keep=())
    counts = edits.groupBy("server_name", "edit_type").agg(F.count(F.lit(1)).alias("count"))
    store = SnapshotStore(records.sparkSession, f"{run}/store")
    query = (counts.writeStream.outputMode("update").foreachBatch(SiteHashPublisher(store))
             .option("checkpointLocation", f"{run}/checkpoints/site_counts").trigger(availableNow=True).start())
    await_query(query, timeout)
    return store


def event_time_edits(records: DataFrame) -> DataFrame:
    """Typed edits with ``event_time``, from a payload time in epoch seconds or milliseconds.

    A payload whose time is missing or later than its broker time by over a day has no usable
    time of its own and takes the broker time, so every message is counted and none can
    push a watermark into the far future.
    """
    edits = typed_edits(records.select("value", F.col("timestamp").alias("broker_time")), keep=("broker_time",))
    own = seconds_to_timestamp(event_seconds(F.col("timestamp")))
    usable = own <= F.col("broker_time") + F.expr("INTERVAL 1 DAY")
    return edits.withColumn("event_time", F.when(usable, own).otherwise(F.col("broker_time")))


def run_late_drop_counts(records: DataFrame, run: str, lateness: str = "30 minutes",
                         timeout: float = DEFAULT_TIMEOUT) -> str:
    """Hourly counts per class by event time, waiting ``lateness`` for late messages.

    Messages older than the watermark are dropped; an hour is written once, when
    the watermark passes its end. Hours still open when the input ends stay in the stream's state.
    """
    hourly = (event_time_edits(records).withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"), "edit_type")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "edit_type", "count"))
    path = f"{run}/late_drop_counts"
    await_query(append_to_files(hourly, path, f"{run}/checkpoints/late_drop"), timeout)
    return path


MERGE_SESSIONS_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def run_session_windows(records: DataFrame, run: str, gap: str = "30 minutes",
                        lateness: str = "30 minutes", timeout: float = DEFAULT_TIMEOUT) -> str:
    """Editor sessions by event time with a ``gap`` of silence, written once the
    watermark closes them; sessions still open when the input ends stay in the stream's state.

    Each task merges its own rows into sessions first, so a busy account sends few rows.
    """
    sessions = (event_time_edits(records).where(F.col("user").isNotNull())
                .withWatermark("event_time", lateness)
                .groupBy("user", F.session_window("event_time", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("edits"),
                     F.count_if(F.col("edit_type") == "Bot").alias("bot_edits"),
                     F.approx_count_distinct("server_name").alias("sites"))
                .select("user", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_end"), "edits", "bot_edits", "sites"))
    path = f"{run}/session_windows"
    with session_setting(records.sparkSession, MERGE_SESSIONS_FIRST, "true"):
        query = append_to_files(sessions, path, f"{run}/checkpoints/sessions")
    await_query(query, timeout)
    return path


