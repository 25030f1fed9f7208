"""Schemas of the landed tables and of the records the jobs produce."""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Lines landed from the server-sent-event feed, one row per line, newline removed.
FEED_LINES = StructType([
    StructField("capture_id", LongType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("line", BinaryType()),
])

# Messages of the edit topic, in the column layout of Spark's Kafka source.
TOPIC_RECORDS = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# The typed edit: the five fields every payload carries.
EDITS = StructType([
    StructField("server_name", StringType()),
    StructField("title", StringType()),
    StructField("bot", BooleanType()),
    StructField("user", StringType()),
    StructField("timestamp", LongType()),
])

# The snapshot store's log of field writes.
SNAPSHOT_WRITES = StructType([
    StructField("write_id", LongType()),
    StructField("key", StringType()),
    StructField("field", StringType()),
    StructField("value", StringType()),
    StructField("batch_id", LongType()),
    StructField("written_at", TimestampType()),
])

# Current state of the snapshot store: one row per hash key and field.
SNAPSHOT = StructType([
    StructField("key", StringType()),
    StructField("field", StringType()),
    StructField("value", StringType()),
    StructField("write_id", LongType()),
    StructField("batch_id", LongType()),
    StructField("written_at", TimestampType()),
])

TABLES = {
    "feed_lines": FEED_LINES,
    "topic_records": TOPIC_RECORDS,
    "edits": EDITS,
    "snapshot_writes": SNAPSHOT_WRITES,
}

# The field names of an edit payload, in the order the producer writes them.
EDIT_FIELDS = ("server_name", "title", "bot", "user", "timestamp")
