"""The edit topic: a broker source and sink, and a folder stand-in with the same columns.

``topic_source`` and ``topic_sink`` use Spark's Kafka connector, which must be on
the classpath (``spark.jars.packages``). Landed topic files with the broker
source's columns are read with ``sources.tables.stream_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "edit-events"


def topic_source(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 streaming: bool = True) -> DataFrame:
    """Subscribe to one topic; the frame has the broker source's columns
    (key, value, topic, partition, offset, timestamp, timestampType)."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def topic_sink(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish a batch of messages (a ``value`` column, optionally ``key``) to a topic."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def write_messages(messages: DataFrame, path: str) -> int:
    """Write messages to a folder as Parquet, as a stand-in for the topic, and return
    how many were written (counted from the written files, not recomputed)."""
    messages.write.mode("errorifexists").parquet(path)
    return messages.sparkSession.read.parquet(path).count()


def json_messages(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows as unkeyed JSON messages: an object of the given columns, nulls written as null."""
    payload = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return rows.select(payload.cast("binary").alias("value"))
