"""Operators over topic messages: decode profile, offsets, lateness, duplicates, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editflow.functions.time import epoch_millis_floor, floor_to_minute
from editflow.operators.ordered import with_previous
from editflow.operators.records import typed_edits, with_decode_outcome

# Offsets per bucket when ordering a partition's offsets; a bucket is one task's share.
OFFSET_BUCKET = 1 << 20


def decode_profile(records: DataFrame) -> DataFrame:
    """Messages per decode outcome, with the number of distinct values (null counts as one)."""
    return (with_decode_outcome(records.select("value"))
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("records"),
                 (F.countDistinct("value")
                  + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("distinct_values")))


def offset_gaps(records: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Missing offset ranges between neighbouring present offsets of each topic partition.

    A repeated offset (a copy of the same message) has itself as its previous
    offset and so never opens a gap; no deduplicating shuffle is needed. A message
    without a topic, partition or offset has no place in the order.
    """
    offsets = (records.select("topic", "partition", "offset")
               .where("topic is not null and partition is not null and offset is not null"))
    with_prev = with_previous(offsets, ["topic", "partition"], ["offset"], ["offset"],
                              F.floor(F.col("offset") / bucket_size))
    return (with_prev.where(F.col("offset") > F.col("prev_offset") + 1)
            .select("topic", "partition",
                    (F.col("prev_offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def late_records(records: DataFrame, threshold_ms: int = 600_000, unit: str = "s") -> DataFrame:
    """Messages whose broker time trails their edit's own time by more than ``threshold_ms``.

    The payload timestamp is read in ``unit``: seconds, the feed's unit, by default.
    """
    factor = {"s": 1000, "ms": 1}[unit]
    decoded = records.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                             "value")
    typed = typed_edits(decoded, keep=("partition", "offset", "broker_time"))
    lag = F.try_subtract(epoch_millis_floor(F.col("broker_time")),
                         F.try_multiply(F.col("timestamp"), F.lit(factor)))
    return (typed.where(F.col("timestamp").isNotNull())
            .select("partition", "offset", F.col("timestamp").alias("event_seconds"),
                    "broker_time", lag.alias("lag_ms"))
            .where(F.col("lag_ms") > threshold_ms))


def duplicate_values(records: DataFrame) -> DataFrame:
    """Non-empty values carried by two or more messages, compared as exact bytes."""
    return (records.where(F.octet_length("value") > 0)
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("partition").alias("partitions"),
                 F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .where(F.col("copies") >= 2))


def partition_throughput(records: DataFrame) -> DataFrame:
    """Messages, value bytes and bad values per topic partition and broker minute."""
    return (records.groupBy("topic", "partition", floor_to_minute(F.col("timestamp")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))), F.lit(0))
                 .cast("bigint").alias("value_bytes"),
                 F.count_if(F.coalesce(F.octet_length("value"), F.lit(0)) == 0).alias("bad_values")))
