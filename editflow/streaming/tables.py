"""Streaming jobs that land rows in tables: edit archive, ingest, dedup, upserts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from editflow.sources.versioned import VersionedTable


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a session setting while a stream or query starts, which keeps it; the session gets its old value back."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "0 seconds")


def append_to_files(rows: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table.

    The file sink commits each batch in its own metadata log, which readers of
    the table follow: a batch is written exactly once, across stops and restarts.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start()


class UpsertPublisher:
    """``foreachBatch`` sink that upserts each batch's changed rows into a versioned table."""

    def __init__(self, table: VersionedTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the batch twice (emptiness check, then the write);
        # persisting keeps the micro-batch from being computed again.
        batch = batch.persist()
        try:
            self.table.upsert(batch)
        finally:
            batch.unpersist()


def upsert_stream(rows: DataFrame, table: VersionedTable, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run an update-mode aggregate and upsert every batch's changed keys into ``table``."""
    writer = (rows.writeStream.outputMode("update").foreachBatch(UpsertPublisher(table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def await_query(query: StreamingQuery, timeout_seconds: float) -> None:
    """Wait for a query that runs to the end of its input; raise its error or a timeout."""
    finished = query.awaitTermination(timeout_seconds)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_seconds} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
