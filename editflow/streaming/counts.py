"""Running Bot and Human counts over the edit topic or the feed, published into the
snapshot store after every micro-batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editflow.operators.metrics import count_by_type
from editflow.operators.records import classify_records
from editflow.operators.snapshot import encode_counts
from editflow.sources.hash_sink import set_hash_fields
from editflow.sources.snapshot_store import SnapshotStore
from editflow.streaming.tables import session_setting

log = logging.getLogger(__name__)

MAIN_HASH = "edit_counts"


def topic_label_counts(records: DataFrame) -> DataFrame:
    """Running count per class over topic messages; nothing is windowed or dropped."""
    return count_by_type(classify_records(records))


class CountPublisher:
    """``foreachBatch`` sink: sets each label's count in one hash, then records the
    batch's complete counts in a history table partitioned by batch id.

    With ``hash_client_factory``, the same fields are also set in an external
    key-value store (see ``sources.hash_sink``); with ``echo``, each batch's
    counts are logged.
    Labels in ``always_set`` are set even when the batch has no row for them
    (to 0). Counts are absolute, so a replayed batch sets the same values again and
    overwrites only its own history partition. Errors propagate and fail the
    query unless ``on_error="log"``, in which case the next batch repairs the
    snapshot.
    """

    def __init__(self, store: SnapshotStore, key: str = MAIN_HASH,
                 history_path: str | None = None, on_error: str = "raise",
                 always_set: tuple[str, ...] = (), hash_client_factory=None,
                 echo: bool = False):
        if on_error not in ("raise", "log"):
            raise ValueError("on_error must be 'raise' or 'log'")
        self.store = store
        self.key = key
        self.history_path = history_path
        self.on_error = on_error
        self.always_set = always_set
        self.hash_client_factory = hash_client_factory
        self.echo = echo

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fields = encode_counts(batch, self.key, always_set=self.always_set)
            self.store.set_fields(fields, batch_id)
            if self.hash_client_factory is not None:
                set_hash_fields(fields, self.hash_client_factory)
            if self.echo:
                # A batch of label counts has one row per label, so it is small.
                counts = {r["edit_type"]: r["count"] for r in batch.collect()}
                log.info("batch %s counts: %s", batch_id, counts)
            if self.history_path:
                (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(self.history_path))
        except Exception:
            if self.on_error == "raise":
                raise
            log.exception("publishing batch %s failed; the next batch will repair it", batch_id)
        finally:
            batch.unpersist()


LABEL_STATE_PARTITIONS = 4


def start_counts(counts: DataFrame, publisher: CountPublisher, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 name: str | None = None,
                 state_partitions: int | None = LABEL_STATE_PARTITIONS) -> StreamingQuery:
    """Start a complete-mode stream of label counts into ``publisher``.

    Each task pre-aggregates its rows before the shuffle, so the stateful step
    sees at most one row per label per task; its state needs only a few
    partitions, not one per shuffle partition of the session. The count is
    taken from the session when the query starts and kept in the checkpoint,
    so ``state_partitions`` applies to new checkpoints only.
    """
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(publisher)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "0 seconds")
    if not state_partitions:
        return writer.start()
    with session_setting(counts.sparkSession, "spark.sql.shuffle.partitions", str(state_partitions)):
        return writer.start()


def read_history(spark, path: str) -> DataFrame:
    """Counts per batch id and label, as recorded by ``CountPublisher``."""
    return (spark.read.parquet(path)
            .select(F.col("batch_id").cast("bigint"), "edit_type", F.col("count").cast("bigint")))
