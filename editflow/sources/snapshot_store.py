"""The snapshot store: hashes of counts (key, field, value as decimal text).

Writers set fields and never increment them, so a replayed batch leaves the
store as it was. Each set becomes a new version of the store, which writes only the
buckets of the hashes it changes, and the store keeps a log of field writes with the
snapshot log's columns.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.schemas import SNAPSHOT, SNAPSHOT_WRITES
from editflow.sources.versioned import VersionedTable


class SnapshotStore:
    """Versioned hash store under ``path``: ``path/state`` and ``path/log``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = VersionedTable(spark, f"{self.path}/state", SNAPSHOT, ["key", "field"])
        self.log_path = f"{self.path}/log"

    def current(self) -> DataFrame:
        """Every field of every hash, with the write that set it."""
        return self.table.current()

    def read_hash(self, key: str) -> DataFrame:
        """All fields of one hash, from its own bucket; a missing key gives no rows."""
        return self.table.rows_of(key)

    def set_fields(self, fields: DataFrame, batch_id: int) -> int:
        """Set ``fields`` (key, field, value) as one write batch; other fields are kept.

        Returns the new store version. Write ids are unique per store and grow
        with the version: the version number in the high bits, Spark's
        partition-wise increasing row id in the low 43 bits (room for 1,024
        partitions of 8 billion rows).
        """
        fields = fields.select("key", "field", "value")
        version = self.table.next_version()
        stamp = int(time.time() * 1_000_000)
        rows = (fields
                .select("key", "field", "value",
                        (F.lit(version).cast("bigint") * (1 << 43) + F.monotonically_increasing_id())
                        .alias("write_id"),
                        F.lit(batch_id).cast("bigint").alias("batch_id"),
                        F.timestamp_micros(F.lit(stamp)).alias("written_at")))
        rows = rows.cache()
        try:
            written = self.table.upsert(rows)
            if written:
                rows.select(*SNAPSHOT_WRITES.fieldNames()).write.mode("append").parquet(self.log_path)
        finally:
            rows.unpersist()
        return written

    def log(self) -> DataFrame:
        """The store's log of field writes."""
        return self.spark.read.schema(SNAPSHOT_WRITES).parquet(self.log_path)
