"""Keyed tables on shared storage, changed by upserts that write only what changes.

Rows are dealt by key into hash buckets. An upsert writes new files for the buckets it
touches, then a manifest: a small file that names, for every bucket, the versions that
hold its rows. A version becomes visible with its manifest, so readers see either the old
or the new version, never a partial one, and untouched buckets are shared between them.
One writer per table is assumed. Numbering goes on from what lies in the table's folder,
so it survives restarts of the writer.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "v="
_BUCKET = "_bucket"
#: Largest set of changed keys, in bytes of JSON text, that is broadcast to find their old rows.
BROADCAST_MAX_BYTES = 16 << 20
#: Versions that one bucket's rows may lie in before it is written anew.
MOST_PARTS = 8


class _Files:
    """Small files and listings through Hadoop's FileSystem, for any shared store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, folder: str) -> list[int]:
        """The version numbers that entries of ``folder`` are named after."""
        if not self._fs.exists(self._path(folder)):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(self._path(folder))]
        return sorted(int(name.removeprefix(_PREFIX)) for name in names
                      if name.startswith(_PREFIX) and name.removeprefix(_PREFIX).isdigit())

    def write(self, path: str, text: str) -> None:
        """Write a small file under another name first, so that it is there as a whole or not at all."""
        hidden = self._path(path.replace(_PREFIX, "_writing-"))
        stream = self._fs.create(hidden, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(hidden, self._path(path)):
            raise OSError(f"{path} exists already; does another writer change this table?")

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


class VersionedTable:
    """A keyed table under ``path``.

    Rows go to one of ``buckets`` buckets by the column ``bucket_by``, the first key unless
    given. With ``append_new``, an upsert looks for the changed keys first and adds rows to
    buckets that hold none of them, instead of writing these anew; that pays where
    most keys are new. ``keep`` versions stay readable. Older ones are removed if this
    object wrote them; those of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 bucket_by: str | None = None, buckets: int = 32, append_new: bool = False, keep: int = 3):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.bucket_by = bucket_by or self.keys[0]
        self.buckets = buckets
        self.append_new = append_new
        self.keep = keep
        self._files = _Files(spark, self.path)
        self._manifests: dict[int, dict] = {}
        self._made: dict[int, set[int]] = {}  # version: its buckets still there, of this object's own

    def version_path(self, version: int) -> str:
        """Where the files written for a version lie."""
        return f"{self.path}/data/{_PREFIX}{version:010d}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{_PREFIX}{version:010d}"

    def latest_version(self) -> int | None:
        versions = self._files.versions(f"{self.path}/manifests")
        return versions[-1] if versions else None

    def next_version(self) -> int:
        """The number of the next version; one that was never finished keeps its own."""
        taken = [*self._files.versions(f"{self.path}/manifests"), *self._files.versions(f"{self.path}/data")]
        return max(taken, default=0) + 1

    def _parts(self, version: int | None) -> dict[int, list[int]]:
        """For each bucket the versions that hold its rows."""
        if version is None:
            return {}
        if version not in self._manifests:
            self._manifests[version] = json.loads(self._files.read(self._manifest_path(version)))
        manifest = self._manifests[version]
        self.buckets = manifest["buckets"]  # fixed when the table is first written
        return {int(bucket): parts for bucket, parts in manifest["parts"].items()}

    def _read(self, parts: dict[int, list[int]], wanted: Iterable[int] | None = None) -> DataFrame:
        paths = [f"{self.version_path(version)}/{_BUCKET}={bucket}"
                 for bucket in (parts if wanted is None else wanted) for version in parts.get(bucket, ())]
        if not paths:  # the filter lets Spark see that there are no rows, and leave out joins with them
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """The latest version; an empty table before the first write."""
        return self._read(self._parts(self.latest_version()))

    def rows_of(self, value: object) -> DataFrame:
        """The rows whose ``bucket_by`` column, a string, has this value. Only their bucket is read."""
        parts = self._parts(self.latest_version())
        bucket = crc32(("" if value is None else str(value)).encode()) % self.buckets
        return self._read(parts, [bucket]).where(F.col(self.bucket_by).eqNullSafe(F.lit(value)))

    def rows_like(self, changes: DataFrame) -> DataFrame:
        """The rows of all buckets that ``changes`` touches. ``changes`` is not read if the table is empty."""
        parts = self._parts(self.latest_version())
        if not parts:
            return self._read(parts)
        touched = changes.agg(F.collect_set(self._bucket())).first()[0]  # ``buckets`` numbers at most
        return self._read(parts, touched)

    def _bucket(self) -> Column:
        text = F.coalesce(F.col(self.bucket_by).cast("string"), F.lit(""))
        return (F.crc32(text.cast("binary")) % self.buckets).cast("int")

    def upsert(self, changes: DataFrame, stored: str | None = None) -> int:
        """Set the rows in ``changes`` by key and keep all other rows; returns the new version.

        Keys compare null-safely and are unique within ``changes``. An empty change set writes no version.
        A caller that has looked the keys up can name a column, ``stored``, that is true for exactly
        those the table holds. Only these are then compared with old rows.
        """
        latest = self.latest_version()
        parts = self._parts(latest)
        columns, kept_by_caller = self.schema.fieldNames(), changes.is_cached
        may_replace = F.col(stored) if stored else F.lit(True)
        changes = changes.select(*columns, self._bucket().alias(_BUCKET), may_replace.alias("_may_replace"))
        if not kept_by_caller:  # kept until the new version is written, so that the changes are computed once
            changes.persist()
        try:
            replacing = changes.where("_may_replace")
            size = F.sum(F.when(F.col("_may_replace"), F.octet_length(F.to_json(F.struct(*self.keys)))))
            touched, key_bytes = changes.agg(F.collect_set(_BUCKET), size).first()
            if not touched:
                return latest or 0
            keys = replacing.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys])
            keys = F.broadcast(keys) if (key_bytes or 0) <= BROADCAST_MAX_BYTES else keys
            same_key = F.lit(True)
            for k in self.keys:
                same_key = same_key & F.col(k).eqNullSafe(F.col(f"_new_{k}"))
            rewritten = {b for b in touched if b in parts}
            if self.append_new and rewritten:
                found = replacing if stored else self._read(parts, rewritten).join(keys, same_key, "left_semi")
                replaced = found.agg(F.collect_set(self._bucket())).first()[0]
                rewritten = {*replaced, *(b for b in rewritten if len(parts[b]) >= MOST_PARTS)}
            rows = changes.drop("_may_replace")
            if rewritten:
                kept = self._read(parts, rewritten).join(keys, same_key, "left_anti")
                rows = rows.unionByName(kept.withColumn(_BUCKET, self._bucket()))
            version = self.next_version()
            tasks = min(len(touched), self.spark.sparkContext.defaultParallelism)
            (rows.repartition(tasks, _BUCKET).write.mode("errorifexists").partitionBy(_BUCKET)
             .parquet(self.version_path(version)))
        finally:
            if not kept_by_caller:
                changes.unpersist()
        for bucket in touched:
            parts[bucket] = [*([] if bucket in rewritten else parts.get(bucket, [])), version]
        manifest = {"buckets": self.buckets, "parts": parts}
        self._files.write(self._manifest_path(version), json.dumps(manifest))
        self._manifests[version], self._made[version] = manifest, set(touched)
        self._prune()
        return version

    def _prune(self) -> None:
        """Remove what this object wrote and none of the last ``keep`` versions needs."""
        versions = self._files.versions(f"{self.path}/manifests")
        kept = versions[-self.keep:]
        needed = {(version, bucket) for v in kept for bucket, held in self._parts(v).items() for version in held}
        for version, buckets in [*self._made.items()]:
            if version in kept:
                continue
            if version in versions:
                self._files.remove(self._manifest_path(version))
                self._manifests.pop(version, None)
            for bucket in [b for b in buckets if (version, b) not in needed]:
                self._files.remove(f"{self.version_path(version)}/{_BUCKET}={bucket}")
                buckets.discard(bucket)
            if not buckets:
                self._files.remove(self.version_path(version))
                del self._made[version]
