"""Landed feed files.

A collector writes the raw lines it reads off the change feed. As Parquet the
lines keep their capture, position and receipt time; as plain text files each
line is one record, split on LF, CRLF or CR, and only the path tells the capture:
``<folder>/capture_id=<number>/<file>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.sources.tables import MAX_FILE_AGE


def write_capture_text(lines: DataFrame, path: str) -> None:
    """Write the bytes of every line, each followed by a line feed, into text files by capture.

    Each task writes the captures it holds, so a capture of any size is spread over many files.
    """
    lines.select("capture_id", F.col("line").cast("string")).write.partitionBy("capture_id").text(path)


def capture_of(file: Column) -> Column:
    """The capture that a text file's path names; null when it names none."""
    return F.regexp_extract(file, "capture_id=([0-9]+)/", 1).try_cast("bigint")


def feed_line_scan(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files in ``path`` and all folders below, as ``line BINARY``, with the
    ``file`` they came from. A stream takes ``max_files_per_trigger`` files in a batch at most."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE) if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.format("text").option("recursiveFileLookup", "true").load(path)
    return lines.select(F.col("value").cast("binary").alias("line"),
                        F.col("_metadata.file_path").alias("file"))
