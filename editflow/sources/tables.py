"""Readers for the landed Parquet tables, always with an explicit schema.

A table is ``<folder>/<name>.parquet``: a single file or a folder of part
files. Explicit schemas skip inference and keep the scans' pruned read
schemas stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editflow.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Where a landed table lives: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, balance: bool = False) -> DataFrame:
    """Read one landed table as a batch DataFrame.

    With ``balance``, a scan that yields fewer splits than the cluster has task
    slots is spread round-robin over all of them first. This is for tables
    whose rows are expensive to process (JSON parsing): a small table landed as
    a single file would otherwise run in one task. A large table already has
    more splits than slots and is left alone, so no shuffle is added at scale.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
    if balance:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots)
    return df


# A file stream skips files that are this much older than the newest it has seen. Landed
# files can be uploaded late or keep their old times, so none may count as too old.
MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, folder: str, name: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the landed files of one table as a stream of new files.

    ``folder`` holds the table's files directly (a landing folder); only files
    matching ``glob`` are read. New files are picked up as they land, and the
    stream's checkpoint records which files were processed, so a restart
    neither loses nor repeats a file.
    """
    reader = (spark.readStream.schema(TABLES[name])
              .option("pathGlobFilter", glob).option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


# Files per micro-batch when draining a landed folder, so that a large backlog is
# processed in bounded batches rather than one giant batch.
LANDED_FILES_PER_TRIGGER = 1000


def stream_landed_table(spark: SparkSession, folder: str, name: str,
                        max_files_per_trigger: int | None = LANDED_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the files of ``<folder>/<name>.parquet``, a single file or a folder of files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(path):
        return stream_table(spark, table_path(folder, name), name,
                            max_files_per_trigger=max_files_per_trigger)
    return stream_table(spark, folder, name, glob=f"{name}.parquet",
                        max_files_per_trigger=max_files_per_trigger)
