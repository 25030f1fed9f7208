"""Reading the corpus tables and cutting lineage on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editflow.session import ensure_checkpoint_dir
from editflow.sources.tables import table_path
from editflow.streaming.tables import session_setting

#: A word is a run of characters other than the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting (since 4.1) that removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` (documents, pages, embeddings or labels) of a folder."""
    return spark.read.parquet(table_path(folder, name))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there on.

    Later steps neither recompute it nor depend on the executors that made it, so the files
    that its shuffles left on them are removed at once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with session_setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        return df.select("*").checkpoint()
