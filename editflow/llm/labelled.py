"""Labelled documents: which are held out, and a bounded sample of the others to fit on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitting_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Text and ``label`` of at most ``rows`` labelled documents that are not held out.

    The sample is the rows whose hashed ids are smallest, so reruns agree. Only these
    ids, ``rows`` at most, are broadcast to find the texts. Rows without an id, text or
    label are left out. ``fold`` (0 to 3) deals the sample into quarters.
    """
    order = F.xxhash64("doc_id", F.lit(label))
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("double").alias("label"), order.alias("place"))
              .distinct().orderBy("place", "label").limit(rows))
    return (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("text", "label", F.pmod("place", F.lit(4)).alias("fold")))
