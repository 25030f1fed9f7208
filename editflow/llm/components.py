"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editflow.llm.tables import settle


def contracted(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours ``v`` of every node ``u`` to the least node among them and ``u``.

    With ``both_ways`` only neighbours above ``u`` move, else all and ``u`` itself. Hot nodes are
    aggregated before the shuffle, and the join back can be split.
    """
    pairs = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else links
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    joined = pairs.join(least, F.col("u") == F.col("w"))
    moved = joined.where(F.col("v") > F.col("u")) if both_ways else joined
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not both_ways:
        out = out.unionByName(least.select(F.col("w").alias("u"), F.col("m").alias("v")))
    return out.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every node with a link.

    ``links`` has two columns of ids in any order. Nodes that link only to themselves are left out.
    """
    a, b = links.columns
    links = settle(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
        before, links = state, settle(contracted(contracted(links, True), False))
