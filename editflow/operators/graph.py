"""Connected components of editors linked through co-edited pages.

The graph is bipartite: users and pages. Pages edited by one user only link
nobody and are left out before the rounds, and so are users without a shared
page, who are components of their own. Users and pages get numbers, and only the
result turns back to names. Labels (the least user number reached so far) alternate between the two sides until no label changes, and each round
also lets a user jump to the label of its label's user (pointer jumping), so
long chains settle in far fewer rounds than their length. Every round is a
pair of joins and partial aggregates, and the labels are checkpointed to the
shared folder each round, so lineage stays short and a lost executor costs at
most one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editflow.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def co_edit_components(edits: DataFrame) -> DataFrame:
    """One row per user: ``component`` (least user name in its component) and ``size``.

    Users are linked when both edited the same site and title; users sharing no
    page are components of their own.
    """
    spark = edits.sparkSession
    ensure_checkpoint_dir(spark)
    complete = (F.col("user").isNotNull() & F.col("server_name").isNotNull()
                & F.col("title").isNotNull())
    edited = edits.where(complete).select("user", "server_name", "title").distinct()
    # Stored before use, so that the generated ids never change.
    names = (edited.select("user").distinct()
             .select(F.col("user").alias("name"), F.monotonically_increasing_id().alias("user")).checkpoint())
    # A page edited by a single user links nobody; only shared pages take part
    # in the rounds, which drops most of a prolific account's pages up front.
    shared = (edited.groupBy("server_name", "title").agg(F.count(F.lit(1)).alias("_users"))
              .where(F.col("_users") >= 2)
              .select("server_name", "title", F.monotonically_increasing_id().alias("page")).checkpoint())
    links = (edited.withColumnRenamed("user", "name").join(shared, ["server_name", "title"])
             .join(names, "name").select("user", "page").checkpoint())
    labels = links.select("user").distinct().withColumn("label", F.col("user")).checkpoint()

    rounds = 0
    while True:
        rounds += 1
        page_labels = (links.join(labels, "user")
                       .groupBy("page").agg(F.min("label").alias("plabel")))
        pulled = (links.join(page_labels, "page")
                  .groupBy("user").agg(F.min("plabel").alias("pulled")))
        stepped = (labels.join(pulled, "user", "left")
                   .select("user", "label", F.least("label", F.coalesce("pulled", "label")).alias("next")))
        # Shortcut: a user also takes the label its new label's user holds, which
        # halves the distance labels still have to travel along long chains.
        hops = stepped.select(F.col("user").alias("next"), F.col("next").alias("via"))
        updated = (stepped.join(hops, "next", "left")
                   .select("user", F.least("next", F.coalesce("via", "next")).alias("label"),
                           (F.least("next", F.coalesce("via", "next")) < F.col("label")).alias("_changed"))
                   .checkpoint())
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        log.info("co-edit components: round %d, labels changed: %s", rounds, bool(changed))
        if changed == 0:
            break

    every = names.join(labels, "user", "left").select("name", F.coalesce("label", "user").alias("label"))
    sizes = every.groupBy("label").agg(F.min("name").alias("component"), F.count(F.lit(1)).alias("size"))
    return every.join(sizes, "label").select(F.col("name").alias("user"), "component", "size")
