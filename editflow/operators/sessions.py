"""Editor sessions: runs of activity separated by more than a gap of silence.

Edits are merged into pieces of sessions within (user, time bucket) first, so a bot
account holding a large share of all edits is spread over many tasks. Pieces that
meet across a bucket boundary are then merged per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.classify import is_true
from editflow.schemas import EDIT_FIELDS

GAP_SECONDS = 1800
# Width of the time buckets the per-user windows run over.
BUCKET_SECONDS = 6 * 3600


def _per_second(edits: DataFrame) -> DataFrame:
    """Distinct rows collapsed to one row per user and second: how many distinct
    edits, whether any is flagged, and the set of sites (a handful at most)."""
    rows = (edits.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
            .select(*EDIT_FIELDS).dropDuplicates())
    return (rows.groupBy("user", "timestamp")
            .agg(F.count(F.lit(1)).alias("n"), F.max(is_true(F.col("bot"))).alias("flag"),
                 F.collect_set("server_name").alias("sites")))


def _merged(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Merge rows with ``start`` and ``end`` into one row per run without a longer gap than ``gap``.

    Rows of the same keys must not overlap, nor ``_bucket`` fall as ``start`` rises.
    """
    in_order = Window.partitionBy(*keys).orderBy("_bucket", "start")
    silence = F.try_subtract(F.col("start"), F.lag("end").over(in_order))  # null for a key's first row
    return (rows.withColumn("_opens", F.when(silence <= gap, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens").over(in_order))
            .groupBy(*keys, "_run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"),
                 F.max("flag").alias("flag"), F.array_distinct(F.flatten(F.collect_set("sites"))).alias("sites")))


def editor_sessions(edits: DataFrame, gap: int = GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per user and session: start, end, distinct edits, sites and flag.

    Repeated rows are collapsed first. A session starts when the gap from the
    user's previous edit exceeds ``gap`` seconds; edits in the same second
    always share a session. Edits are merged within each user's time buckets
    first. A bucket leaves a dozen pieces at most, and only these are merged per user.
    """
    seconds = _per_second(edits).select(
        "user", F.floor(F.col("timestamp") / bucket_seconds).alias("_bucket"), F.col("timestamp").alias("start"),
        F.col("timestamp").alias("end"), "n", "flag", "sites")
    pieces = _merged(seconds, ["user", "_bucket"], gap)
    sessions = _merged(pieces, ["user"], gap)
    return sessions.select("user", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                           F.col("n").alias("edits"), F.size("sites").cast("bigint").alias("sites"),
                           F.col("flag").alias("flagged"))


def session_stats_by_type(edits: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Sessions of flagged users (any row with bot true) against other users."""
    sessions = editor_sessions(edits, gap)
    flags = (edits.where(F.col("user").isNotNull())
             .groupBy("user").agg(F.max(is_true(F.col("bot"))).alias("is_flagged")))
    span = F.col("session_end") - F.col("session_start")
    return (sessions.join(flags, "user")
            .groupBy("is_flagged")
            .agg(F.countDistinct("user").alias("users"), F.count(F.lit(1)).alias("sessions"),
                 F.avg("edits").alias("avg_edits"), F.avg(span).alias("avg_seconds"),
                 F.max(span).alias("max_seconds")))
