"""Activity on pages over time: surges of editors, and people's edits that bots follow up.

Both need an order of edits within a page. A page can hold much of all edits, so the ordered
steps run in buckets of time (see ``operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.classify import is_true
from editflow.functions.time import event_seconds
from editflow.operators.ordered import fill_forward, running_total
from editflow.schemas import EDIT_FIELDS

PAGE = ["server_name", "title"]
BUCKET_SECONDS = 6 * 3600


def _page_edits(edits: DataFrame, bucket: Column, order: dict[str, Column]) -> DataFrame:
    """Distinct edits of named pages, dealt out by page and ``bucket``, in the given order within them.

    Steps within a page and bucket then need no further shuffle, and those that follow the order
    no further sort: the one that brings copies together serves them too.
    """
    timed = event_seconds(F.col("timestamp")).isNotNull()
    equal = (Window.partitionBy(*PAGE, "bucket", *dict.fromkeys([*order, "timestamp", "bot", "user"]))
             .orderBy("timestamp"))
    return (edits.where(F.col("server_name").isNotNull() & F.col("title").isNotNull() & timed)
            .select(*EDIT_FIELDS, bucket.alias("bucket")).repartition(*PAGE, "bucket").withColumns(order)
            .withColumn("copy", F.row_number().over(equal)).where(F.col("copy") == 1).drop("copy"))


def bot_follow_ups(edits: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per site: people's edits, those a bot followed on the same page at a later second, and
    the median wait for the earliest such bot edit.

    Going back in time, every row takes the latest bot edit passed so far. Rows of people
    come before those of bots at the same second, so only strictly later ones count.
    """
    second, is_bot = event_seconds(F.col("timestamp")), is_true(F.col("bot"))
    placed = _page_edits(edits, F.floor(-second / bucket_seconds), {"back": -2 * second + is_bot.cast("int")})
    filled = fill_forward(placed.withColumn("bot_second", F.when(is_bot, second)),
                          PAGE, ["back"], ["bot_second"], F.col("bucket"))
    return (filled.where(~is_bot).withColumn("wait", F.col("bot_second_so_far") - second).groupBy("server_name")
            .agg(F.count(F.lit(1)).alias("human_edits"), F.count("wait").alias("followed_edits"),
                 F.percentile("wait", F.lit(0.5)).alias("median_wait")))


def page_surges(edits: DataFrame, span: int = 3600, least_editors: int = 3,
                bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per page the span of ``span`` seconds, opened by one of its edits, with the most distinct
    editors who are not bots, if these are at least ``least_editors``.

    An edit at second s lies in the spans opened from s - span + 1 to s, and is its user's
    first there for those opened after the user's previous edit. Every edit thus raises
    the number of editors over one stretch of openings, and running totals of the rises and
    falls give that number at each opening.

    A bucket counts the spans opened in its time and holds every edit that lies in one of them, so
    edits soon after a border are in two buckets. ``bucket_seconds`` should be well above ``span``.
    """
    group = [*PAGE, "bucket"]
    second = event_seconds(F.col("timestamp"))
    buckets = F.sequence(F.floor((second - (span - 1)) / bucket_seconds), F.floor(second / bucket_seconds))
    mine = Window.partitionBy(*group, "user").orderBy("second")
    editors_here = F.count_if(F.col("before").isNull()).over(Window.partitionBy(*group))
    people = edits.where(~is_true(F.col("bot")) & F.col("user").isNotNull())
    visits = (_page_edits(people, F.explode(buckets), {"user": F.col("user"), "second": second})
              .withColumn("before", F.lag("second").over(mine))
              .withColumn("editors_here", editors_here).where(F.col("editors_here") >= least_editors))
    s, opens = F.col("second"), F.col("second") - (span - 1)

    def change(at, editors, edits, opening=F.lit(False)) -> Column:
        return F.struct(at.alias("at"), F.lit(editors).alias("editors"), F.lit(edits).alias("edits"), opening.alias("opening"))

    changes = visits.select(*group, F.inline(F.array(
        change(opens, 0, 1),
        change(F.greatest(opens, F.col("before") + 1), 1, 0),
        change(s + 1, -1, -1),
        change(s, 0, 0, F.floor(s / bucket_seconds) == F.col("bucket")))))
    steps = changes.groupBy(*group, "at").agg(F.sum("editors").alias("editors"), F.sum("edits").alias("edits"),
                                              F.max("opening").alias("opening"))
    counted = running_total(steps, group, ["at"], "editors", name="in_span")
    counted = running_total(counted, group, ["at"], "edits", name="edits_in_span")
    best = F.max(F.struct(F.col("in_span"), (-F.col("at")).alias("back"), F.col("edits_in_span"))).alias("best")
    return (counted.where(F.col("opening") & (F.col("in_span") >= least_editors)).groupBy(*PAGE).agg(best)
            .select(*PAGE, (-F.col("best.back")).alias("surge_start"), F.col("best.in_span").alias("editors"),
                    F.col("best.edits_in_span").alias("edits")))
