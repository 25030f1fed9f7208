"""Full change events from feed lines: one typed row per event, and the text they add or remove."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.classify import edit_type
from editflow.functions.json import inner_value, typed_value
from editflow.operators.feed import with_checks
from editflow.operators.ordered import with_previous
from editflow.operators.parsing import parsed_field

#: Columns of an event by name: the path of keys in the frame, and the type.
EVENT_FIELDS = {
    "event_id": ("meta.id", "string"), "type": ("type", "string"), "namespace": ("namespace", "bigint"),
    "server_name": ("server_name", "string"), "wiki": ("wiki", "string"), "title": ("title", "string"),
    "comment": ("comment", "string"), "user": ("user", "string"), "bot": ("bot", "boolean"),
    "minor": ("minor", "boolean"), "timestamp": ("timestamp", "bigint"),
    "old_length": ("length.old", "bigint"), "new_length": ("length.new", "bigint"),
    "old_revision": ("revision.old", "bigint"), "new_revision": ("revision.new", "bigint"),
}


def _field(path: str, sql_type: str) -> Column:
    name, *inner = path.split(".")
    value = parsed_field(name)
    for key in inner:
        value = inner_value(value, key)
    return typed_value(value, sql_type)


def change_events(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed events, the first received copy of each event id.

    Lines without an event id all stay. They are spread over the tasks by their position.
    """
    names = tuple(dict.fromkeys(path.split(".")[0] for path, _ in EVENT_FIELDS.values()))
    events = with_checks(lines, fields=names).where("accepted").select(
        "capture_id", "line_no", "received_at", *[_field(*f).alias(name) for name, f in EVENT_FIELDS.items()])
    alone = F.when(F.col("event_id").isNull(), F.struct("capture_id", "line_no"))
    copies = Window.partitionBy("event_id", alone).orderBy(F.col("received_at").asc_nulls_last(), "capture_id", "line_no")
    return (events.withColumn("copy", F.row_number().over(copies))
            .where((F.col("copy") == 1) | F.col("event_id").isNull()).drop("copy", "received_at"))


def content_change(events: DataFrame) -> DataFrame:
    """Per site and class: edits, bytes added and removed, and distinct pages, over edits and new pages.

    Lengths are summed as decimals. A sum beyond 64 bits is null and leaves the other rows alone.
    """
    def length(name: str) -> Column:
        return F.col(name).cast("decimal(20,0)")

    change = F.coalesce(length("new_length") - F.coalesce(length("old_length"), F.lit(0)), F.lit(0))
    per_page = (events.where(F.col("type").isin("edit", "new"))
                .groupBy("server_name", edit_type(F.col("bot")).alias("edit_type"), "title")
                .agg(F.count(F.lit(1)).alias("edits"), F.sum(F.greatest(change, F.lit(0))).alias("added"),
                     F.sum(F.greatest(-change, F.lit(0))).alias("removed")))
    return (per_page.groupBy("server_name", "edit_type")
            .agg(F.sum("edits").alias("edits"), F.sum("added").try_cast("bigint").alias("bytes_added"),
                 F.sum("removed").try_cast("bigint").alias("bytes_removed"), F.count("title").alias("pages")))


def feed_outages(lines: DataFrame, limit_seconds: int = 30, slots_per_bucket: int = 1 << 12) -> DataFrame:
    """Times longer than ``limit_seconds`` in which no capture received a line.

    Receipt times are cut into slots as long as the limit. No outage fits inside a slot, so
    the first and last time of each slot are all that has to be put in order.
    """
    at = F.unix_micros("received_at")
    slots = (lines.where(F.col("received_at").isNotNull())
             .groupBy(F.floor(at / (limit_seconds * 1_000_000)).alias("slot"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last")))
    stepped = with_previous(slots, [], ["slot"], ["last"], F.floor(F.col("slot") / slots_per_bucket))
    silent = F.col("first") - F.col("prev_last")
    return stepped.where(silent > limit_seconds * 1_000_000).select(
        F.timestamp_micros("prev_last").alias("silent_from"), F.timestamp_micros("first").alias("silent_until"),
        (silent / 1_000_000).alias("seconds"))
