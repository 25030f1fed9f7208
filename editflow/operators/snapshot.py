"""The snapshot hash: current state, status, report rows, breakdown and write-log audits.

A hash maps fields (labels) to counts written as decimal text. Its log of field
writes is replayed in (written_at, write_id) order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.classify import BOT, HUMAN
from editflow.functions.text import integer_text_value, is_integer_text
from editflow.operators.joins import join_small
from editflow.operators.metrics import share_columns, with_report_lines
from editflow.operators.ordered import fill_forward, with_previous

_ORDER = ("written_at", "write_id")


def _write_order():
    return F.struct(*[F.col(c) for c in _ORDER])


def current_state(writes: DataFrame) -> DataFrame:
    """The last write to each key and field, as repeated field-setting upserts leave it.

    An aggregate, not a window: each task keeps one candidate per field before
    the shuffle, however many writes a hot field receives.
    """
    latest = F.max_by(F.struct("value", "write_id", "batch_id", "written_at"), _write_order())
    return (writes.groupBy("key", "field").agg(latest.alias("_w"))
            .select("key", "field", "_w.value", "_w.write_id", "_w.batch_id", "_w.written_at"))


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Set the fields in ``new`` and keep the other fields of ``old``; an empty ``new``
    changes nothing."""
    kept = old.join(new.select("key", "field"), ["key", "field"], "left_anti")
    return new.unionByName(kept)


def encode_counts(counts: DataFrame, key: str, by: str = "edit_type",
                  value: str = "count", always_set: tuple[str, ...] = ()) -> DataFrame:
    """Counts as hash fields: null labels are dropped, counts become decimal text.

    Labels in ``always_set`` get a field even without a row, with count 0.
    """
    fields = counts.where(F.col(by).isNotNull()).select(F.col(by).alias("field"), F.col(value).alias("n"))
    if always_set:
        zeros = counts.sparkSession.createDataFrame([(label, 0) for label in always_set],
                                                    "field string, n bigint")
        fields = (fields.unionByName(zeros).groupBy("field").agg(F.max("n").alias("n")))
    return fields.select(F.lit(key).alias("key"), "field", F.col("n").cast("string").alias("value"))


def decode_counts(state: DataFrame) -> DataFrame:
    """Hash fields back into label and integer count (null for a non-integer value)."""
    return state.select("key", F.col("field").alias("edit_type"),
                        integer_text_value(F.col("value")).alias("count"))


def _per_key(state: DataFrame) -> DataFrame:
    value = integer_text_value(F.col("value"))
    return (state.groupBy("key")
            .agg(F.count(F.lit(1)).alias("fields"),
                 F.count_if(value.isNull()).alias("bad_values"),
                 F.coalesce(F.max(F.when(F.col("field") == BOT, value)), F.lit(0)).alias("b"),
                 F.coalesce(F.max(F.when(F.col("field") == HUMAN, value)), F.lit(0)).alias("h"))
            # A total that 64 bits can't hold is as bad as a value that is no integer.
            .withColumn("bad_values", F.col("bad_values") + F.try_add("b", "h").isNull().cast("int")))


def status_of(fields, bad_values):
    """waiting for an empty hash, error when a value or the total is no 64-bit integer, else ready."""
    return (F.when(fields == 0, "waiting").when(bad_values > 0, "error").otherwise("ready"))


def report_rows(state: DataFrame) -> DataFrame:
    """One dashboard row per hash key: status, counts, shares and report lines.

    Fields other than Bot and Human are ignored; all figures are null unless ready.
    """
    per_key = _per_key(state).withColumn("status", status_of(F.col("fields"), F.col("bad_values")))
    shares = per_key.select("key", "status", *share_columns(F.col("b"), F.col("h")))
    lines = with_report_lines(shares)
    figures = [c for c in lines.columns if c not in ("key", "status")]
    ready = F.col("status") == "ready"
    return lines.select("key", "status", *[F.when(ready, F.col(c)).alias(c) for c in figures])


def report_of(state: DataFrame, key: str) -> DataFrame:
    """The dashboard row of one hash; one whose status is waiting when the hash has no fields yet."""
    wanted = state.sparkSession.range(1).select(F.lit(key).alias("key"))
    found = report_rows(state.where(F.col("key") == key))
    return (wanted.join(F.broadcast(found), "key", "left")  # one row at most
            .withColumn("status", F.coalesce("status", F.lit("waiting"))))


DEFAULT_SENTENCE = ("So far {total} edits have been counted in total, {human} by humans and "
                    "{bot} by bots; these are cumulative figures since counting began.")


def summary_sentences(state: DataFrame, template: str = DEFAULT_SENTENCE) -> DataFrame:
    """One row per hash key: total, human and bot counts and the summary sentence.

    ``template`` names ``{total}``, ``{human}`` and ``{bot}``; the sentence and the
    counts are null when a value of the hash, or the total, is not a 64-bit integer.
    """
    per_key = _per_key(state)
    ok = per_key.bad_values == 0
    fmt = template.replace("%", "%%").format(total="%1$d", human="%2$d", bot="%3$d")
    total = F.try_add("b", "h")
    return per_key.select(
        "key",
        F.when(ok, total).alias("total"), F.when(ok, F.col("h")).alias("human"),
        F.when(ok, F.col("b")).alias("bot"),
        F.when(ok, F.format_string(fmt, total, F.col("h"), F.col("b"))).alias("sentence"))


def breakdown(state: DataFrame, highlight: str = BOT) -> DataFrame:
    """Every field of every hash whose values are all integers: count, share of the
    hash total (null when the total is 0) and whether it is the highlighted slice.

    Totals are decimals, so counts near the limits of 64 bits have right shares too.
    """
    counts = state.select("key", "field", integer_text_value(F.col("value")).alias("count"))
    totals = (counts.groupBy("key")
              .agg(F.sum(F.col("count").cast("decimal(20,0)")).alias("_total"), F.count_if(F.col("count").isNull()).alias("_bad"))
              .where(F.col("_bad") == 0).select("key", F.col("_total").cast("double").alias("_total")))
    return (join_small(counts, totals, "key")
            .select("key", "field", "count",
                    F.when(F.col("_total") != 0, F.col("count") / F.col("_total")).alias("share"),
                    (F.col("field") == highlight).alias("highlighted")))


def bad_values(writes: DataFrame) -> DataFrame:
    """Writes whose value is not an integer, and whether each is still the current value."""
    latest = (writes.groupBy("key", "field")
              .agg(F.max_by("write_id", _write_order()).alias("_current_id")))
    return (join_small(writes.where(~is_integer_text(F.col("value"))), latest, ["key", "field"])
            .select("write_id", "key", "field", "value", "written_at",
                    (F.col("write_id") == F.col("_current_id")).alias("is_current")))


# Writes per ordering bucket are grouped by UTC hour of written_at.
def _hour_bucket():
    return F.floor(F.unix_micros(F.col("written_at")) / 3_600_000_000)


def restart_regressions(writes: DataFrame) -> DataFrame:
    """Integer writes smaller than the previous integer write to the same field."""
    kept = (writes.withColumn("n", integer_text_value(F.col("value")))
            .where(F.col("n").isNotNull())
            .select("write_id", "key", "field", "batch_id", "written_at", "n"))
    with_prev = with_previous(kept, ["key", "field"], list(_ORDER), ["n", "batch_id"],
                              _hour_bucket())
    return (with_prev.where(F.col("n") < F.col("prev_n"))
            .select("write_id", "key", "field", "batch_id", "written_at",
                    F.col("prev_n").alias("previous"), F.col("n").alias("value"),
                    F.col("prev_batch_id").alias("previous_batch_id")))


def history(writes: DataFrame) -> DataFrame:
    """Each hash's Bot and Human texts after every instant at which it was written."""
    marked = writes.select(
        "key", "written_at", "write_id",
        F.when(F.col("field") == BOT, F.col("value")).alias("bot"),
        F.when(F.col("field") == HUMAN, F.col("value")).alias("human"))
    filled = fill_forward(marked, ["key"], list(_ORDER), ["bot", "human"], _hour_bucket())
    return (filled.groupBy("key", "written_at")
            .agg(F.max_by(F.struct("bot_so_far", "human_so_far"), F.col("write_id")).alias("_s"),
                 F.count(F.lit(1)).alias("writes"))
            .select("key", "written_at", F.col("_s.bot_so_far").alias("bot"),
                    F.col("_s.human_so_far").alias("human"), "writes"))


def hash_status(state: DataFrame, key: str) -> DataFrame:
    """Exactly one row for one hash: ``waiting`` when it has no fields, ``error`` when a
    value is not an integer, else ``ready``, with its field count."""
    fields = state.where(F.col("key") == key)
    return fields.agg(F.count(F.lit(1)).alias("fields"),
                      F.count_if(~is_integer_text(F.col("value"))).alias("bad_values")).select(
        F.lit(key).alias("key"), status_of(F.col("fields"), F.col("bad_values")).alias("status"),
        "fields")


def stamp_report(report: DataFrame, sequence: int, as_of=None) -> DataFrame:
    """Add the report's refresh number and its time to the second (``yyyy-MM-dd HH:mm:ss``
    in the session time zone); ``as_of`` defaults to the query's current time."""
    at = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return (report.withColumn("sequence", F.lit(sequence).cast("bigint"))
            .withColumn("updated_at", F.date_format(at, "yyyy-MM-dd HH:mm:ss")))


def key_staleness(writes: DataFrame) -> DataFrame:
    """Per hash key: its writes, last write time and last batch, and how long before
    the newest write anywhere in the log it was last written (seconds), to spot
    writers that stopped."""
    newest = writes.agg(F.max("written_at")).scalar()
    per_key = (writes.groupBy("key")
               .agg(F.count(F.lit(1)).alias("writes"),
                    F.max_by(F.struct("written_at", "batch_id"), _write_order()).alias("_last")))
    return per_key.select(
        "key", "writes", F.col("_last.written_at").alias("last_written_at"),
        F.col("_last.batch_id").alias("last_batch_id"),
        ((F.unix_micros(newest) - F.unix_micros(F.col("_last.written_at"))) / 1_000_000.0)
        .alias("seconds_behind"))


def timeline(writes: DataFrame, start: datetime = datetime(2026, 3, 2, tzinfo=timezone.utc),
             end: datetime = datetime(2026, 3, 9, tzinfo=timezone.utc), step_seconds: int = 900) -> DataFrame:
    """What each hash showed at every step from ``start`` to ``end``, both included.

    A write counts from the first step at or after it. Only the last write of a field
    before each step is kept; it then stands until the field's next one.
    """
    first, step = int(start.timestamp()), step_seconds * 1_000_000
    steps = (int(end.timestamp()) - first) // step_seconds
    at = F.greatest(F.ceil((F.unix_micros("written_at") - first * 1_000_000) / step), F.lit(0))
    last = (writes.where(F.col("written_at").isNotNull()).withColumn("step", at).where(F.col("step") <= steps)
            .groupBy("key", "field", "step").agg(F.max_by("value", _write_order()).alias("value")))
    until = F.lead("step", 1, steps + 1).over(Window.partitionBy("key", "field").orderBy("step"))
    shown = (last.withColumn("until", until)
             .select("key", "field", F.lit(1).alias("fields"), integer_text_value(F.col("value")).alias("n"),
                     F.explode(F.sequence(F.col("step"), F.col("until") - 1)).alias("step")))
    every = (writes.select("key").distinct()
             .select("key", F.lit(None).cast("string").alias("field"), F.lit(0).alias("fields"),
                     F.lit(None).cast("bigint").alias("n"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(steps).cast("bigint"))).alias("step")))
    counts = (shown.unionByName(every).groupBy("key", "step")
              .agg(F.sum("fields").alias("fields"),
                   F.count_if((F.col("fields") == 1) & F.col("n").isNull()).alias("bad"),
                   F.coalesce(F.max(F.when(F.col("field") == BOT, F.col("n"))), F.lit(0)).alias("b"),
                   F.coalesce(F.max(F.when(F.col("field") == HUMAN, F.col("n"))), F.lit(0)).alias("h"))
              .withColumn("status", status_of(F.col("fields"), F.col("bad"))))
    total = F.col("b").cast("double") + F.col("h").cast("double")

    def ready(value):
        return F.when(F.col("status") == "ready", value)

    def percent(count: str):
        return ready(F.when(total > 0, F.col(count) / total * 100).otherwise(0.0))

    return counts.select("key", F.timestamp_seconds(first + F.col("step") * step_seconds).alias("as_of"), "status",
                         ready(F.col("b")).alias("bot_count"), ready(F.col("h")).alias("human_count"),
                         percent("b").alias("bot_percent"), percent("h").alias("human_percent"))
