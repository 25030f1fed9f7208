"""Operators over landed feed lines: framing, validation, acceptance and feed profiling.

Every check runs on Spark's own expressions, in one narrow stage per table: no
shuffle is needed to accept or reject a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editflow.functions.classify import edit_type
from editflow.functions.json import json_kind, source_text, source_texts, starts_object, typed_value
from editflow.functions.text import (BARE_PREFIX, DATA_PREFIX, bytes_start_with, frame_of,
                                     utf8_text)
from editflow.functions.time import epoch_millis_floor, floor_to_hour
from editflow.operators.joins import join_small
from editflow.operators.ordered import segment_start, with_neighbours
from editflow.operators.parsing import (drop_parse_helpers, parse_json_once, parsed_field,
                                        single_json_value)
from editflow.schemas import EDIT_FIELDS

REQUIRED_KEYS = ("server_name", "title")
# Lines per ordering bucket when walking a capture in line order.
LINE_BUCKET = 1 << 16
PREVIEW_WIDTH = 150

# Reasons a line is rejected, in the order the checks run.
REJECT_REASONS = ("not_utf8", "blank", "not_frame", "bad_json", "not_object", "missing_key")


def drop_blank_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Drop zero-length lines; nothing is trimmed."""
    return lines.where(F.octet_length(column) > 0)


def line_kind(raw: Column) -> Column:
    """Kind of a raw line judged on its bytes: blank, data, bare or other."""
    return (F.when(F.octet_length(raw) == 0, "blank")
            .when(bytes_start_with(raw, DATA_PREFIX), "data")
            .when(bytes_start_with(raw, BARE_PREFIX), "bare")
            .otherwise("other"))


def with_frames(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``text`` (the line when it is valid UTF-8) and ``frame`` (its JSON text, if any)."""
    return (lines.withColumn("text", utf8_text(F.col(column)))
            .withColumn("frame", frame_of(F.col("text"))))


def extract_frames(lines: DataFrame) -> DataFrame:
    """Keep lines that carry a frame, as ``capture_id, line_no, frame``.

    Lines that are not valid UTF-8 are left out; a trailing CR stays in the frame,
    and a frame split over two lines gives two frames.
    """
    return (with_frames(lines).where(F.col("frame").isNotNull())
            .select("capture_id", "line_no", "frame"))


def valid_json_frames(frames: DataFrame) -> DataFrame:
    """Keep frames that are exactly one JSON value, adding its ``kind``."""
    parsed = parse_json_once(frames, "frame")
    return (parsed.where(single_json_value())
            .select(*frames.columns, json_kind(F.col("frame")).alias("kind")))


def require_keys(frames: DataFrame, keys: tuple[str, ...] = REQUIRED_KEYS,
                 frame: str = "frame") -> DataFrame:
    """Keep frames that are one JSON object with every key at top level, whatever the
    keys' values (a key holding null counts as present)."""
    parsed = parse_json_once(frames, frame, keys)
    present = single_json_value() & starts_object(F.col(frame))
    for key in keys:
        present = present & parsed_field(key).isNotNull()
    return parsed.where(present).select(*frames.columns)


def with_checks(lines: DataFrame, column: str = "line", required: tuple[str, ...] = REQUIRED_KEYS,
                fields: tuple[str, ...] = EDIT_FIELDS) -> DataFrame:
    """Add the producer's checks to each line.

    Columns added: ``text``, ``frame``, ``parsed`` (the frame's top-level ``fields`` as
    variants, parsed once per line), ``accepted`` and ``reason`` (the first failed
    check, null when accepted). ``fields`` must hold the ``required`` keys.
    """
    framed = parse_json_once(with_frames(lines, column), "frame", fields)
    frame = F.col("frame")
    has_keys = F.lit(True)
    for key in required:
        has_keys = has_keys & parsed_field(key).isNotNull()
    reason = (F.when(F.col("text").isNull(), "not_utf8")
              .when(F.length("text") == 0, "blank")
              .when(frame.isNull(), "not_frame")
              .when(~single_json_value(), "bad_json")
              .when(~starts_object(frame), "not_object")
              .when(~has_keys, "missing_key"))
    return (drop_parse_helpers(framed.withColumn("reason", reason))
            .withColumn("accepted", F.col("reason").isNull()))


def payload_of(frame: Column) -> Column:
    """The producer's payload: five fields holding the frame's values as the frame writes them.

    An absent key gives JSON null, except ``bot``, which gives ``false``; a key
    holding null keeps its null. Needs the ``parsed`` fields beside the frame.
    """
    sources = source_texts(frame, EDIT_FIELDS)
    parts = []
    for name in EDIT_FIELDS:
        absent = F.lit("false" if name == "bot" else "null")
        parts += [F.lit(f'{"," if parts else "{"}"{name}":'),
                  F.coalesce(source_text(parsed_field(name), sources[name]), absent)]
    return F.concat(*parts, F.lit("}"))


def bot_literal_true() -> Column:
    """Whether the parsed ``bot`` holds the JSON literal true (not "true", not 1)."""
    return F.coalesce(typed_value(parsed_field("bot"), "boolean"), F.lit(False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with the producer's checks and, for accepted lines, ``edit_type``."""
    return with_checks(lines).withColumn(
        "edit_type", F.when(F.col("accepted"), edit_type(bot_literal_true())))


def accept_lines(lines: DataFrame) -> DataFrame:
    """The lines the producer accepts, each with its JSON ``payload`` and the line's
    ``edit_type`` (Bot only for the JSON literal true under ``bot``)."""
    return (classify_lines(lines).where(F.col("accepted"))
            .withColumn("payload", payload_of(F.col("frame"))))


def reject_lines(lines: DataFrame) -> DataFrame:
    """The lines the producer drops, each with the first check it fails."""
    return (with_checks(lines).where(~F.col("accepted"))
            .select("capture_id", "line_no", "reason", "line"))


def triage_lines(lines: DataFrame, width: int = PREVIEW_WIDTH) -> DataFrame:
    """Data lines with a preview of ``width`` characters and ``...``; other lines whole.

    Invalid UTF-8 and empty lines are left out; bare JSON lines count as other.
    """
    text = F.col("text")
    is_data = text.startswith(DATA_PREFIX)
    return (lines.withColumn("text", utf8_text(F.col("line")))
            .where(text.isNotNull() & (F.length(text) > 0))
            .select("capture_id", "line_no",
                    F.when(is_data, "data").otherwise("other").alias("kind"),
                    F.when(is_data, F.concat(F.substring(text, 1, width), F.lit("...")))
                    .otherwise(text).alias("preview")))


def capture_stats(lines: DataFrame) -> DataFrame:
    """Per capture: lines by kind, accepted lines, invalid UTF-8 and time covered."""
    checked = with_checks(lines).withColumn("kind", line_kind(F.col("line")))

    def count_kind(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).alias(f"{kind}_lines")

    return (checked.groupBy("capture_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 count_kind("blank"), count_kind("data"), count_kind("bare"), count_kind("other"),
                 F.count_if(F.col("accepted")).alias("accepted"),
                 F.count_if(F.col("text").isNull()).alias("invalid_utf8"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


def duplicate_frames(lines: DataFrame) -> DataFrame:
    """Accepted frames seen on two or more lines, with copies, captures and receipt times."""
    return (with_checks(lines).where(F.col("accepted"))
            .groupBy("frame")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("capture_id").alias("captures"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") >= 2))


def receive_lag(lines: DataFrame) -> DataFrame:
    """Lag between an accepted event's own time (epoch seconds) and the receipt of its
    line, per capture and UTC hour of receipt."""
    checked = with_checks(lines).where(F.col("accepted"))
    seconds = typed_value(parsed_field("timestamp"), "bigint")
    lag = F.try_subtract(epoch_millis_floor(F.col("received_at")), F.try_multiply(seconds, F.lit(1000)))
    return (checked.withColumn("seconds", seconds).where(F.col("seconds").isNotNull())
            .withColumn("lag_ms", lag)
            .groupBy("capture_id", floor_to_hour(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("lag_ms").alias("min_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.avg("lag_ms").alias("avg_lag_ms")))


def ingest_funnel(lines: DataFrame) -> DataFrame:
    """Per capture: all lines, the lines dropped at each check (in check order) and the
    accepted lines, so a collector's losses can be traced to their cause."""
    checked = with_checks(lines)
    drops = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return (checked.groupBy("capture_id")
            .agg(F.count(F.lit(1)).alias("lines"), *drops,
                 F.count_if(F.col("accepted")).alias("accepted")))


def multi_line_runs(lines: DataFrame, bucket_lines: int = LINE_BUCKET) -> DataFrame:
    """Runs of two or more consecutive data lines in a capture, and whether joining
    their frames with a line feed recovers an edit.

    The ordered steps run on a narrow table (capture, position, is-data flag):
    each line learns whether its neighbours are data lines, in one windowed
    pass. Only data lines with a data neighbour, a small share, are then grouped
    into runs and joined back to their text (a broadcast when that set is
    small), so line text never goes through the ordered windows.
    ``bucket_lines`` positions form one ordering bucket.
    """
    text = utf8_text(F.col("line"))
    flags = lines.select("capture_id", "line_no",
                         F.coalesce(text.startswith(DATA_PREFIX), F.lit(False)).alias("is_data"))
    bucket = F.floor(F.col("line_no") / bucket_lines)
    both = with_neighbours(flags, ["capture_id"], ["line_no"], ["is_data"], bucket)
    prev_data = F.coalesce(F.col("prev_is_data"), F.lit(False))
    next_data = F.coalesce(F.col("next_is_data"), F.lit(False))
    in_runs = both.where(F.col("is_data") & (prev_data | next_data)).select(
        "capture_id", "line_no", (~prev_data).alias("starts"))
    runs = segment_start(in_runs, ["capture_id"], "line_no", F.col("starts"),
                         F.floor(F.col("line_no") / bucket_lines), "run_start")
    frames = (join_small(lines.select("capture_id", "line_no", "line"),
                         runs.select("capture_id", "line_no", "run_start"), ["capture_id", "line_no"])
              .select("capture_id", "run_start", "line_no",
                      utf8_text(F.col("line")).substr(F.lit(len(DATA_PREFIX) + 1), F.length("line"))
                      .alias("frame")))
    grouped = (frames.groupBy("capture_id", "run_start")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.array_sort(F.collect_list(F.struct("line_no", "frame"))).alias("parts")))
    joined = F.array_join(F.transform("parts", lambda p: p["frame"]), "\n")
    parsed = parse_json_once(grouped.withColumn("joined", joined), "joined", REQUIRED_KEYS)
    recovers = single_json_value() & starts_object(F.col("joined"))
    for key in REQUIRED_KEYS:
        recovers = recovers & parsed_field(key).isNotNull()
    return parsed.select("capture_id", F.col("run_start").alias("first_line_no"), "lines",
                         recovers.alias("recovers"))
