"""Decoding topic messages into typed edits.

Each message value is checked and parsed once (see ``operators.parsing``); the five typed
fields, the class and the decode outcome are all read from that. Of a repeated key the last
value counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editflow.functions.classify import edit_type
from editflow.functions.json import starts_object, typed_value
from editflow.functions.text import utf8_text
from editflow.functions.time import to_timestamp_in_unit
from editflow.operators.parsing import parse_json_once, parsed_field, single_json_value
from editflow.schemas import EDIT_FIELDS

# The typed fields of an edit payload and their SQL types.
EDIT_FIELD_TYPES = (("server_name", "string"), ("title", "string"), ("bot", "boolean"),
                    ("user", "string"), ("timestamp", "bigint"))

_TEXT = "_value_text"


def _parsed_values(records: DataFrame, value: str, keep: Sequence[str], fields: Sequence[str]) -> DataFrame:
    staged = records.select(*keep, F.col(value).alias("_value"),
                            utf8_text(F.col(value)).alias(_TEXT))
    return parse_json_once(staged, _TEXT, fields)


def _is_object() -> Column:
    return single_json_value() & starts_object(F.col(_TEXT))


def decode_edits(records: DataFrame, value: str = "value",
                 keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The ``keep`` columns and the five typed edit fields of each message.

    The value must be UTF-8 holding exactly one JSON object; otherwise all five
    fields are null, and the record is kept. A field that is absent, null or of
    another JSON type is null, so ``bot`` is true only for the literal ``true``
    under the exact key ``bot``.
    """
    parsed = _parsed_values(records, value, keep, EDIT_FIELDS)
    ok = _is_object()
    return parsed.select(*keep, *[F.when(ok, typed_value(parsed_field(name), sql_type)).alias(name)
                                  for name, sql_type in EDIT_FIELD_TYPES])


def typed_edits(records: DataFrame, value: str = "value",
                keep: Sequence[str] = ("partition", "offset"), unit: str = "ms") -> DataFrame:
    """One typed edit per message, with ``edit_type`` and ``event_time``.

    ``event_time`` reads ``timestamp`` in ``unit``; milliseconds is the
    established reading of the stream, seconds the feed's own unit.
    """
    return (decode_edits(records, value, keep)
            .withColumn("edit_type", edit_type(F.col("bot")))
            .withColumn("event_time", to_timestamp_in_unit(F.col("timestamp"), unit)))


def classify_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Only the class of each message: Bot for a literal true ``bot``, else Human."""
    parsed = _parsed_values(records, value, (), ["bot"])
    bot = F.when(_is_object(), typed_value(parsed_field("bot"), "boolean"))
    return parsed.select(edit_type(bot).alias("edit_type"))


def with_decode_outcome(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``outcome``: how the value decodes, tested in order: null_value, empty,
    unparseable, not_object, bot_absent, bot_null, bot_true, bot_false, bot_other_type."""
    parsed = _parsed_values(records, value, records.columns, ["bot"])
    raw = F.col("_value")
    bot = parsed_field("bot")
    outcome = (F.when(raw.isNull(), "null_value")
               .when(F.octet_length(raw) == 0, "empty")
               .when(F.col(_TEXT).isNull() | ~single_json_value(), "unparseable")
               .when(~starts_object(F.col(_TEXT)), "not_object")
               .when(bot.isNull(), "bot_absent")
               .when(F.is_variant_null(bot), "bot_null")
               .when(F.schema_of_variant(bot) == "BOOLEAN",
                     F.when(F.variant_get(bot, "$", "boolean"), "bot_true").otherwise("bot_false"))
               .otherwise("bot_other_type"))
    return parsed.select(*records.columns, outcome.alias("outcome"))
