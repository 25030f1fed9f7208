"""Column expressions shared by the operators. All are built-in Spark expressions."""

from editflow.functions.classify import edit_type, is_true
from editflow.functions.json import (field_values, inner_value, is_json_object, is_single_json_value,
                                     json_kind, source_text, source_texts, typed_value)
from editflow.functions.text import (BARE_PREFIX, DATA_PREFIX, bytes_start_with, frame_of,
                                     integer_text_value, is_integer_text, is_ip_address,
                                     is_ipv4, is_ipv6, utf8_text)
from editflow.functions.time import (day_of_seconds, epoch_millis_floor, floor_to_hour,
                                     floor_to_minute,
                                     hour_of_seconds, seconds_to_timestamp, to_timestamp_in_unit)

__all__ = [
    "BARE_PREFIX", "DATA_PREFIX", "bytes_start_with", "day_of_seconds", "edit_type",
    "epoch_millis_floor", "field_values", "floor_to_hour", "floor_to_minute", "frame_of", "hour_of_seconds",
    "integer_text_value", "is_integer_text", "is_ip_address", "is_ipv4", "is_ipv6",
    "inner_value", "is_json_object", "is_single_json_value", "is_true", "json_kind",
    "seconds_to_timestamp", "source_text", "source_texts", "to_timestamp_in_unit", "typed_value",
    "utf8_text",
]
