"""Parsing JSON text once per row.

A filter on anything derived from a parsed value would otherwise be pushed
below the projection that parses, and Spark would parse again for every
reference. Producing the parse from a one-element generator keeps it in its own
step: filters and projections above it read the parsed value as a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editflow.functions.json import field_values, is_single_json_value

PARSED = "parsed"
_VALID = "_json_valid"


def parse_json_once(df: DataFrame, text: str, fields: Sequence[str] = ()) -> DataFrame:
    """Add what ``single_json_value`` needs and, with ``fields``, ``parsed``: a struct of those
    top-level fields as variants. The text is read once for each of the two."""
    step = [is_single_json_value(F.col(text)).alias(_VALID)]
    if fields:
        step.append(field_values(F.col(text), fields).alias(PARSED))
    return df.select("*", F.inline(F.array(F.struct(*step))))


def single_json_value() -> Column:
    """After ``parse_json_once``: whether the text is exactly one JSON value."""
    return F.col(_VALID)


def parsed_field(name: str) -> Column:
    """After ``parse_json_once``: a top-level field as a variant, null when the key is absent."""
    return F.col(PARSED)[name]


def drop_parse_helpers(df: DataFrame) -> DataFrame:
    """Drop the helper column ``parse_json_once`` adds, keeping the parsed fields."""
    return df.drop(_VALID)
