"""Strict JSON checks, typed access to top-level fields, and the source text of their values.

Spark's JSON readers are lenient: they stop after the first value and ignore what
follows. ``is_single_json_value`` makes one of them read on to the end, so that exactly
the texts holding one RFC 8259 value pass. An object may repeat a key; its last value
counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VariantType

_JSON_WHITESPACE = " \t\r\n"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_value(text: Column) -> Column:
    """Whether the whole text is one JSON value, with optional JSON whitespace around it.

    The text is read as the first element of an array whose second one is the text's own
    hash. Whatever else the text holds would break the array, end it early or move the
    hash to another place.
    """
    end = F.xxhash64(text).cast("string")
    array = F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]'))
    return F.coalesce(F.get(F.from_json(array, "array<string>", _STRICT), F.lit(1)) == end, F.lit(False))


def _first_char(text: Column) -> Column:
    return F.substring(F.ltrim(text, F.lit(_JSON_WHITESPACE)), 1, 1)


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object."""
    return is_single_json_value(text) & starts_object(text)


def starts_object(text: Column) -> Column:
    """Whether the first non-whitespace character is an opening brace."""
    return F.coalesce(_first_char(text) == "{", F.lit(False))


def json_kind(text: Column) -> Column:
    """JSON type of a valid JSON text: object, array, string, number, boolean or null."""
    first = _first_char(text)
    return (F.when(first == "{", "object").when(first == "[", "array")
            .when(first == '"', "string").when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null").otherwise("number"))


def field_values(text: Column, names: Sequence[str]) -> Column:
    """The named top-level fields of a JSON object, as a struct of variants.

    A field is SQL null when its key is absent, and a variant null when the key holds JSON null.
    """
    schema = StructType()
    for name in names:
        schema.add(name, VariantType())
    return F.from_json(text, schema, _STRICT)


def inner_value(value: Column, name: str) -> Column:
    """The field ``name`` of a variant that holds an object, as a variant."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.variant_get(value, f"$['{escaped}']", "variant")


_VARIANT_TYPE = {"string": "STRING", "boolean": "BOOLEAN", "bigint": "BIGINT"}


def typed_value(value: Column, sql_type: str) -> Column:
    """The value of a variant when it holds a JSON value of that type, else null.

    ``sql_type`` is ``string``, ``boolean`` or ``bigint``. Unlike a cast, a
    number is never read as a string, nor the string ``"true"`` as a boolean,
    and a fractional or out-of-range number is not an integer.
    """
    return F.when(F.schema_of_variant(value) == _VARIANT_TYPE[sql_type], F.variant_get(value, "$", sql_type))


# Characters that no JSON text holds unescaped. They stand for escapes, and mark numbers.
_BACKSLASH, _QUOTE, _ESCAPE, _NUMBER, _NUMBER_END = "\x01", "\x02", "\x03", "\x05", "\x06"
_ESCAPES = ((r"\\", _BACKSLASH), (r"\"", _QUOTE), ("\\", _ESCAPE))
_STRING_OR_NUMBER = r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)'


def source_texts(text: Column, names: Sequence[str]) -> Column:
    """The named top-level strings and numbers of a JSON object as they are written, as a struct of strings.

    Reading a value and writing it again would lose digits of long numbers and halves of
    surrogate pairs. So escapes are hidden from the parser, and numbers put in quotes,
    before it picks the fields; ``source_text`` turns a field back.
    """
    def swap(column: Column, old: str, new: str) -> Column:
        return F.replace(column, F.lit(old), F.lit(new))

    for escape, sign in _ESCAPES:
        text = swap(text, escape, sign)
    text = F.regexp_replace(text, _STRING_OR_NUMBER, f"$1{_NUMBER}$2{_NUMBER_END}")
    text = swap(swap(swap(text, _NUMBER + _NUMBER_END, ""), _NUMBER, '"' + _NUMBER), _NUMBER_END, '"')
    schema = StructType()
    for name in names:
        schema.add(name, StringType())
    return F.from_json(text, schema, _STRICT | {"allowUnquotedControlChars": "true"})


def source_text(value: Column, source: Column) -> Column:
    """The JSON text of one field, from its variant and its entry in ``source_texts``; null when absent.

    An object or array is written anew from the variant.
    """
    string = source
    for escape, sign in reversed(_ESCAPES):
        string = F.replace(string, F.lit(sign), F.lit(escape))
    return (F.when(source.startswith(_NUMBER), F.substring(source, 2, 1 << 30))
            .when(F.schema_of_variant(value) == "STRING", F.concat(F.lit('"'), string, F.lit('"')))
            .otherwise(F.to_json(value)))
