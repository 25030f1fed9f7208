"""Text and byte expressions: UTF-8 checks, feed framing, integer text, addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed data line starts with this prefix; the frame is the rest of the line.
DATA_PREFIX = "data: "
# A bare JSON feed line starts with this text and is its own frame.
BARE_PREFIX = '{"$schema":'


def utf8_text(raw: Column) -> Column:
    """The bytes as a string when they are valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(raw), raw.cast("string"))


def bytes_start_with(raw: Column, prefix: str) -> Column:
    """Whether the raw bytes start with the UTF-8 bytes of ``prefix``."""
    encoded = prefix.encode("utf-8")
    return F.substring(raw, 1, len(encoded)) == F.lit(bytearray(encoded))


def frame_of(text: Column) -> Column:
    """The JSON text a feed line carries, or null when the line carries none.

    A line starting with exactly ``data: `` gives the rest of the line; a line
    starting with ``{"$schema":`` is its own frame. Nothing is trimmed.
    """
    return (F.when(text.startswith(DATA_PREFIX), text.substr(F.lit(len(DATA_PREFIX) + 1), F.length(text)))
            .when(text.startswith(BARE_PREFIX), text))


_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def is_integer_text(value: Column) -> Column:
    """Whether text is an integer: optional surrounding spaces, optional sign, ASCII digits."""
    return F.coalesce(value.rlike(_INTEGER_TEXT), F.lit(False))


def integer_text_value(value: Column) -> Column:
    """The integer an integer text holds, else null (also when it does not fit 64 bits)."""
    return F.when(is_integer_text(value), F.trim(value).try_cast("bigint"))


_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"


def _ipv6_pattern() -> str:
    hexgroup = "[0-9A-Fa-f]{1,4}"
    alternatives = [rf"({hexgroup}:){{7}}{hexgroup}", rf"({hexgroup}:){{6}}{_IPV4}"]
    # Compressed forms: `a` groups before the "::" and at most 7 - a after it,
    # or at most 5 - a before an IPv4 tail.
    for before in range(0, 8):
        left = rf"({hexgroup}:){{{before - 1}}}{hexgroup}" if before else ""
        room = 7 - before
        right = rf"({hexgroup}(:{hexgroup}){{0,{room - 1}}})?" if room > 0 else ""
        alternatives.append(left + "::" + right)
        if before <= 5:
            alternatives.append(left + "::" + rf"({hexgroup}:){{0,{5 - before}}}" + _IPV4)
    return "^(" + "|".join(alternatives) + r")\z"


_IPV6 = _ipv6_pattern()


def is_ipv4(value: Column) -> Column:
    """Whether text is a dotted-quad IPv4 address (four numbers 0 to 255)."""
    return F.coalesce(value.rlike(rf"^{_IPV4}\z"), F.lit(False))


def is_ipv6(value: Column) -> Column:
    """Whether text is a textual IPv6 address, compressed and IPv4-tailed forms included."""
    return F.coalesce(value.contains(":") & value.rlike(_IPV6), F.lit(False))


def is_ip_address(value: Column) -> Column:
    """Whether an editor name is an IP address, as for logged-out editors."""
    return is_ipv4(value) | is_ipv6(value)
