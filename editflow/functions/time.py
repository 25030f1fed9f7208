"""Time expressions computed from epoch numbers, so that results do not depend on
the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400
# Largest magnitude of epoch seconds that a Spark timestamp can hold (about year 294,000).
_MAX_SECONDS = 9_223_372_036_854


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null when out of the timestamp range."""
    return F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), F.timestamp_seconds(seconds))


def to_timestamp_in_unit(value: Column, unit: str = "ms") -> Column:
    """An epoch number read in ``unit`` (``s``, ``ms`` or ``us``) as a timestamp."""
    if unit == "s":
        return seconds_to_timestamp(value)
    if unit == "ms":
        return F.when(value.between(-_MAX_SECONDS * 1000, _MAX_SECONDS * 1000), F.timestamp_millis(value))
    if unit == "us":
        return F.timestamp_micros(value)
    raise ValueError(f"unknown epoch unit {unit!r}")


def event_seconds(value: Column) -> Column:
    """Epoch seconds of a timestamp given in seconds or in milliseconds; null if it looks like neither."""
    return (F.when((value >= 10**9) & (value < 10**11), value)
            .when((value >= 10**12) & (value < 10**14), F.floor(value / 1000)))


def hour_of_seconds(seconds: Column) -> Column:
    """Start of the UTC hour holding the epoch second, as a timestamp."""
    return F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS),
                  seconds_to_timestamp(F.floor(seconds / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR))


def day_of_seconds(seconds: Column) -> Column:
    """UTC date of the epoch second."""
    return F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS),
                  F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int")))


def floor_to_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros_per_hour = _SECONDS_PER_HOUR * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros_per_hour) * micros_per_hour)


def floor_to_minute(ts: Column) -> Column:
    """A timestamp truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 60_000_000) * 60_000_000)


def epoch_millis_floor(ts: Column) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")
