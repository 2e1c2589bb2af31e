"""Time text of trip records: validation, wall-clock value and instant.

Accepted text is ``YYYY-MM-DD``, optionally followed by ``T`` or a space and
``hh:mm``, optional ``:ss`` with an optional fraction, and an optional ``Z`` or
``+hh:mm``/``-hh:mm`` offset. The stored value is the written wall-clock time
with the offset dropped; comparisons use the instant, the wall-clock time minus
the offset.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PART = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PART = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?+)?+"
OFFSET_PART = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def has_offset(text: Column) -> Column:
    """Whether text of the accepted shape ends with an offset."""
    return text.endswith("Z") | ((F.length(text) > 16) & F.substring(text, -6, 1).isin("+", "-"))


def plain_time(text: Column) -> Column:
    """Struct ``(wall, instant)`` of text of the accepted shape without an offset; null when the date or clock does not exist."""
    wall = text.try_cast("timestamp_ntz")
    return F.struct(wall.alias("wall"), wall.alias("instant"))


def parse_time(text: Column) -> Column:
    """Struct ``(wall, instant)`` of text of the accepted shape with an offset, which is read by position.

    Both are null when the date or clock does not exist or the offset lies outside -23:59..+23:59.
    """
    zulu = text.endswith("Z")
    hours = F.substring(text, -5, 2).try_cast("int")
    minutes = F.substring(text, -2, 2).try_cast("int")
    east = F.when(zulu, 0).otherwise(F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1) * (hours * 60 + minutes))
    wall_text = F.left(text, F.length(text) - F.when(zulu, 1).otherwise(6))
    wall = F.when(zulu | ((hours <= 23) & (minutes <= 59)), wall_text.try_cast("timestamp_ntz"))
    return F.struct(wall.alias("wall"), F.timestamp_add("MINUTE", -east, wall).alias("instant"))


def microseconds_between(start: Column, end: Column) -> Column:
    """``end - start`` of two wall-clock times as a long.

    The times are subtracted as they are. ``timestamp_diff`` would read them in the session's time zone first,
    where a clock change may lie between them.
    """
    return ((end - start).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return microseconds_between(start, end) / F.lit(1e6)


def whole_minute_hours(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero, divided by 60."""
    micros = microseconds_between(start, end)
    return (micros - micros % 60_000_000) / F.lit(3.6e9)


def day_start(ts: Column) -> Column:
    """Midnight of a wall-clock timestamp's day, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of a wall-clock timestamp's hour, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))
