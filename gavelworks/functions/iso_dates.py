"""ISO-8601 parsing for extended (``2018-12-10T10:00``) and basic (``20181210T1000``) formats.

Spark's casts reject the basic format and accept padded or partial strings, so the format is
validated first and the components are then extracted by position. Invalid input returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavelworks.functions import ColumnOrName, as_column
from gavelworks.functions.clock import (
    SECOND_US,
    add_micros,
    wall_clock_to_utc_timestamp,
)

_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_DATE = rf"{_YEAR}(?:-\d\d-\d\d|\d\d\d\d)"
_TIME = rf"{_HOUR}(?:(?<colon>:?){_MINUTE_OR_SECOND}(?:\k<colon>{_MINUTE_OR_SECOND}(?:[.,]\d+)?)?)?"
_OFFSET = rf"(?:Z|[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?)"
_ISO_PATTERN = rf"\A(?:{_DATE}(?:[T ]{_TIME}{_OFFSET}?)?|{_YEAR}(?:-\d\d)?)\z"


def iso_date(text: ColumnOrName) -> Column:
    """Parse the date part, ignoring any time and offset. A missing month or day defaults to 1."""
    text = as_column(text)
    from_basic = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    extended = F.when(text.substr(5, 1).isin("-", ""), text.substr(1, 10)).otherwise(
        from_basic
    )
    return F.when(text.rlike(_ISO_PATTERN), extended.try_cast("date"))


def iso_datetime(text: ColumnOrName, *, add_offset: bool = False) -> Column:
    """Parse an ISO-8601 string as a ``timestamp_ntz`` in UTC, truncated to microseconds.

    ``add_offset`` selects the legacy mode, which adds the offset instead of subtracting it. This is
    incorrect for any non-zero offset and exists for compatibility with tables loaded that way.
    """
    time_us = _parse_time_micros(F.regexp_extract(text, r"[T ]([\d:]+)", 1))
    fraction_us = F.rpad(F.regexp_extract(text, r"[.,](\d+)", 1), 6, "0").try_cast(
        "bigint"
    )
    offset_sign = F.when(as_column(text).contains("+"), 1).otherwise(-1)
    offset_us = offset_sign * _parse_time_micros(
        F.regexp_extract(text, r"[T ][\d:.,]+[+-]([\d:]+)", 1)
    )
    midnight = iso_date(text).cast("timestamp_ntz")
    return add_micros(
        midnight, time_us + fraction_us + (offset_us if add_offset else -offset_us)
    )


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset."""
    return wall_clock_to_utc_timestamp(iso_datetime(text))


def has_time(text: Column) -> Column:
    """Check whether a valid ISO-8601 string has a time component."""
    return text.contains("T") | text.contains(" ")


def has_offset(text: Column) -> Column:
    """Check whether a valid ISO-8601 string ends in a UTC offset, including ``Z``."""
    return text.rlike(r"[T ].*[Z+-]")


def _parse_time_micros(time_text: Column) -> Column:
    """Convert ``hh[[:]mm[[:]ss]]`` to microseconds; return 0 for an empty string."""
    digits = F.rpad(F.replace(time_text, F.lit(":")), 6, "0")
    hours, minutes, seconds = (
        digits.substr(pos, 2).try_cast("bigint") for pos in (1, 3, 5)
    )
    return (hours * 3600 + minutes * 60 + seconds) * SECOND_US
