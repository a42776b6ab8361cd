"""Conversions between the warehouse's three time representations.

* An *instant* is a ``timestamp``.
* A *wall-clock time* is a ``timestamp_ntz``: a local time without a time zone.
* The feeds use *epoch milliseconds*. Processing times are true UTC, while event times are local
  wall-clock times encoded as if they were UTC.

This module avoids casts between ``timestamp`` and other types because they depend on the session
time zone. The results are therefore the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavelworks.functions import ColumnOrName, as_column
from gavelworks.functions.numbers import floor_div, floor_to

LOCAL_ZONE = "America/New_York"
EPOCH_WALL_CLOCK = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

# Feeds are exported in two-minute slices; events can arrive up to five days late.
SLICE_MS = 2 * MINUTE_MS
MAX_DELAY_MS = 5 * DAY_MS


def add_micros(wall_clock: Column, micros: Column) -> Column:
    """Add microseconds to a wall-clock time."""
    return wall_clock + micros * F.expr("INTERVAL '0.000001' SECOND")


def _epoch_micros_to_wall_clock(epoch_micros: Column) -> Column:
    return add_micros(F.expr(EPOCH_WALL_CLOCK), epoch_micros)


def wall_clock_micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds between two wall-clock times, ignoring DST transitions."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return (seconds * SECOND_US).cast("bigint")


def wall_clock_to_utc_timestamp(wall_clock: ColumnOrName) -> Column:
    """Convert a wall-clock time to a timestamp, interpreting it as UTC."""
    return F.timestamp_micros(
        wall_clock_micros_between(F.expr(EPOCH_WALL_CLOCK), wall_clock)
    )


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two timestamps, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), SECOND_US)


def local_time(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``."""
    return _epoch_micros_to_wall_clock(
        F.unix_micros(F.from_utc_timestamp(instant, zone))
    )


def local_date(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_ms_to_date(F.unix_millis(instant))


def epoch_ms_to_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a date without time zone conversion."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def format_month(date: ColumnOrName) -> Column:
    """Format a date's year and month as ``yyyy-MM``."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def slice_start(epoch_ms: ColumnOrName) -> Column:
    """Round epoch milliseconds down to the start of their export slice."""
    return floor_to(epoch_ms, SLICE_MS)


def wall_clock_instant(epoch_ms: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a wall-clock time in ``zone``, encoded as epoch milliseconds, to a timestamp.

    Times in a DST overlap resolve to the earlier instant; times in a DST gap shift forward an hour.
    """
    return F.to_utc_timestamp(F.timestamp_millis(epoch_ms), zone)


def wall_clock_kind(epoch_ms: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Classify a wall-clock time as 'skipped' (DST gap), 'ambiguous' (DST overlap) or 'plain'."""
    instant_ms = F.unix_millis(wall_clock_instant(epoch_ms, zone))

    def matches_wall_clock(utc_ms: Column) -> Column:
        local_ts = F.from_utc_timestamp(F.timestamp_millis(utc_ms), zone)
        return F.unix_millis(local_ts) == as_column(epoch_ms)

    return (
        F.when(~matches_wall_clock(instant_ms), "skipped")
        .when(matches_wall_clock(instant_ms + HOUR_MS), "ambiguous")
        .when(instant_ms.isNotNull(), "plain")
    )


def event_timestamp() -> Column:
    """Return an app event's timestamp according to the client clock."""
    return wall_clock_instant("event_time_ms")


def event_delay_ms() -> Column:
    """Return processing time minus event time in ms; negative if the client clock ran ahead."""
    return F.col("processed_ms") - F.unix_millis(event_timestamp())


def _format_iso_datetime(epoch_ms: ColumnOrName) -> Column:
    datetime_text = _epoch_micros_to_wall_clock(
        floor_to(epoch_ms, SECOND_MS) * 1000
    ).cast("string")
    millis = F.lpad(F.pmod(epoch_ms, F.lit(SECOND_MS)).cast("string"), 3, "0")
    return F.concat(
        F.replace(datetime_text, F.lit(" "), F.lit("T")), F.lit("."), millis
    )


def utc_text(epoch_ms: ColumnOrName) -> Column:
    """Epoch milliseconds as ``2018-12-10T00:00:28.123Z``."""
    return F.concat(_format_iso_datetime(epoch_ms), F.lit("Z"))


def zoned_text(epoch_ms: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """The same digits labelled with a zone: ``2018-12-10T00:00:28.123 America/New_York``."""
    return F.concat(_format_iso_datetime(epoch_ms), F.lit(f" {zone}"))


def parse_zoned_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp using the time zone in the string rather than the session time zone."""
    return as_column(text).cast("timestamp_ltz")
