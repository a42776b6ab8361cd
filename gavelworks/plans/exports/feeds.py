"""Definitions of the two analytics feeds: time slicing, staging format and timestamp parsing.

Events reach the analytics service up to five days late, so slices are based on the service's
processing time. Every record therefore belongs to exactly one slice, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    SLICE_MS,
    epoch_ms_to_date,
    event_timestamp,
    slice_start,
    zoned_text,
    parse_zoned_timestamp,
)
from gavelworks.functions.json_values import compact
from gavelworks.operators.joins import union_all
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_ms(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive values as UTC, not local time."""
    return (moment.replace(tzinfo=moment.tzinfo or UTC) - _EPOCH) // timedelta(
        milliseconds=1
    )


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range ``[start_ms, end_ms)``. A bound of None means unbounded."""

    start_ms: int | None = None
    end_ms: int | None = None

    @classmethod
    def of_run(cls, execution_time: datetime) -> TimeRange:
        """Return the two-minute interval starting at ``execution_time`` truncated to the minute."""
        start_ms = epoch_ms(execution_time) // MINUTE_MS * MINUTE_MS
        return cls(start_ms, start_ms + SLICE_MS)

    def holds(self, time_col: str) -> Column:
        """Build a predicate for rows whose ``time_col`` is in the range. Nulls never match."""
        in_range = F.isnotnull(time_col)
        if self.start_ms is not None:
            in_range &= F.col(time_col) >= self.start_ms
        if self.end_ms is not None:
            in_range &= F.col(time_col) < self.end_ms
        return in_range

    def require_whole_slices(self) -> None:
        """Raise ``ValueError`` if either bound is not aligned to a slice boundary."""
        if any(bound and bound % SLICE_MS for bound in (self.start_ms, self.end_ms)):
            raise ValueError(f"{self} does not start and end between slices")

    def touches(self, day: date) -> bool:
        """Return whether the range overlaps the given UTC day."""
        day_start_ms = (day - _EPOCH.date()).days * DAY_MS
        after_start = self.start_ms is None or self.start_ms < day_start_ms + DAY_MS
        return after_start and (self.end_ms is None or day_start_ms < self.end_ms)


ALL_TIME = TimeRange()


@dataclass(frozen=True)
class Feed:
    """An analytics feed, sliced on the time column named by ``clock``.

    ``formatted`` formats source rows for staging, and ``typed`` parses their timestamps on load.
    """

    name: str
    source_table: str
    clock: str
    schema_file: str
    formatted: Callable[[DataFrame], DataFrame]
    typed: Callable[[DataFrame], DataFrame]

    def lines(
        self, source_df: DataFrame, time_range: TimeRange = ALL_TIME
    ) -> DataFrame:
        """Return the records in a time range, formatted for staging."""
        formatted_df = self.formatted(source_df.filter(time_range.holds(self.clock)))
        return formatted_df.select(slice_start(self.clock).alias("slice_start_ms"), "*")

    def table_rows(self, lines: DataFrame) -> DataFrame:
        """Convert staged records to the warehouse table's schema."""
        return with_export_date(self.typed(lines))

    def staging_name(self, time_range: TimeRange) -> str:
        """Build a range's staging name from its UTC date, the feed name and its start time."""
        if time_range.start_ms is None:
            return f"data/{self.name}_history"
        day = _EPOCH + timedelta(milliseconds=time_range.start_ms)
        return f"data/{day:%Y%m%d}-{self.name}_interval-{time_range.start_ms}"

    def slice_name(self) -> Column:
        """Return :meth:`staging_name` as a column, for the slice starting at ``slice_start_ms``."""
        day = F.replace(epoch_ms_to_date("slice_start_ms").cast("string"), F.lit("-"))
        return F.format_string(
            f"data/%s-{self.name}_interval-%d", day, "slice_start_ms"
        )


def with_export_date(lines: DataFrame) -> DataFrame:
    """Prepend an ``export_date`` column with the UTC date of each record's slice."""
    return lines.select(epoch_ms_to_date("slice_start_ms").alias("export_date"), "*")


def feed_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a feed's warehouse table, partitioned by export date."""
    return StoredTable(spark, path, ("export_date",))


def day_partition_dirs(table: StoredTable, time_range: TimeRange) -> list[str]:
    """List a feed table's daily partition directories that overlap a time range."""
    partition_dates = {
        path: date.fromisoformat(path.rpartition("=")[2]) for path in table.partitions()
    }
    return [path for path, day in partition_dates.items() if time_range.touches(day)]


def read_feed_records(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed]
) -> DataFrame:
    """Read and union the feeds as ``feed``, ``time_ms`` (used for slicing) and ``properties``."""
    return union_all(
        read_table(spark, data_dir, feed.source_table).select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.clock).alias("time_ms"),
            "properties",
        )
        for feed in feeds
    )


def _identity(events: DataFrame) -> DataFrame:
    return events


def _parse_event_timestamps(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "event_at": event_timestamp(),
            "processed_at": F.timestamp_millis("processed_ms"),
        }
    )


def _format_people(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "distinct_id",
        zoned_text("last_seen_ms").alias("last_seen"),
        compact("properties").alias("properties"),
        zoned_text("time_ms").alias("time"),
        "labels",
        "time_ms",
    )


def _parse_people_timestamps(lines: DataFrame) -> DataFrame:
    renamed_df = lines.withColumnsRenamed(
        {"last_seen": "last_seen_text", "time": "time_text"}
    )
    return renamed_df.withColumns(
        {
            "last_seen": parse_zoned_timestamp("last_seen_text"),
            "time": parse_zoned_timestamp("time_text"),
        }
    )


EVENTS = Feed(
    "events",
    "app_events",
    "processed_ms",
    "events.json",
    _identity,
    _parse_event_timestamps,
)
PEOPLE = Feed(
    "people",
    "people_profiles",
    "time_ms",
    "people.json",
    _format_people,
    _parse_people_timestamps,
)
FEEDS = (EVENTS, PEOPLE)
