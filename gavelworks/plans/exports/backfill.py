"""Backfills that export any range of a feed's time slices in a single pass.

A backfill writes to the same table as the scheduled exports, so it can fill in missed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavelworks.plans.exports.feeds import ALL_TIME, EVENTS, PEOPLE, Feed, TimeRange
from gavelworks.plans.exports.steps import FeedExporter
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.tables import read_table


def backfill(
    feed: Feed,
    source: DataFrame,
    staging_dir: str,
    table_path: str,
    time_range: TimeRange = ALL_TIME,
) -> DataFrame:
    """Export a slice-aligned time range, overwriting those slices, and return the full table."""
    time_range.require_whole_slices()
    exporter = FeedExporter(feed, source, staging_dir, table_path)
    exporter.run(time_range)
    return exporter.table.read()


def event_export_backfill(
    spark: SparkSession, data_dir: str, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Export the event feed to a date-partitioned table, with event and processing timestamps."""
    events = read_table(spark, data_dir, EVENTS.source_table)
    job_dir = new_job_folder(spark, "event_export_backfill")
    return backfill(
        EVENTS, events, f"{job_dir}/staging", f"{job_dir}/events", time_range
    ).select(
        "export_date",
        "slice_start_ms",
        "insert_id",
        "distinct_id",
        "event_name",
        "event_at",
        "processed_at",
        "auction_id",
        "properties",
    )


def people_export_backfill(
    spark: SparkSession, data_dir: str, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Export the people feed to a date-partitioned table, resolving time zones on load."""
    profiles = read_table(spark, data_dir, PEOPLE.source_table)
    job_dir = new_job_folder(spark, "people_export_backfill")
    return backfill(
        PEOPLE, profiles, f"{job_dir}/staging", f"{job_dir}/people", time_range
    ).select(
        "export_date",
        "slice_start_ms",
        "distinct_id",
        "last_seen",
        "properties",
        "time",
        "labels",
    )
