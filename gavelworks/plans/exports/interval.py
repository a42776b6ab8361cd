"""Scheduled export of a feed for the two-minute interval starting at the run's execution time."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.plans.exports.feeds import EVENTS, PEOPLE, Feed, TimeRange
from gavelworks.plans.exports.steps import FeedExporter
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.tables import read_table

EXECUTION_TIME = datetime(2018, 12, 10, 0, 0, 28, 123456, tzinfo=UTC)


def export_interval(
    feed: Feed,
    source_df: DataFrame,
    execution_time: datetime,
    staging_dir: str,
    table_path: str,
) -> DataFrame:
    """Export a run's interval and return the loaded rows along with the interval bounds."""
    time_range = TimeRange.of_run(execution_time)
    exporter = FeedExporter(feed, source_df, staging_dir, table_path)
    exporter.run(time_range)
    return exporter.loaded(time_range).select(
        F.lit(time_range.start_ms).cast("bigint").alias("interval_start_ms"),
        F.lit(time_range.end_ms).cast("bigint").alias("interval_end_ms"),
        "*",
    )


def event_interval_export(
    spark: SparkSession, data_dir: str, execution_time: datetime = EXECUTION_TIME
) -> DataFrame:
    """Export the events processed in one two-minute interval, regardless of event time."""
    events_df = read_table(spark, data_dir, EVENTS.source_table)
    job_dir = new_job_folder(spark, "event_interval_export")
    loaded_df = export_interval(
        EVENTS, events_df, execution_time, f"{job_dir}/staging", f"{job_dir}/events"
    )
    return loaded_df.select("interval_start_ms", "interval_end_ms", *events_df.columns)


def people_interval_export(
    spark: SparkSession, data_dir: str, execution_time: datetime = EXECUTION_TIME
) -> DataFrame:
    """Export the profiles updated in one two-minute interval, with zoned timestamp strings."""
    profiles_df = read_table(spark, data_dir, PEOPLE.source_table)
    job_dir = new_job_folder(spark, "people_interval_export")
    loaded_df = export_interval(
        PEOPLE, profiles_df, execution_time, f"{job_dir}/staging", f"{job_dir}/people"
    )
    return loaded_df.select(
        "distinct_id",
        F.col("last_seen_text").alias("last_seen"),
        "properties",
        F.col("time_text").alias("time"),
        "labels",
    )
