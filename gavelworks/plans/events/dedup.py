"""Deduplication of events that were resent by their sender or appended twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import epoch_ms_to_date
from gavelworks.plans.exports.feeds import feed_table
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.tables import read_table

# Senders sometimes reuse an insert id, so all four columns are needed to identify an event.
EVENT_KEY = ("insert_id", "distinct_id", "event_name", "event_time_ms")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep each event's earliest processed record and count its occurrences in ``copies``.

    Rows without an insert id are duplicates only if they are identical.
    """
    arrival = F.struct("processed_ms", "properties", "auction_id")
    return (
        events.groupBy(*EVENT_KEY, F.when(F.isnull("insert_id"), arrival))
        .agg(
            F.min(arrival).alias("first"),
            F.count("*").alias("copies"),
            F.max("processed_ms").alias("last_processed_ms"),
        )
        .select(
            *EVENT_KEY,
            "first.processed_ms",
            "first.auction_id",
            "first.properties",
            "copies",
            "last_processed_ms",
        )
    )


def write_clean_events(events: DataFrame, table_path: str) -> DataFrame:
    """Overwrite a date-partitioned table with the deduplicated events and return its rows."""
    table = feed_table(events.sparkSession, table_path)
    deduped = deduplicate_events(events).withColumn(
        "export_date", epoch_ms_to_date("processed_ms")
    )
    table.replace(table.files(), deduped)
    return table.read()


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the event table."""
    events = read_table(spark, data_dir, "app_events")
    return write_clean_events(events, new_job_folder(spark, "event_dedup")).drop(
        "export_date"
    )
