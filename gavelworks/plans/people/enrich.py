"""Point-in-time enrichment of events with the sender's profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import HOUR_MS
from gavelworks.functions.json_values import parse_object
from gavelworks.operators.asof import asof_join_backward
from gavelworks.operators.reuse import materialise
from gavelworks.plans.people.snapshots import snapshots, extract_tracked_properties
from gavelworks.sources.tables import read_tables


def with_profile(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the timestamp, plan and region of the sender's latest profile as of ``processed_ms``."""
    profile = F.struct(
        F.col("time_ms").alias("profile_time_ms"),
        *extract_tracked_properties("document"),
    )
    candidates = materialise(
        snapshots(profiles)
        .withColumn("document", parse_object("properties"))
        .select("distinct_id", F.col("time_ms").alias("time"), profile.alias("match"))
    )
    matched = asof_join_backward(
        events, F.col("processed_ms"), candidates, ["distinct_id"], HOUR_MS
    )
    return matched.select(*events.columns, "match.*")


def events_with_profile_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the sender's profile as of the event's processing time."""
    events, profiles = read_tables(spark, data_dir, "app_events", "people_profiles")
    return with_profile(
        events.select("insert_id", "distinct_id", "event_name", "processed_ms"),
        profiles,
    )
