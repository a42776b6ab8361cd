"""Profile feed payload fields to detect schema drift and stale load schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import epoch_ms_to_date
from gavelworks.functions.json_values import json_type, members, parse_object
from gavelworks.operators.reuse import materialise
from gavelworks.plans.exports.feeds import FEEDS, read_feed_records


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count valid payloads by feed, field and JSON type, with first and last seen dates."""
    # Count each valid payload once, at its first field or at the null row of an empty object,
    # so that a single parsing pass also yields the total per feed.
    is_payload_start = F.col("valid") & (F.coalesce("place", F.lit(0)) == 0)
    field_stats = materialise(
        records.withColumn("members", members(parse_object("properties")))
        .select("feed", "time_ms", "members", F.isnotnull("members").alias("valid"))
        .select("*", F.posexplode_outer("members").alias("place", "member", "value"))
        .groupBy("feed", "member", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_payload_start).alias("opened"),
            epoch_ms_to_date(F.min("time_ms")).alias("first_date"),
            epoch_ms_to_date(F.max("time_ms")).alias("last_date"),
        )
    )
    feed_totals = field_stats.groupBy("feed").agg(F.sum("opened").alias("payloads"))
    share = (F.col("records") / F.col("payloads")).alias("share")
    return (
        field_stats.dropna(subset=["member"])
        .join(feed_totals, "feed")
        .select(
            "feed", "member", "json_type", "records", share, "first_date", "last_date"
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in both feeds' JSON payloads."""
    return profile_payload_fields(read_feed_records(spark, data_dir, FEEDS))
