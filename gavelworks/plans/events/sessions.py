"""Sessionisation of each sender's events with a 30-minute inactivity timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import MINUTE_MS, event_timestamp
from gavelworks.functions.numbers import floor_div
from gavelworks.functions.text import non_empty
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise
from gavelworks.operators.runs import run_blocks
from gavelworks.plans.events.dedup import EVENT_KEY
from gavelworks.sources.tables import read_table

SESSION_GAP_MS = 30 * MINUTE_MS


def sessionise(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per sender and session, counting duplicate events once.

    Events are pre-aggregated into blocks of ``gap_ms``, so a continuously active sender such as a
    kiosk does not have all of its events shuffled to a single task.
    """
    valid_events = events.filter(
        non_empty("distinct_id") & F.isnotnull("event_time_ms")
    )
    event_ms = F.unix_millis(event_timestamp())
    blocks = materialise(
        run_blocks(
            valid_events.select(*EVENT_KEY).distinct().withColumn("at_ms", event_ms),
            ["distinct_id"],
            "at_ms",
            gap_ms,
            events=F.count("*"),
            bids=F.count_if(F.col("event_name") == "place_bid"),
        )
    )
    block_auctions = (
        valid_events.dropna(subset=["auction_id"])
        .select("distinct_id", floor_div(event_ms, gap_ms).alias("block"), "auction_id")
        .distinct()
    )
    session_auctions = (
        lookup_join(block_auctions, blocks, ["distinct_id", "block"])
        .select("distinct_id", "run", "auction_id")
        .distinct()
    )
    return (
        blocks.unionByName(session_auctions, allowMissingColumns=True)
        .groupBy("distinct_id", F.col("run").cast("int").alias("session_no"))
        .agg(
            F.timestamp_millis(F.min("first")).alias("started_at"),
            F.timestamp_millis(F.max("last")).alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("bids").alias("bids"),
            F.count("auction_id").alias("auctions_seen"),
        )
    )


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's events into sessions separated by 30 minutes of inactivity."""
    return sessionise(read_table(spark, data_dir, "app_events"))
