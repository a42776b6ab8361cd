"""Daily view-bid-checkout conversion funnel and per-auction engagement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import (
    DAY_MS,
    SECOND_MS,
    epoch_ms_to_date,
    event_timestamp,
)
from gavelworks.functions.json_values import as_number, member, parse_object
from gavelworks.functions.text import non_empty
from gavelworks.operators.joins import lookup_join, union_all
from gavelworks.operators.reuse import materialise
from gavelworks.sources.tables import read_table, read_tables

JOURNEY_KEY = ("distinct_id", "auction_id")
VIEW = "view_auction"
WATCH = "watch"
BID = "place_bid"
CHECKOUT = "checkout"


def daily_funnel(events: DataFrame, window_ms: int = DAY_MS) -> DataFrame:
    """Count journeys that reach a bid and then a checkout within ``window_ms``, by first view date.

    A journey is a (sender, auction) pair. Each step is aggregated to one row per journey before the
    next step is joined, which avoids a many-to-many join between a journey's events.
    """
    event_time = F.col("event_time_ms")
    deadline = F.col("viewed_ms") + window_ms

    def get_step_events(name: str) -> DataFrame:
        step_events = events.filter(
            (F.col("event_name") == name) & non_empty("distinct_id")
        )
        return step_events.select(*JOURNEY_KEY, event_time).dropna()

    first_views = (
        get_step_events(VIEW)
        .groupBy(*JOURNEY_KEY)
        .agg(F.min(event_time).alias("viewed_ms"))
    )
    first_bids = materialise(
        lookup_join(get_step_events(BID).distinct(), first_views, JOURNEY_KEY)
        .filter(event_time.between(F.col("viewed_ms"), deadline))
        .groupBy(*JOURNEY_KEY, "viewed_ms")
        .agg(F.min(event_time).alias("bid_ms"))
    )
    checked_out = (
        lookup_join(get_step_events(CHECKOUT).distinct(), first_bids, JOURNEY_KEY)
        .filter(event_time.between(F.col("bid_ms"), deadline))
        .select(*JOURNEY_KEY, "viewed_ms")
        .distinct()
    )
    funnel_steps = union_all(
        journeys.select(
            F.lit(name).alias("step"), "viewed_ms", time_to_bid.alias("wait_ms")
        )
        for name, journeys, time_to_bid in (
            (VIEW, first_views, F.lit(None)),
            (BID, first_bids, F.col("bid_ms") - F.col("viewed_ms")),
            (CHECKOUT, checked_out, F.lit(None)),
        )
    )
    views, bids, checkouts = (
        F.count_if(F.col("step") == name) for name in (VIEW, BID, CHECKOUT)
    )
    return funnel_steps.groupBy(epoch_ms_to_date("viewed_ms").alias("view_date")).agg(
        views.alias("viewed"),
        bids.alias("bid"),
        checkouts.alias("checked_out"),
        (bids / views).alias("bid_rate"),
        (F.avg("wait_ms") / SECOND_MS).alias("mean_seconds_to_bid"),
    )


def compute_engagement(events: DataFrame, auctions: DataFrame) -> DataFrame:
    """Aggregate deduplicated app events for each auction, up to its end time."""
    auction_lookup = auctions.select(
        F.col("id").alias("auction_id"), "dealer_id", "sold", "end_time"
    )
    name = F.col("event_name")
    amount = F.when(name == BID, as_number(member("document", "amount")))
    # Deduplicate on a hash of the payload to avoid shuffling its full text.
    digest = F.unhex(F.sha2("properties", 256)).alias("digest")
    unique_events = (
        events.dropna(subset=["auction_id"])
        .withColumn("document", F.when(name == BID, parse_object("properties")))
        .select(
            *JOURNEY_KEY,
            name,
            "insert_id",
            "event_time_ms",
            digest,
            amount.alias("amount"),
        )
        .distinct()
        .select(*JOURNEY_KEY, name, event_timestamp().alias("event_at"), "amount")
    )
    auction_columns = ["auction_id", "dealer_id", "sold"]
    per_visitor = (
        lookup_join(unique_events, auction_lookup, ["auction_id"])
        .filter(F.col("event_at") <= F.col("end_time"))
        .groupBy(*auction_columns, "distinct_id")
        .agg(
            F.count_if(name == VIEW).alias("views"),
            F.count_if(name == WATCH).alias("watches"),
            F.count_if(name == BID).alias("bids"),
            F.max("amount").alias("top_bid"),
        )
    )
    return per_visitor.groupBy(*auction_columns).agg(
        *(F.sum(metric).alias(metric) for metric in ("views", "watches", "bids")),
        F.count_if(non_empty("distinct_id")).alias("visitors"),
        F.count_if(non_empty("distinct_id") & (F.col("bids") > 0)).alias("bidders"),
        F.max("top_bid").alias("top_bid"),
    )


def bid_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily conversion from auction view to bid to checkout."""
    return daily_funnel(read_table(spark, data_dir, "app_events"))


def auction_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views, watches and bids that each auction received before it ended."""
    return compute_engagement(*read_tables(spark, data_dir, "app_events", "auctions"))
