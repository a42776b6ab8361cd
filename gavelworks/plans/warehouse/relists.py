"""Outcomes of unwound vehicles relisted by the house dealer.

Placeholder VINs cause heavy key skew, so a vehicle's auctions are never self-joined on VIN or
collected into one partition. They are processed chronologically in time buckets instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.clock import MINUTE_US, whole_seconds_between
from gavelworks.functions.numbers import is_true
from gavelworks.operators.asof import asof_join_forward
from gavelworks.operators.extremes import first_per_key
from gavelworks.operators.ordered import (
    with_last_known,
    with_neighbours,
    with_running_total,
)
from gavelworks.operators.reuse import materialise
from gavelworks.plans.warehouse.resolutions import HOUSE_DEALER, get_first_unwinds
from gavelworks.sources.tables import read_table, read_tables

_LISTING_COLUMNS = ("id", "end_time", "sold", "unwound")


def _get_house_listings(auctions: DataFrame, house_dealer: int) -> DataFrame:
    listings = auctions.filter(F.col("dealer_id") == house_dealer).dropna(
        subset=["vin", "end_time"]
    )
    return listings.select(
        "vin", F.unix_micros("end_time").alias("time"), *_LISTING_COLUMNS
    )


def find_first_relists(
    auctions: DataFrame, statuses: DataFrame, house_dealer: int = HOUSE_DEALER
) -> DataFrame:
    """Match each unwound auction to its VIN's first other house auction ending after the unwind."""
    # An unwound house auction can match itself, in which case the next listing is used. Only the
    # first two listings per VIN and end time can therefore be selected.
    row_number = F.row_number().over(Window.partitionBy("vin", "time").orderBy("id"))
    listings = _get_house_listings(auctions, house_dealer).withColumn(
        "place", row_number
    )
    eligible = listings.filter("place <= 2")
    linked = with_neighbours(
        eligible, ["vin"], ["time", "id"], MINUTE_US, _LISTING_COLUMNS
    )
    match = F.struct(F.struct(*_LISTING_COLUMNS).alias("first"), "next")
    candidates = materialise(
        linked.filter("place = 1").select("vin", "time", match.alias("match"))
    )

    auction_vins = auctions.select(F.col("id").alias("auction_id"), "vin")
    unwinds = get_first_unwinds(statuses).select("auction_id", "unwound_at")
    unwound = materialise(unwinds.join(auction_vins, "auction_id"))
    matched = asof_join_forward(
        unwound, F.unix_micros("unwound_at"), candidates, ["vin"], MINUTE_US
    )
    is_self_match = F.col("match.first.id") == F.col("auction_id")
    relist = F.when(is_self_match, F.col("match.next")).otherwise(F.col("match.first"))
    return matched.select(
        "auction_id",
        "unwound_at",
        relist["id"].alias("relist_auction_id"),
        relist["end_time"].alias("relist_at"),
        relist["sold"].alias("relist_sold"),
        whole_seconds_between("unwound_at", relist["end_time"]).alias("wait_seconds"),
    )


def resolve_chain_outcomes(
    auctions: DataFrame, house_dealer: int = HOUSE_DEALER
) -> DataFrame:
    """Return the final auction and outcome of each unwound auction's relist chain."""
    unwound = auctions.filter("unwound").select("vin", *_LISTING_COLUMNS)
    chain_ends = materialise(
        _find_chain_ends(_get_house_listings(auctions, house_dealer))
    )
    matched = asof_join_forward(
        unwound, F.unix_micros("end_time"), chain_ends, ["vin"], MINUTE_US
    )
    final_listing = F.coalesce("match.final", F.struct(*_LISTING_COLUMNS))
    outcome = (
        F.when(final_listing["unwound"], "awaiting_relist")
        .when(final_listing["sold"], "resold")
        .otherwise("unsold")
    )
    return matched.select(
        F.col("id").alias("auction_id"),
        final_listing["id"].alias("final_auction_id"),
        F.coalesce("match.relists", F.lit(0)).cast("int").alias("relists"),
        outcome.alias("outcome"),
        whole_seconds_between("end_time", final_listing["end_time"]).alias(
            "elapsed_seconds"
        ),
    )


def _find_chain_ends(listings: DataFrame) -> DataFrame:
    """Return the ``final`` listing and number of ``relists`` for a chain starting at each listing.

    A chain follows a vehicle's listings in time order and ends at the first that is not unwound,
    or at the last. A running count and a forward fill, both in reverse time order, locate the end
    without iteration, regardless of chain length.
    """
    deduped = first_per_key(listings, ["vin", "time"], ["id"]).withColumn(
        "back", -F.col("time")
    )
    ranked = materialise(
        with_running_total(deduped, ["vin"], "back", MINUTE_US, F.lit(1), "to_go")
    )
    is_chain_end = ~is_true("unwound") | (F.col("to_go") == 1)
    chain_end = F.when(
        is_chain_end, F.struct(F.struct(*_LISTING_COLUMNS).alias("final"), "to_go")
    )
    relist_count = F.col("to_go") - F.col("stop.to_go") + 1
    return with_last_known(
        ranked, ["vin"], "back", MINUTE_US, chain_end, "stop"
    ).select(
        "vin",
        "time",
        F.struct("stop.final", relist_count.alias("relists")).alias("match"),
    )


def relist_after_unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unwound sale to the first house relist after the unwind."""
    return find_first_relists(
        *read_tables(spark, data_dir, "auctions", "auction_status")
    )


def relist_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each unwound sale through all house relists to the vehicle's final outcome."""
    return resolve_chain_outcomes(read_table(spark, data_dir, "auctions"))
