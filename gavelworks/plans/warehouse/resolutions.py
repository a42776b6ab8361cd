"""The resolutions view: each sale's unwind time and reason, and its first house listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import LOCAL_ZONE, local_time
from gavelworks.operators.extremes import first_per_key
from gavelworks.operators.joins import lookup_join
from gavelworks.sources.tables import read_tables

RESOLUTIONS_VIEW = "resolutions_denorm"

# The dealer id the auction house uses for relists, and the suffix shared by all unwind statuses.
HOUSE_DEALER = 4308
UNWIND_SUFFIX = "unwound"


def get_first_unwinds(statuses: DataFrame) -> DataFrame:
    """Return each auction's first unwind by status id, even if a later entry is backdated."""
    unwinds = statuses.filter(F.col("status_name").endswith(UNWIND_SUFFIX)).select(
        "auction_id",
        F.col("id").alias("status_id"),
        F.col("status_time").alias("unwound_at"),
        F.col("notes").alias("unwound_notes"),
    )
    return first_per_key(
        unwinds.dropna(subset=["auction_id"]), ["auction_id"], ["status_id"]
    )


def build_resolutions(
    auctions: DataFrame,
    statuses: DataFrame,
    house_dealer: int = HOUSE_DEALER,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build one row per unwound auction, including the ``status_id`` of its first unwind.

    ``relist_dt_est`` is the end time of the vehicle's first house auction, which may precede
    the unwind. See :mod:`gavelworks.plans.warehouse.relists` for the relist that follows it.
    """
    auction_vins = auctions.select(F.col("id").alias("auction_id"), "vin")
    unwound = get_first_unwinds(statuses).join(auction_vins, "auction_id")
    return select_resolution_columns(
        with_relist(unwound, auctions, house_dealer, zone), zone
    )


def with_relist(
    df: DataFrame,
    auctions: DataFrame,
    house_dealer: int = HOUSE_DEALER,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Add ``relist_dt_est``, the end time of the VIN's first house auction, and drop ``vin``."""
    house_listings = (
        auctions.filter(F.col("dealer_id") == house_dealer)
        .groupBy("vin")
        .agg(F.min(local_time("end_time", zone)).alias("relist_dt_est"))
    )
    return lookup_join(df, house_listings, ["vin"], "left").drop("vin")


def select_resolution_columns(unwinds: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Select the view's columns and ``status_id`` from first unwinds joined to relist times."""
    return unwinds.select(
        "auction_id",
        local_time("unwound_at", zone).alias("unwound_dt_est"),
        "unwound_notes",
        "relist_dt_est",
        "status_id",
    )


def resolutions_denorm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the resolutions view: each sale's first unwind and first house listing."""
    view = build_resolutions(
        *read_tables(spark, data_dir, "auctions", "auction_status")
    )
    view.drop("status_id").createOrReplaceTempView(RESOLUTIONS_VIEW)
    return spark.table(RESOLUTIONS_VIEW)
