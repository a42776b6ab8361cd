"""Listing history per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import local_date
from gavelworks.sources.tables import read_table


def build_listing_history(auctions: DataFrame) -> DataFrame:
    """Build one history row per trimmed, upper-cased VIN, excluding empty and all-zero VINs.

    Listings are sorted and pre-aggregated per vehicle and day, and sellers use a distributed
    distinct count. The final aggregation collects only the auction ids needed in the output.
    """
    normalised_vin = F.upper(F.trim("vin"))
    listing = F.struct("end_time", "id")
    is_sold = F.col("sold")
    valid_auctions = auctions.filter(
        F.isnotnull("end_time") & normalised_vin.rlike("[^0]")
    )
    seller_counts = valid_auctions.groupBy(normalised_vin.alias("vehicle")).agg(
        F.count_distinct("dealer_id").alias("sellers")
    )
    daily_stats = (
        valid_auctions.groupBy(
            normalised_vin.alias("vehicle"), local_date("end_time").alias("date")
        )
        .agg(
            F.sort_array(F.collect_list(listing))["id"].alias("ids"),
            F.count_if(is_sold).alias("sales"),
            F.count_if(is_sold & F.col("unwound")).alias("unwinds"),
            F.min(F.when(is_sold, listing)).alias("first_sale"),
        )
        .withColumn("day", F.struct("date", "ids"))
    )
    auction_ids = F.flatten(F.sort_array(F.collect_list("day"))["ids"])
    first_sale = F.min("first_sale")
    summaries = daily_stats.unionByName(seller_counts, allowMissingColumns=True)
    return summaries.groupBy("vehicle").agg(
        auction_ids.alias("auction_ids"),
        F.sum(F.array_size("ids")).alias("listings"),
        F.max("sellers").alias("sellers"),
        F.sum("sales").alias("sales"),
        F.sum("unwinds").alias("unwinds"),
        F.array_position(auction_ids, first_sale["id"])
        .cast("int")
        .alias("attempts_to_sell"),
        F.datediff(local_date(first_sale["end_time"]), F.min("date")).alias(
            "days_to_sell"
        ),
    )


def vehicle_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's listing history: attempts, seller count and days to sell."""
    return build_listing_history(read_table(spark, data_dir, "auctions"))
