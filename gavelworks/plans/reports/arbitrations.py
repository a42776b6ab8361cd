"""Arbitration rates and their cost to the auction house."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import local_date, format_month
from gavelworks.functions.numbers import money_sum
from gavelworks.sources.tables import read_tables

_AMOUNTS = {
    "total_amount": "adj_total_amount",
    "avoidable_amount": "avoidable_adj_amount",
    "goodwill_amount": "goodwill_amount",
}
_OUTCOMES = ("arbitrated", "upheld", "still_open")


def disputes(arbitrations: DataFrame) -> DataFrame:
    """Aggregate outcomes and costs per disputed auction ``id``, after dropping exact duplicates."""
    return (
        arbitrations.distinct()
        .groupBy(F.col("auction_id").alias("id"))
        .agg(
            F.lit(True).alias("arbitrated"),
            F.bool_or("any_valid").alias("upheld"),
            F.bool_or("is_open").alias("still_open"),
            *(F.sum(source_col).alias(name) for name, source_col in _AMOUNTS.items()),
        )
    )


def build_cost_rollup(auctions: DataFrame, arbitrations: DataFrame) -> DataFrame:
    """Aggregate disputes by sale month and green light; 'all' marks subtotals and the grand total."""
    month = F.coalesce(format_month(local_date("end_time")), F.lit("unknown"))
    is_green = F.col("green_light")
    light = F.when(is_green, "green").when(~is_green, "other").otherwise("unknown")
    # Pre-aggregate the sales, because the cube expands each input row into four.
    aggregated = (
        auctions.filter("sold")
        .join(disputes(arbitrations), "id", "left")
        .groupBy(month.alias("sale_month"), light.alias("light"))
        .agg(
            F.count("*").alias("sales"),
            *(F.count_if(outcome).alias(outcome) for outcome in _OUTCOMES),
            *(F.sum(name).alias(name) for name in _AMOUNTS),
        )
    )
    return (
        aggregated.cube("sale_month", "light")
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in ("sales", *_OUTCOMES)),
            (F.sum("arbitrated") / F.sum("sales")).alias("arbitration_rate"),
            *(money_sum(name).alias(name) for name in _AMOUNTS),
        )
        .fillna("all")
    )


def arbitration_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arbitration rate and cost by sale month and green light, with totals."""
    return build_cost_rollup(
        *read_tables(spark, data_dir, "auctions", "auction_arbitrations")
    )
