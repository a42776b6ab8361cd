"""Scorecard for selling dealers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import money_sum
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise
from gavelworks.plans.reports.arbitrations import disputes
from gavelworks.plans.warehouse.titles import aggregate_title_facts
from gavelworks.sources.tables import read_tables


def build_scorecard(
    auctions: DataFrame,
    titles: DataFrame,
    notes: DataFrame,
    payments: DataFrame,
    arbitrations: DataFrame,
) -> DataFrame:
    """Return one row per seller, pre-aggregating sources per auction to avoid double counting."""
    listings = auctions.dropna(subset=["dealer_id"])
    title_problems = aggregate_title_facts(titles, notes).select(
        F.col("auction_id").alias("id"), "title_problem_ever"
    )
    is_sold = F.col("sold")
    id_if_named = F.when(F.isnotnull("seller_dealership_name"), F.col("id"))
    sellers = materialise(
        listings.join(title_problems.filter("title_problem_ever = 1"), "id", "left")
        .join(disputes(arbitrations), "id", "left")
        .groupBy("dealer_id")
        .agg(
            F.max_by("seller_dealership_name", id_if_named).alias("dealership_name"),
            F.count("*").alias("listed"),
            F.count_if(is_sold).alias("sold_units"),
            F.count_if(is_sold & F.col("unwound")).alias("unwound_units"),
            F.count_if(is_sold & F.isnotnull("title_problem_ever")).alias(
                "title_problem_units"
            ),
            money_sum(F.when(is_sold, F.col("total_amount"))).alias("adjustment_total"),
        )
    )
    sales = listings.filter(is_sold).select(
        F.col("id").alias("auction_id"), "dealer_id"
    )
    buyer_counts = (
        lookup_join(
            payments.select("auction_id", "b_dealer_id").distinct(),
            sales,
            ["auction_id"],
        )
        .groupBy("dealer_id")
        .agg(F.count_distinct("b_dealer_id").alias("buyers"))
    )
    ranked = lookup_join(
        sellers.join(buyer_counts, "dealer_id", "left"),
        _rank_sales_counts(sellers),
        ["sold_units"],
    )
    return ranked.select(
        "dealer_id",
        "dealership_name",
        "listed",
        "sold_units",
        (F.col("sold_units") / F.col("listed")).alias("sell_through"),
        "unwound_units",
        "title_problem_units",
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        "adjustment_total",
        "sales_rank",
    )


def _rank_sales_counts(sellers: DataFrame) -> DataFrame:
    """Return the seller rank for each distinct sales count.

    The unpartitioned window stays small: n sales produce at most sqrt(2n) distinct counts to sort.
    """
    rank_window = Window.orderBy(F.desc("sold_units"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    return (
        sellers.groupBy("sold_units")
        .count()
        .select("sold_units", rank.alias("sales_rank"))
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every selling dealer on sales, unwinds, title problems and arbitration cost."""
    table_names = (
        "auctions",
        "vehicle_titles",
        "title_notes",
        "auction_payments",
        "auction_arbitrations",
    )
    return build_scorecard(*read_tables(spark, data_dir, *table_names))
