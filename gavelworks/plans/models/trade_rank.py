"""Dealer ranking by PageRank over the buyer-seller trade graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.numbers import is_true
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.pagerank import pagerank
from gavelworks.sources.tables import read_tables


def build_trade_edges(auctions: DataFrame, payments: DataFrame) -> DataFrame:
    """Build edges from buyer (``source``) to seller (``target``), weighted by number of sales.

    Unwound sales and self-loops are excluded.
    """
    sales = auctions.filter(F.col("sold") & ~is_true("unwound")).select(
        F.col("id").alias("auction_id"), F.col("dealer_id").alias("target")
    )
    buyers = payments.select(
        "auction_id", F.col("b_dealer_id").alias("source")
    ).distinct()
    return (
        lookup_join(buyers, sales, ["auction_id"])
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def rank_dealers(auctions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the purchases, sales and PageRank of each dealer in the buyer-to-seller graph."""
    return pagerank(build_trade_edges(auctions, payments)).toDF(
        "dealer_id", "purchases", "sales", "score"
    )


def dealer_trade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dealers by their PageRank in the trade graph."""
    return rank_dealers(*read_tables(spark, data_dir, "auctions", "auction_payments"))
