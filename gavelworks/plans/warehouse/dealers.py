"""Canonical seller names, resolved from the spelling variants in their listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.text import non_empty
from gavelworks.sources.tables import read_table


def get_canonical_names(auctions: DataFrame) -> DataFrame:
    """Return each seller's most frequent name, breaking ties by the highest auction id.

    Whitespace is normalised first. ``agreement`` is the chosen name's share of named listings.
    """
    normalised_name = F.trim(
        F.regexp_replace("seller_dealership_name", r"[ \t\r\n]+", " ")
    )
    return (
        auctions.dropna(subset=["dealer_id"])
        .groupBy("dealer_id", normalised_name.alias("name"))
        .agg(F.count("*").alias("listings"), F.max("id").alias("last_id"))
        .filter(non_empty("name"))
        .groupBy("dealer_id")
        .agg(
            F.max_by("name", F.struct("listings", "last_id")).alias("dealership_name"),
            F.count("*").alias("spellings"),
            F.sum("listings").alias("named_listings"),
            (F.max("listings") / F.sum("listings")).alias("agreement"),
        )
    )


def seller_usual_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical name per seller, so that grouping by name does not split a dealer."""
    return get_canonical_names(read_table(spark, data_dir, "auctions"))
