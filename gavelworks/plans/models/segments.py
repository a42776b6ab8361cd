"""Seller segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.numbers import flag
from gavelworks.operators.clusters import k_means
from gavelworks.operators.reuse import materialise_with_metrics
from gavelworks.sources.tables import read_table

NUM_SEGMENTS = 4
MIN_LISTINGS = 5

# Retry k-means with a different seed if a cluster is empty or the fraction of unexplained variance
# exceeds this threshold.
_FIT_THRESHOLD = 0.65
_MAX_INITIALISATIONS = 4


def build_seller_profiles(
    auctions: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Compute each seller's listing count and sell-through, green-light and arbitration rates.

    Sellers with fewer than ``min_listings`` listings are excluded.
    """
    return (
        auctions.dropna(subset=["dealer_id"])
        .groupBy("dealer_id")
        .agg(
            F.count("*").alias("listed"),
            F.avg(flag("sold")).alias("sold_share"),
            F.avg(flag("green_light")).alias("green_share"),
            F.avg(flag(F.isnotnull("arbitration_id"))).alias("arbitration_share"),
        )
        .filter(F.col("listed") >= min_listings)
    )


def segment_sellers(auctions: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each seller profile a ``segment`` using k-means on standardised features."""
    features = [
        *map(F.col, ("sold_share", "green_share", "arbitration_share")),
        F.log("listed"),
    ]
    profiles, metrics = materialise_with_metrics(
        build_seller_profiles(auctions),
        sellers=F.count("*"),
        **{f"mean_{i}": F.avg(feature) for i, feature in enumerate(features)},
        **{f"spread_{i}": F.stddev_pop(feature) for i, feature in enumerate(features)},
    )
    scaled_features: list[Column] = [
        (feature - metrics[f"mean_{i}"]) / metrics[f"spread_{i}"]
        for i, feature in enumerate(features)
        if metrics[f"spread_{i}"]
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_best_kmeans(
        features_df,
        num_segments,
        total_spread=metrics["sellers"] * len(scaled_features),
    )
    return model.transform(features_df).drop("features")


def _fit_best_kmeans(
    features_df: DataFrame, num_segments: int, total_spread: float
) -> KMeansModel:
    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        return (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost / total_spread,
        )

    models = []
    for seed in range(_MAX_INITIALISATIONS):
        models.append(k_means(num_segments, "segment", seed).fit(features_df))
        if compute_loss(models[-1]) <= (0, _FIT_THRESHOLD):
            break
    return min(models, key=compute_loss)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments by volume and behaviour."""
    return segment_sellers(read_table(spark, data_dir, "auctions"))
