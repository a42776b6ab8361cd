"""Shared k-means configuration for the models."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans


def k_means(num_clusters: int, prediction_col: str, seed: int = 0) -> KMeans:
    """Build an estimator that clusters roughly unit-scale ``features`` into ``prediction_col``."""
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    return KMeans(
        k=num_clusters, seed=seed, tol=0.02, solver="row", predictionCol=prediction_col
    )
