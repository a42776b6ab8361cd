"""Weighted PageRank by power iteration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelworks.functions.numbers import sum_if
from gavelworks.operators.joins import broadcast_if_small, lookup_join
from gavelworks.operators.reuse import materialise, materialise_with_metrics


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``out_weight``, ``in_weight`` and ``score`` for each ``node``. Scores sum to 1.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``. Sinks (nodes
    without outgoing edges) distribute their score evenly over all nodes. The L1 error of the
    scores is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edges = materialise(edges)
    is_sink = F.col("out_weight") == 0
    nodes, metrics = materialise_with_metrics(
        _aggregate_node_weights(edges), nodes=F.count("*"), sinks=F.count_if(is_sink)
    )
    num_nodes = metrics["nodes"]
    if not num_nodes:
        return nodes.withColumn("score", F.lit(0.0))

    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    sink_mass = metrics["sinks"] / num_nodes
    # Each iteration multiplies the error by at most ``damping``; convergence is usually far faster.
    for _ in range(math.ceil(math.log(tolerance / 2, damping))):
        base_score = (1 - damping + damping * sink_mass) / num_nodes
        score = base_score + damping * F.col("inflow")
        next_scores = _compute_inflow(edges, scores, num_nodes).withColumn(
            "score", score
        )
        scores, metrics = materialise_with_metrics(
            next_scores,
            change=F.sum(F.abs(F.col("score") - F.col("before"))),
            sunk=sum_if(is_sink, "score"),
        )
        sink_mass = metrics["sunk"]
        if metrics["change"] * damping / (1 - damping) < tolerance:
            break
    return scores.select("node", "out_weight", "in_weight", "score")


def _aggregate_node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.select("source", "weight", F.lit(0))
    incoming = edges.select("target", F.lit(0), "weight")
    return (
        outgoing.union(incoming)
        .toDF("node", "out_weight", "in_weight")
        .groupBy("node")
        .agg(
            F.sum("out_weight").alias("out_weight"),
            F.sum("in_weight").alias("in_weight"),
        )
    )


def _compute_inflow(edges: DataFrame, scores: DataFrame, num_nodes: int) -> DataFrame:
    """Return each node's previous score (``before``) and summed contributions (``inflow``)."""
    rates = scores.filter(F.col("out_weight") > 0).select(
        F.col("node").alias("source"),
        (F.col("score") / F.col("out_weight")).alias("rate"),
    )
    contributions = lookup_join(
        edges, broadcast_if_small(rates, num_nodes), ["source"]
    ).select(
        F.col("target").alias("node"), (F.col("rate") * F.col("weight")).alias("flow")
    )
    nodes = scores.select(
        "node", "out_weight", "in_weight", "score", F.lit(0.0).alias("flow")
    )
    return (
        nodes.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("out_weight").alias("out_weight"),
            F.max("in_weight").alias("in_weight"),
            F.max("score").alias("before"),
            F.sum("flow").alias("inflow"),
        )
    )
