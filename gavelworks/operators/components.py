"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration maps every node to the one with the lowest hash among itself and its
neighbours, then relabels the edges. The graph shrinks by a constant factor each time regardless of
its shape, so the number of iterations is logarithmic and all but the first few are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise
from gavelworks.sources import files
from gavelworks.sources.writing import write_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` that has an edge to another node.

    ``edges`` has columns ``a`` and ``b``; direction and duplicates are ignored. Each component is
    identified by an arbitrary member node.
    """
    spark = edges.sparkSession
    # Write each iteration to Parquet. A checkpoint would retain the plan's size estimate, which the
    # joins cube on every iteration, until planning takes longer than execution.
    scratch_dir = files.create_unique_folder(
        spark, files.new_job_folder(spark, "components")
    )
    mappings: list[DataFrame] = []
    while write_and_count(
        _simplify_edges(edges), f"{scratch_dir}/{len(mappings)}", "parquet"
    ):
        edges = spark.read.schema(edges.schema).parquet(
            f"{scratch_dir}/{len(mappings)}"
        )
        mappings.append(materialise(_contraction_targets(edges, seed=len(mappings))))
        edges = _moved(_moved(edges, mappings[-1], "a"), mappings[-1], "b")

    labels = mappings.pop() if mappings else edges.limit(0).toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialise(_moved(mapping, labels, "component"))
    files.remove_if_owned(spark, scratch_dir)
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its contraction target. Map-side aggregation reduces high-degree nodes."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.least(*hashed_endpoints).alias("lowest"),
            F.explode(F.array("a", "b")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _moved(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_moved"), [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
