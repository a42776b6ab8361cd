"""Connected components of linked rows, with salting and tiling helpers for skewed groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelworks.llm.lookups import materialise_and_count, materialise_lookup
from gavelworks.operators.components import connected_components
from gavelworks.operators.reuse import materialise

# 4 MB of ids: cheaper to process in one task than a single pass of distributed graph contraction.
ONE_TASK_LINKS = 250_000

# Target number of exact duplicates per salt value when joining deduplication results.
LANE_COPIES = 10_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]`` and return the smallest index in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_link_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in the links (``a``, ``b``) to its ``class``, its component's smallest id.

    The result is a lookup table for joins. It has a broadcast hint only if there are few links.
    """
    links, link_count = materialise_and_count(links.select("a", "b"))
    if link_count <= ONE_TASK_LINKS:
        classes = links.coalesce(1).mapInArrow(
            _find_components_in_memory, "id long, class long"
        )
        return F.broadcast(materialise(classes))
    components = connected_components(links)
    min_ids = components.groupBy("component").agg(F.min("node").alias("class"))
    classes = components.join(min_ids, "component").select(
        F.col("node").alias("id"), "class"
    )
    return materialise(classes)


def with_component(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each row's component as ``class``, defaulting to its own ``id`` if it has no links."""
    return df.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))


def join_dedup_results(
    rows: DataFrame, originals: DataFrame, results: DataFrame
) -> DataFrame:
    """Left join deduplication results on ``digest``; rows without a digest get nulls.

    ``originals`` and ``results`` each have one row per digest, with its number of ``copies``.
    Large duplicate groups are salted (``lane``), and their result is replicated for each salt
    value. Adaptive query execution cannot be relied on for this skew: it measures compressed
    bytes, and identical rows compress to almost nothing.
    """
    num_salts = F.ceil(F.col("copies") / LANE_COPIES)
    hot_keys = materialise_lookup(
        originals.filter(num_salts > 1).select("digest", num_salts.alias("lanes"))
    )
    row_hash = F.xxhash64("id", F.spark_partition_id())
    salt = F.when(F.isnull("digest"), row_hash).otherwise(
        F.zeroifnull(F.pmod(row_hash, "lanes"))
    )
    salted_results = results.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.join(hot_keys, "digest", "left")
        .withColumn("lane", salt)
        .join(salted_results, ["digest", "lane"], "left")
        .drop("lane", "lanes")
    )


def partition_columns(
    row_hash: Column, is_probe: Column, base_parts: Column, probe_parts: Column
) -> dict[str, Column]:
    """Return the columns that hash-partition a group's rows for :func:`replicate_to_tiles`.

    Probe rows need not be compared with each other. They are assigned to the last partitions and
    paired only with the base partitions, which hold all other rows.
    """
    probe_part = F.when(is_probe, base_parts + F.pmod(row_hash, probe_parts))
    return {
        "part": probe_part.otherwise(F.pmod(row_hash, base_parts)),
        "partners": F.when(is_probe, base_parts).otherwise(base_parts + probe_parts),
    }


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) pairing its ``part`` with ``partners``.

    A tile contains at most two partitions, regardless of the group's size.
    """
    return (
        members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
        )
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .drop("partner", "partners")
    )


def _find_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        ids, positions = np.unique(np.hstack(edges), return_inverse=True)
        roots = union_components(np.arange(len(ids)), *positions.reshape(2, -1))
        yield pa.record_batch({"id": ids, "class": ids[roots]})
