"""Near-duplicate detection for embeddings using a subspace pigeonhole join.

Identical vectors are deduplicated first. For large labels, each block of the rotated vectors is
then range-joined on a grid whose resolution increases with the label's size. A grid replicates
each vector to several cells per block, so smaller labels join all blocks in a single cell.
Oversized cells are split into bounded-size tiles. Each task verifies its candidates locally and
returns only link counts and a spanning forest, so a near-duplicate cluster is never materialised
as a list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.llm.batches import to_padded_matrix, to_struct_array, sliced_udf
from gavelworks.llm.links import (
    replicate_to_tiles,
    find_link_components,
    union_components,
    partition_columns,
    with_component,
    join_dedup_results,
)
from gavelworks.llm.lookups import hash_key, materialise_lookup
from gavelworks.llm.pigeonhole import PigeonholeSearch
from gavelworks.llm.tables import read_corpus
from gavelworks.llm.vectors import is_finite
from gavelworks.operators.reuse import materialise

CELL_ROWS = 4096

# Up to this label size, tiling replicates each vector at most 32 times, fewer than a grid would.
GRIDLESS_ROWS = 64 * CELL_ROWS


def near_duplicate_vectors(
    embeddings: DataFrame,
    search: PigeonholeSearch = PigeonholeSearch(),
    cell_rows: int = CELL_ROWS,
    gridless_rows: int = GRIDLESS_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, and their
    double-precision cosine similarity is at least the search threshold. No such pair is missed.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and that row is marked
    ``kept``. A row has no links if its id or label is null, or if its vector is null, empty, all
    zeros or has a non-finite value. Duplicate rows link to each other. Other columns are ignored.
    ``cell_rows`` and ``gridless_rows`` affect only the execution plan.
    """
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    hashed = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, digest).alias("digest"),
        "label",
        "embedding",
    )
    unique_vectors = materialise(
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(F.struct("id", "label", "embedding")).alias("first"),
            F.count("id").alias("n"),
        )
        .select("digest", "first.*", F.col("n").alias("copies"))
    )
    cell_assignments = _assign_cells(unique_vectors, search, cell_rows, gridless_rows)
    tile_links = materialise(_links_by_tile(cell_assignments, search, cell_rows))
    forest = tile_links.select(F.col("id").alias("a"), F.col("root").alias("b")).filter(
        "a != b"
    )
    link_counts = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    dedup_results = (
        with_component(unique_vectors, find_link_components(forest.distinct()))
        .join(link_counts, "id", "left")
        .select("digest", "copies", "class", n_links.alias("n_links"))
    )
    component_id = F.coalesce("class", "id")
    return join_dedup_results(
        hashed.select("id", "digest"), unique_vectors, dedup_results
    ).select(
        F.col("id").alias("vec_id"),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by linking pairs with cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def _assign_cells(
    unique_vectors: DataFrame,
    search: PigeonholeSearch,
    cell_rows: int,
    gridless_rows: int,
) -> DataFrame:
    """Emit a row per vector, ``block`` and ``cell``, with ``at_home`` false for replicas."""

    def compute_cells(batch: pa.StructArray) -> pa.ListArray:
        vectors, depths = batch.flatten()
        group_keys = np.column_stack([pc.list_value_length(vectors), depths])
        assignments = []
        for group_key in np.unique(group_keys, axis=0):
            group_rows = np.flatnonzero((group_keys == group_key).all(axis=1))
            cells = search.cells(
                to_padded_matrix(vectors.take(group_rows)), depth=int(group_key[1])
            )
            assignments += [
                (group_rows[row], *cell_fields) for row, *cell_fields in cells
            ]
        row, block, cell, at_home = map(np.concatenate, zip(*assignments))
        order = np.argsort(row, kind="stable")
        offsets = np.searchsorted(row[order], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        fields = to_struct_array(block=block, cell=cell, at_home=at_home)
        return pa.ListArray.from_arrays(offsets, fields.take(order))

    # Each additional grid dimension halves the large cells.
    depth = F.least(
        F.ceil(F.log2(F.col("count") / cell_rows)), F.lit(search.block_dims)
    )
    depth = F.when(F.col("count") > max(gridless_rows, cell_rows), depth).otherwise(0)
    keyed = unique_vectors.drop("digest").withColumn("label_key", hash_key("label"))
    label_counts = keyed.groupBy("label_key").count().filter(F.col("count") > 1)
    label_depths = label_counts.select("label_key", depth.alias("depth"))
    cells_udf = sliced_udf(
        compute_cells,
        "array<struct<block: int, cell: bigint, at_home: boolean>>",
        1 << 16,
    )
    return keyed.join(materialise_lookup(label_depths), "label_key").select(
        "id",
        "label",
        "embedding",
        "copies",
        F.inline(cells_udf(F.struct("embedding", "depth"))),
    )


def _links_by_tile(
    cell_assignments: DataFrame, search: PigeonholeSearch, cell_rows: int
) -> DataFrame:
    """Return each linked vector's ``links`` count and spanning tree ``root`` per tile."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        ids, copies, at_home, part = (
            tile[name].to_numpy() for name in ("id", "copies", "at_home", "part")
        )
        block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        is_left = None if low == high else part == low
        for left, right in search.links(
            to_padded_matrix(tile["embedding"]), block, at_home, is_left
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_components(roots, left, right)
        return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
            link_counts > 0
        )

    keyed = cell_assignments.withColumn("cell_key", hash_key("label", "cell"))
    is_replica = ~F.col("at_home")
    rows_per_part = 2 * cell_rows
    oversized_cells = (
        keyed.groupBy("cell_key")
        .agg(
            F.count_if("at_home").alias("homes"),
            F.count_if(is_replica).alias("visitors"),
        )
        .filter(F.col("homes") + F.col("visitors") > rows_per_part)
    )
    home_parts = F.greatest(F.ceil(F.col("homes") / rows_per_part), F.lit(1)).cast(
        "int"
    )
    replica_parts = F.zeroifnull(F.ceil(F.col("visitors") / rows_per_part)).cast("int")
    # Replicas are compared with each other in their home cells, so oversized cells partition
    # them separately.
    part_cols = partition_columns(
        F.hash("id"), is_replica & (replica_parts > 0), home_parts, replica_parts
    )
    partitioned = keyed.join(
        materialise_lookup(oversized_cells), "cell_key", "left"
    ).withColumns(part_cols)
    return (
        replicate_to_tiles(partitioned.drop(*oversized_cells.columns))
        .groupBy("label", "block", "cell", "low", "high")
        .applyInArrow(find_tile_links, "id long, links long, root long")
    )
