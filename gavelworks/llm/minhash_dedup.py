"""Near-duplicate document detection using b-bit MinHash.

Exact duplicates are collapsed first. Texts that share an LSH bucket are then linked in two steps,
neither of which materialises all pairs in a bucket:

1. Each text is compared with the most similar of its buckets' pivots (most central members). This
   resolves a near-duplicate cluster of any size with one comparison per member.
2. Buckets that still contain multiple components are searched exhaustively, tile by tile, using
   signatures only. The candidates' texts are then joined in once and compared exactly.

Bucket sizes are not capped, and every link is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.llm.batches import (
    to_padded_matrix,
    readable,
    sliced_udf,
    with_struct_fields,
)
from gavelworks.llm.links import (
    replicate_to_tiles,
    find_link_components,
    partition_columns,
    with_component,
    join_dedup_results,
)
from gavelworks.llm.lookups import materialise_lookup
from gavelworks.llm.minhash_sketch import SKETCH_SCHEMA, MinHash, ShingleSets
from gavelworks.llm.tables import read_corpus
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise, materialise_with_metrics

# Average partition size when splitting a large group: in signatures, or in texts and shingles.
PART_SIGNATURES = 2048
PART_TEXTS = 512
SHINGLES_PER_PARTITION = 500_000


def cluster_near_duplicates(docs: DataFrame, rule: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lower-cased. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and that document is marked ``kept``. Null texts and
    texts without words are never linked. Rows with a null ``doc_id`` are also unlinked and kept.
    Duplicate rows get the same result, while different texts with the same ``doc_id`` each get a
    row and may have different results. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), readable("text").alias("text")
    )
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sketch = sliced_udf(rule.sketch, SKETCH_SCHEMA)("text")
    sketches = materialise(with_struct_fields(hashed_texts, sketch).drop("text"))
    comparable = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    min_id_row = F.min(F.struct("id", "n_shingles", "signature", "buckets"))
    originals = materialise(
        sketches.filter(comparable)
        .groupBy("digest")
        .agg(min_id_row.alias("first"), F.count("id").alias("copies"))
        .select("digest", "first.*", "copies")
    )

    members = _find_shared_buckets(originals)
    pivot_components = find_link_components(
        _links_to_pivots(members, originals, texts, rule)
    )
    cross_links = _links_between_classes(
        members, pivot_components, originals, texts, rule
    )
    components = find_link_components(
        cross_links.unionByName(pivot_components.toDF("a", "b"))
    )

    dedup_results = with_component(
        originals.select("digest", "copies", "id"), components
    ).drop("id")
    rows = sketches.select(
        "id", "n_shingles", F.when(comparable, F.col("digest")).alias("digest")
    )
    component_id = F.coalesce("class", "id")
    return join_dedup_results(rows, originals, dedup_results).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, rule: MinHash = MinHash()) -> DataFrame:
    """Keep each cluster's lowest-id document with all its columns, deduplicating repeated rows."""
    duplicates, metrics = materialise_with_metrics(
        cluster_near_duplicates(docs, rule)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("doc_id").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1)),
        repeated=F.count_if("kept"),
    )
    unique_docs = docs.join(
        materialise_lookup(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    repeated_ids = materialise_lookup(duplicates.filter("kept").select("doc_id"))
    repeated_docs = docs.join(repeated_ids, "doc_id", "left_semi")
    min_row = F.min(F.struct("*")).alias("row")
    return unique_docs.unionByName(
        repeated_docs.groupBy("doc_id").agg(min_row).select("row.*")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over word bigrams."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), MinHash(2)
    )


def _find_shared_buckets(originals: DataFrame) -> DataFrame:
    """Return ``id``, ``bucket`` and bucket size (``count``) for buckets with multiple texts."""
    entries = originals.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    return materialise(lookup_join(entries, shared_buckets, ["bucket"]))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``: the member with the most collisions across all its buckets.

    Edited copies may all be similar to their original without being similar to each other. The
    original shares the most buckets, so it is selected regardless of its id.
    """
    collision_count = F.sum("count").over(Window.partitionBy("id"))
    pivots = (
        members.withColumn("meetings", collision_count)
        .groupBy("bucket")
        .agg(F.max(F.struct("meetings", "id"))["id"].alias("pivot"))
    )
    return lookup_join(members, pivots, ["bucket"])


def _filter_texts_by_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return texts.join(materialise_lookup(ids), "id", "left_semi")


def _links_to_pivots(
    members: DataFrame, originals: DataFrame, texts: DataFrame, rule: MinHash
) -> DataFrame:
    """Return at most one verified link per text, to the pivot with the most similar signature."""

    def verify_pairs(pairs: pa.Array) -> list[bool]:
        shingle_sets = (
            [rule.shingles(text) for text in pair.as_py()] for pair in pairs
        )
        return [rule.are_alike(len(a & b), len(a) + len(b)) for a, b in shingle_sets]

    signatures = originals.select("id", "signature")
    best_pivots = materialise(
        _with_pivots(members)
        .filter(F.col("id") != F.col("pivot"))
        .select("id", "pivot")
        .distinct()
        .join(signatures.toDF("pivot", "pivot_signature"), "pivot")
        .join(signatures, "id")
        .withColumn(
            "estimate", rule.estimate(F.col("signature"), F.col("pivot_signature"))
        )
        .filter(F.col("estimate") >= rule.least_estimate)
        .groupBy("id")
        .agg(F.min_by("pivot", F.struct(-F.col("estimate"), "pivot")).alias("pivot"))
    )
    candidate_ids = best_pivots.select(
        F.explode(F.array("id", "pivot")).alias("id")
    ).distinct()
    candidate_texts = materialise(_filter_texts_by_id(texts, candidate_ids))
    return (
        best_pivots.join(candidate_texts, "id")
        .join(candidate_texts.toDF("pivot", "pivot_text"), "pivot")
        .filter(sliced_udf(verify_pairs, "boolean")(F.array("text", "pivot_text")))
        .select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    )


def _links_between_classes(
    members: DataFrame,
    settled: DataFrame,
    originals: DataFrame,
    texts: DataFrame,
    rule: MinHash,
) -> DataFrame:
    """Return enough verified links to merge components with near-duplicates in a shared bucket."""
    buckets = with_component(
        members.select(F.col("bucket").alias("group"), "id"), settled
    )
    unresolved = _partition_groups(buckets, F.lit(1 / PART_SIGNATURES))
    candidate_links = _tile_links(
        unresolved.join(originals.select("id", "signature"), "id"), rule
    )

    candidate_groups = find_link_components(candidate_links).toDF("id", "group")
    candidates = originals.select("id", "n_shingles", "signature").join(
        candidate_groups, "id"
    )
    load = F.greatest(
        F.lit(1 / PART_TEXTS), F.col("n_shingles") / SHINGLES_PER_PARTITION
    )
    parts = _partition_groups(
        with_component(candidates, settled), F.least(load, F.lit(1.0))
    )
    return _tile_links(
        parts.join(_filter_texts_by_id(texts, candidate_groups.select("id")), "id"),
        rule,
    )


def _partition_groups(members: DataFrame, load: Column) -> DataFrame:
    """Split groups with multiple components into partitions whose ``load`` sums to about one.

    In an oversized group, members of the largest component become probe rows, which avoids
    pairwise comparisons within a huge near-duplicate cluster.
    """
    total_load = F.col("total")
    max_load = F.col("largest.load")
    mixed_groups = (
        members.groupBy("group", "class")
        .agg(F.sum(load.cast("decimal(12,10)")).alias("load"))
        .groupBy("group")
        .agg(
            F.sum("load").alias("total"),
            F.max(F.struct("load", "class")).alias("largest"),
        )
        .filter(total_load > max_load)
        .select(
            "group",
            F.when(total_load > 1, F.col("largest.class")).alias("large_class"),
            F.when(total_load > 1, F.ceil(max_load))
            .otherwise(0)
            .cast("int")
            .alias("large_parts"),
            F.ceil(total_load - max_load).cast("int").alias("other_parts"),
        )
    )
    is_probe = F.col("class") == F.col("large_class")
    partition_cols = partition_columns(
        F.hash("id", "group"), is_probe, F.col("other_parts"), F.col("large_parts")
    )
    partitioned = members.join(materialise_lookup(mixed_groups), "group").withColumns(
        partition_cols
    )
    return partitioned.select(*members.columns, *partition_cols)


def _tile_links(parts: DataFrame, rule: MinHash) -> DataFrame:
    """Return a spanning forest of the similar cross-component pairs in each tile.

    If a ``text`` column is present, each pair must also pass the exact similarity check.
    """
    has_text = "text" in parts.columns

    def build_forests(tiles: pa.Array) -> list[list[tuple[int, int]]]:
        rows = tiles.flatten()
        ids, classes, sides = (
            rows.field(name).to_numpy() for name in ("id", "class", "side")
        )
        signatures = to_padded_matrix(rows.field("signature"))
        offsets = (tiles.offsets.to_numpy() - tiles.offsets[0].as_py()).tolist()
        forests = []
        for tile in map(slice, offsets, offsets[1:]):
            shingle_sets = (
                ShingleSets(rows.field("text")[tile], rule) if has_text else None
            )
            forest = _build_spanning_forest(
                ids[tile],
                classes[tile],
                sides[tile],
                signatures[tile],
                shingle_sets,
                rule,
            )
            forests.append(list(forest))
        return forests

    # Compare rows whose sides differ: all pairs in a one-partition tile, else cross-partition pairs.
    side = F.when(F.col("low") == F.col("high"), F.col("id")).otherwise(F.col("part"))
    member = F.struct(
        "id", "class", side.alias("side"), "signature", *["text"] * has_text
    )
    forest_udf = sliced_udf(
        build_forests, "array<struct<a: bigint, b: bigint>>", size=4 * PART_SIGNATURES
    )
    return (
        replicate_to_tiles(parts)
        .groupBy("group", "low", "high")
        .agg(F.collect_list(member).alias("tile"))
        .select(F.inline(forest_udf("tile")))
    )


def _build_spanning_forest(
    ids: np.ndarray,
    classes: np.ndarray,
    sides: np.ndarray,
    signatures: np.ndarray,
    shingle_sets: ShingleSets | None,
    rule: MinHash,
) -> Iterator[tuple[int, int]]:
    """Yield links between similar rows in one tile, skipping pairs that are already connected.

    A verified link merges two whole components. An unverified link connects only the two texts.
    """
    roots = (classes if shingle_sets else ids).copy()
    for row in range(1, len(ids)):
        unconnected = (roots[:row] != roots[row]) & (classes[:row] != classes[row])
        candidates = np.flatnonzero(unconnected & (sides[:row] != sides[row]))
        if candidates.size:
            estimates = rule.estimates(
                signatures[row], signatures.take(candidates, axis=0)
            )
            candidates = candidates[estimates >= rule.least_estimate]
        if candidates.size and shingle_sets:
            candidates = candidates[shingle_sets.are_alike(row, candidates)]
        if candidates.size:
            matched_roots, first_idx = np.unique(roots[candidates], return_index=True)
            roots[np.isin(roots, matched_roots)] = roots[row]
            yield from (
                (int(ids[row]), other) for other in ids[candidates[first_idx]].tolist()
            )
