"""Exact top-k inner-product search on impact-ordered indexes (Anh and Moffat, SIGIR 2006).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard, evaluates one query block score-at-a-time and emits at most ``k`` rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.llm.batches import to_padded_matrix
from gavelworks.llm.tables import read_corpus
from gavelworks.llm.vectors import quantise

SHARD_ROWS = 32_768
BLOCK_QUERIES = 8_192


class ImpactIndex:
    """An inverted index with each dimension's postings sorted by descending quantised magnitude.

    Postings of equal magnitude form a segment. ``levels`` is the approximate number of distinct
    magnitudes. Components that round to zero have no posting.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, levels: int = 64) -> None:
        self._ids, self._vectors = ids, vectors
        self._rounding = int(np.abs(vectors).max(initial=0)) // (2 * levels)
        self._step = 2 * self._rounding + 1
        impacts = ((vectors + self._rounding) // self._step).T.astype(np.int16)
        self._top = int(np.abs(impacts).max(initial=0))
        self._rows, self._impacts = [], []
        # Number of postings per dimension at or above each magnitude.
        self._reach = np.zeros((len(impacts), self._top + 2), np.int64)
        for dim, dim_impacts in enumerate(impacts):
            rows = np.argsort(-np.abs(dim_impacts), kind="stable")[
                : np.count_nonzero(dim_impacts)
            ]
            self._rows.append(rows)
            self._impacts.append(dim_impacts[rows].astype(np.float64) * self._step)
            segment_sizes = np.bincount(
                np.abs(dim_impacts[rows]), minlength=self._top + 2
            )
            self._reach[dim] = np.cumsum(segment_sizes[::-1])[::-1]
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` rows, excluding ``exclude_id``."""
        query = np.pad(query, (0, len(self._reach)))[: len(self._reach)]
        candidates = self._possible_members(query, k, self._ids != exclude_id)
        ids = self._ids[candidates]
        scores = self._vectors[candidates] @ query
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]

    def _possible_members(
        self, query: np.ndarray, k: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Accumulate segments by descending contribution until only a few candidates remain.

        A row's exact score is within ``error_bound`` of its partial score, which covers unread
        postings and rounding. A row is pruned if its upper bound is below ``k`` exact scores.
        """
        dims = np.flatnonzero(query)
        weights = np.abs(query[dims]).astype(np.float64)
        partial_scores = np.where(is_eligible, 0.0, -np.inf)
        candidates = np.flatnonzero(is_eligible)
        offsets = np.zeros(len(dims), np.int64)
        threshold = weights.max(initial=0) * self._top
        unread_levels = np.full(len(dims), self._top)
        while (
            len(candidates) > max(k, len(partial_scores) // 32) and unread_levels.any()
        ):
            threshold /= 3
            unread_levels = np.minimum(threshold // weights, self._top).astype(np.int64)
            end_offsets = self._reach[dims, unread_levels + 1]
            for dim, start, end in zip(
                dims.tolist(), offsets.tolist(), end_offsets.tolist()
            ):
                if end > start:
                    contributions = self._impacts[dim][start:end] * float(query[dim])
                    np.add.at(partial_scores, self._rows[dim][start:end], contributions)
            offsets = end_offsets
            # The last term covers floating-point error in the partial scores.
            error_bound = weights @ (
                unread_levels * self._step + self._rounding + self._step * 1e-6
            )
            top_rows = np.argpartition(partial_scores, -k)[-k:]
            candidates = np.flatnonzero(
                partial_scores + error_bound >= (self._vectors[top_rows] @ query).min()
            )
        self.postings_read += int(offsets.sum())
        return candidates


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by ascending ``vec_id``, and ``skip_own`` excludes rows with the query's own id. Shorter
    vectors are zero-padded. Duplicate rows can each appear in the results, while queries are
    deduplicated by id. Rows are dropped if the id, the vector or a component is null, or if the
    vector's squared norm would overflow a 64-bit score.
    """
    if k < 1:
        raise ValueError("k must be positive")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_rows = vectors.count()
    num_shards = max(
        1,
        math.ceil(num_rows / shard_rows),
        min(parallelism, 32 * num_rows // shard_rows),
    )
    num_blocks = max(1, math.ceil(queries.count() / block_queries))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        index = ImpactIndex(
            shard["vec_id"].to_numpy(), to_padded_matrix(shard["vector"])
        )
        results = [np.zeros((3, 0), np.int64)]
        for query_id, query in zip(
            block["vec_id"].to_pylist(), to_padded_matrix(block["vector"])
        ):
            ids, scores = index.search(query, k, query_id if skip_own else None)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _partition_and_replicate(
            _filter_valid_vectors(vectors), "shard", num_shards, "block", num_blocks
        )
        .groupBy("shard", "block")
        .cogroup(
            _partition_and_replicate(
                unique_queries, "block", num_blocks, "shard", num_shards
            ).groupBy("shard", "block")
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches for every fiftieth embedding, with components scaled by 256."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(F.col("vec_id").isNotNull() & (squared_norm < 9.2e18)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash bucket in ``partition_col`` and replicate it over ``replica_col``."""
    return df.select(
        "*",
        F.pmod(F.hash("vec_id"), F.lit(num_partitions)).alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )
