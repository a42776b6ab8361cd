"""Test impact-ordered top-k search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gavelworks.llm.impact_search import ImpactIndex, embedding_neighbours, top_k
from gavelworks.plain_sql import load_sql
from tests.llm.support import (
    assert_extends_sql_result,
    frame,
    with_clashing_columns,
    write_corpus,
)
from tests.support import rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_id, k):
    scored = (
        (-int(vector @ vectors[query_id]), vec_id)
        for vec_id, vector in enumerate(vectors)
    )
    return [(vec_id, -score) for score, vec_id in sorted(scored) if vec_id != query_id][
        :k
    ]


@pytest.mark.parametrize("spread", [0.7, 32, 1e8])
@pytest.mark.parametrize("levels", [2, 64])
def test_search_is_exact_regardless_of_quantisation_and_ties(spread, levels):
    vectors = np.random.default_rng(1).normal(0, spread, (600, 12)).astype(np.int64)
    vectors[1] = 0
    index = ImpactIndex(np.arange(600), vectors, levels)
    for query_id in range(25):
        assert list(
            zip(*index.search(vectors[query_id], 5, query_id))
        ) == brute_force_top_k(vectors, query_id, 5)


def test_early_termination_skips_most_postings_for_heavy_tailed_vectors():
    vectors = (np.random.default_rng(1).normal(0, 1.5, (4000, 32)) ** 3).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(4000), vectors)
    assert list(zip(*index.search(vectors[0], 5, 0))) == brute_force_top_k(
        vectors, 0, 5
    )
    assert index.postings_read < 0.25 * np.count_nonzero(vectors)


def test_sharding_and_query_batching_do_not_change_result(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (300, 6))
    vectors_df = frame(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id < 20"), 7, shard_rows=100, block_queries=8
    )
    assert rows(result_df) == [
        (query_id, rank, *match)
        for query_id in range(20)
        for rank, match in enumerate(brute_force_top_k(vectors, query_id, 7), 1)
    ]


def test_query_matches_reference_sql(spark, sample, tmp_path):
    edge_cases = [
        [0.5, -0.001],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [0.0, 0.0],
        [1.0, 1.0],
    ]
    edge_case_dir = write_corpus(
        tmp_path, embeddings=[(25 * i, vector) for i, vector in enumerate(edge_cases)]
    )
    for data_dir in (sample, edge_case_dir):
        assert_extends_sql_result(
            embedding_neighbours(spark, data_dir),
            load_sql("embedding_neighbours"),
            data_dir,
        )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (None, [9, 9]),
        (4, [2**40, 0]),
        (5, [None]),
    ]
    vectors_df = with_clashing_columns(frame(spark, SCHEMA, edge_cases))
    assert rows(top_k(vectors_df, vectors_df.filter("vec_id < 3"))) == [
        (1, 1, 2, 6),
        (1, 2, 3, 0),
        (2, 1, 1, 6),
        (2, 2, 1, 6),
        (2, 3, 3, 0),
    ]
    assert rows(
        top_k(vectors_df, vectors_df.filter("vec_id = 2"), 1, skip_own=False)
    ) == [(2, 1, 2, 9)]
    assert top_k(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()
