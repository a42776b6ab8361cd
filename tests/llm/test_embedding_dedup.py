"""Test the pigeonhole similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from gavelworks.llm.embedding_dedup import (
    embedding_near_duplicates,
    near_duplicate_vectors,
)
from gavelworks.llm.pigeonhole import ALL_BLOCKS, PigeonholeSearch
from gavelworks.llm.tables import read_corpus
from gavelworks.plain_sql import load_sql
from tests.llm.support import (
    assert_extends_sql_result,
    frame,
    with_clashing_columns,
    write_corpus,
)
from tests.support import rows


def generate_clustered_vectors(count, dims, threshold=0.93):
    """Generate clustered vectors of varying norm, with many cosine similarities near the threshold."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, dims))[
        rng.integers(0, 12, count) * (np.arange(count) % 3 > 0)
    ]
    noise = rng.normal(size=(count, dims)) * math.sqrt(1.3 * (1 - threshold))
    return ((centres + noise) * rng.uniform(0.1, 9, (count, 1))).astype(np.float32)


@pytest.mark.parametrize(("dims", "threshold"), [(64, 0.93), (13, 0.99), (3, 0.6)])
@pytest.mark.parametrize("depth", [0, 2, 5])
def test_each_similar_pair_is_found_in_exactly_one_cell(dims, threshold, depth):
    vectors = generate_clustered_vectors(300, dims, threshold)
    search = PigeonholeSearch(threshold)
    cells = defaultdict(list)
    for assignments in search.cells(vectors, depth):
        for row, block, cell, is_home_cell in zip(*assignments):
            cells[block, cell].append((row, is_home_cell))
    pairs = []
    for (block, _), members in cells.items():
        row_ids, is_home_cell = map(np.array, zip(*members))
        for left, right in search.links(vectors[row_ids], block, is_home_cell, None):
            pairs += map(sorted, zip(row_ids[left].tolist(), row_ids[right].tolist()))

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = np.argwhere(
        np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    ).tolist()
    assert len(expected) > 300
    assert sorted(pairs) == expected


@pytest.mark.parametrize("left_rows", [0, 1, 400, 900])
def test_bipartite_search_returns_only_left_right_pairs(left_rows):
    vectors = generate_clustered_vectors(900, 64)
    is_left = np.arange(900) < left_rows
    pairs = []
    for left, right in PigeonholeSearch().links(
        vectors, ALL_BLOCKS, np.ones(900, bool), is_left
    ):
        pairs += map(list, zip(left.tolist(), right.tolist()))

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    cross_mask = is_left[:, None] & ~is_left
    assert (
        sorted(pairs)
        == np.argwhere(cross_mask & (unit_vectors @ unit_vectors.T >= 0.93)).tolist()
    )


def test_each_vector_is_assigned_to_one_cell_at_depth_zero():
    row_ids = [
        row
        for row, *_ in PigeonholeSearch().cells(
            generate_clustered_vectors(50, 64), depth=0
        )
    ]
    assert np.concatenate(row_ids).tolist() == list(range(50))


def test_matches_reference_sql_with_tiling_duplicates_and_edge_cases(spark, tmp_path):
    vectors = generate_clustered_vectors(240, 16).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [3e38] * 16,
        [1.0],
    ]
    embedding_rows = [
        (i - 5, vector, [1, 1, 1, 2, None][i % 5])
        for i, vector in enumerate([*vectors, *[vectors[3]] * 20, *edge_cases * 3])
    ]
    data_dir = write_corpus(tmp_path, embeddings=embedding_rows)
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    all_labels_grid_df = near_duplicate_vectors(
        embeddings_df, cell_rows=10, gridless_rows=0
    )
    large_label_grid_df = near_duplicate_vectors(
        embeddings_df, cell_rows=10, gridless_rows=100
    )
    for result_df in (
        all_labels_grid_df,
        large_label_grid_df,
        embedding_near_duplicates(spark, data_dir),
    ):
        assert_extends_sql_result(
            result_df, load_sql("embedding_near_duplicates"), data_dir
        )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [2.0, 0.1], 1),
    ]
    embeddings_df = with_clashing_columns(frame(spark, "embeddings", edge_cases))
    assert rows(near_duplicate_vectors(embeddings_df)) == [
        (None, 0, None, True),
        (2, 2, 2, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
    ]
    assert near_duplicate_vectors(embeddings_df.limit(0)).isEmpty()
