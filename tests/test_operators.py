"""Compare skew-resistant operators with plain Python, using small buckets to test boundaries."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavelworks.operators.asof import asof_join_forward, asof_join_backward
from gavelworks.operators.components import connected_components
from gavelworks.operators.extremes import first_per_key, last_per_key
from gavelworks.operators.joins import join_children, lookup_join
from gavelworks.operators.medians import exact_median
from gavelworks.operators.ordered import (
    fill_gaps,
    with_last_known,
    with_neighbours,
    with_running_total,
)
from gavelworks.operators.pagerank import pagerank
from tests.support import records, rows


def generate_series(seed: int) -> list[tuple[str, int, int | None]]:
    """Generate (key, time, value) rows for a hot key, a sparse key and a single-row key."""
    rng = Random(seed)
    return sorted(
        (key, time, rng.choice([None, None, 1, 5, 9]))
        for key, count in (("crowded", 90), ("sparse", 8), ("single", 1))
        for time in rng.sample(range(-60, 140), count)
    )


SERIES_SCHEMA = "key string, time bigint, value bigint"


def test_first_and_last_per_key_return_whole_rows(spark):
    data = [("a", 2, None), ("a", 1, 5), ("a", None, 7), (None, 3, 1)]
    df = spark.createDataFrame(data, SERIES_SCHEMA)
    assert rows(last_per_key(df, ["key"], ["time"])) == [(None, 3, 1), ("a", 2, None)]
    assert rows(first_per_key(df, ["key"], ["time"])) == [(None, 3, 1), ("a", None, 7)]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_ordered_operators_are_independent_of_bucket_width(spark, width):
    data = generate_series(width)
    df = spark.createDataFrame(data, SERIES_SCHEMA)
    df = with_running_total(df, ["key"], "time", width, F.lit(2), "total")
    df = with_last_known(df, ["key"], "time", width, F.col("value"), "known")
    df = with_neighbours(df, ["key"], ["time"], width, ["time"])

    expected = []
    for key, time, _ in data:
        times = [t for k, t, _ in data if k == key]
        known_values = [
            v for k, t, v in data if k == key and t <= time and v is not None
        ]
        prev_time = max((t for t in times if t < time), default=None)
        next_time = min((t for t in times if t > time), default=None)
        total = 2 * (times.index(time) + 1)
        expected.append(
            (
                key,
                time,
                total,
                known_values[-1] if known_values else None,
                prev_time,
                next_time,
            )
        )
    result_df = df.withColumns(
        {name: F.col(name)["time"] for name in ("previous", "next")}
    )
    assert rows(result_df.drop("value")) == expected


def make_asof_join_inputs(spark):
    rng = Random(0)
    keys = ["crowded", "crowded", "sparse", "unknown", None]
    left_rows = [
        (rng.choice(keys), rng.choice([None, 3, rng.randint(-70, 150)]), row_id)
        for row_id in range(300)
    ]
    right_rows = [(key, time, time) for key, time, _ in generate_series(1)] + [
        (None, 0, 0)
    ]
    dfs = [
        spark.createDataFrame(data, SERIES_SCHEMA) for data in (left_rows, right_rows)
    ]
    right_times = {
        key: [t for k, t, _ in right_rows if k == key] if key else [] for key in keys
    }
    return left_rows, right_times, dfs[0], dfs[1].withColumnRenamed("value", "match")


@pytest.mark.parametrize("crowded_rows", [4, 10_000])
def test_asof_join_backward_matches_latest_row_at_or_before(spark, crowded_rows):
    left_rows, right_times, left_df, right_df = make_asof_join_inputs(spark)
    joined_df = asof_join_backward(
        left_df, F.col("time"), right_df, ["key"], 10, crowded_rows
    )
    assert rows(joined_df, "value", "match") == [
        (
            row_id,
            max(
                (t for t in right_times[key] if as_of is not None and t <= as_of),
                default=None,
            ),
        )
        for key, as_of, row_id in left_rows
    ]


def test_asof_join_forward_matches_first_row_strictly_after(spark):
    left_rows, right_times, left_df, right_df = make_asof_join_inputs(spark)
    assert rows(
        asof_join_forward(left_df, F.col("time"), right_df, ["key"], 10),
        "value",
        "match",
    ) == [
        (
            row_id,
            min(
                (t for t in right_times[key] if as_of is not None and t > as_of),
                default=None,
            ),
        )
        for key, as_of, row_id in left_rows
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    facts_df = spark.createDataFrame(
        [("a", 1, 1), ("a", 1, 1), ("a", None, 2), ("b", 1, 3)], SERIES_SCHEMA
    )
    lookup_df = spark.createDataFrame(
        [("a", 1, 8), ("a", None, 9)], "key string, time bigint, x int"
    )
    join_keys = ["key", "time"]
    assert rows(lookup_join(facts_df, lookup_df, join_keys, how)) == rows(
        facts_df.join(lookup_df, join_keys, how)
    )


def test_salted_join_matches_plain_join(spark):
    parents_df = spark.createDataFrame(
        [(1,), (2,), (2,), (3,), (4,), (None,)], "id bigint"
    )
    skewed_rows = (
        [(1, 0)] * 9
        + [(2, n) for n in range(3)]
        + [(3, 0)]
        + [(9, 0)] * 5
        + [(None, 0)] * 5
    )
    left_df = spark.createDataFrame(skewed_rows, "id bigint, a int")
    right_df = spark.createDataFrame(
        [(1, 1), (1, 2), *[(4, None)] * 3], "id bigint, b int"
    )
    expected_df = parents_df.join(left_df, "id", "left").join(right_df, "id", "left")
    assert rows(
        join_children(parents_df, "id", left_df, right_df, crowded_rows=3)
    ) == rows(expected_df)
    all_keys = list(range(100))
    assert rows(
        join_children(parents_df, "id", left_df, right_df, crowded=[all_keys] * 2)
    ) == rows(expected_df)


@pytest.mark.parametrize("width", [1, 16, 1000])
def test_weighted_median_is_exact(spark, width):
    weighted = [
        (key, value, weight or 2) for key, value, weight in generate_series(width)
    ]
    weighted += [("split", 0, 3), ("split", 999, 3), ("split", None, 50)]
    result_df = exact_median(
        spark.createDataFrame(weighted, SERIES_SCHEMA), ["key"], "time", "value", width
    )
    assert dict(rows(result_df)) == {
        key: median(
            v for k, v, w in weighted if k == key and v is not None for _ in range(w)
        )
        for key, _, _ in weighted
    }


def test_gaps_of_any_length_are_filled_with_zeros(spark):
    counts_df = spark.createDataFrame(
        [("a", -2, 5), ("a", 0, 6), ("a", 9000, 7), ("b", 4, 1)], SERIES_SCHEMA
    )
    counts_by_time = {-2: 5, 0: 6, 9000: 7}
    expected = [
        ("a", time, counts_by_time.get(time, 0)) for time in range(-2, 9001)
    ] + [("b", 4, 1)]
    assert rows(fill_gaps(counts_df, ["key"], "time")) == expected


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = range(-30_000, 0)
    star = range(1000, 1100)
    cycle = [2000, 2001, 2002]
    spokes = [(spoke, 1050) for spoke in star]
    edges = [*pairwise(chain), *spokes, *pairwise(cycle * 2), (7777, 7777)]
    nodes_by_component = {}
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [list(chain), list(star), cycle]


def test_pagerank_matches_closed_form_solution(spark):
    rng = Random(3)
    weights = Counter((rng.randrange(9), rng.randrange(12)) for _ in range(150))
    edges = [(source, target, weight) for (source, target), weight in weights.items()]
    actual = records(
        pagerank(spark.createDataFrame(edges, "source int, target int, weight bigint"))
    )

    adjacency = np.zeros((12, 12))
    for source, target, weight in edges:
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    solution = np.linalg.solve(
        np.eye(12) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(12, 0.15 / 12)
    )
    assert {row["node"]: row["score"] for row in actual} == pytest.approx(
        dict(enumerate(solution)), abs=1e-9
    )
