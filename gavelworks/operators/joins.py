"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
SKEW_THRESHOLD_ROWS = 100_000
_MAX_SALTED_KEYS = 1_000
_MAX_IN_LIST_KEYS = 200


def union_all(dfs: Iterable[DataFrame], *, allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns become null."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``rows`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` so that AQE can split skewed partitions of ``facts``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from the
    join's own shuffles and nothing downstream relies on its partitioning. Grouping by the join key
    just before or after the join silently prevents that. Joining on a struct of the keys hides the
    partitioning from those aggregations and still lets Spark broadcast a small side.
    """
    key = "_packed_key"
    while key in map(str.lower, facts.columns):
        key += "_"
    key_struct = F.struct(*keys).alias(key)
    value_columns = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.dropna(subset=list(keys)).select(key_struct, *value_columns)
    return facts.select("*", key_struct).join(keyed_lookup, key, how).drop(key)


def key_pruning_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a pushdown filter for distinct keys: an IN list if few, otherwise a min/max range."""
    non_null_keys = keys_df.select(column).dropna()
    if len(key_rows := non_null_keys.take(_MAX_IN_LIST_KEYS + 1)) <= _MAX_IN_LIST_KEYS:
        return F.col(column).isin([key for (key,) in key_rows])
    return F.col(column).between(
        *non_null_keys.agg(F.min(column), F.max(column)).first()
    )


def join_children(
    parents: DataFrame,
    key: str,
    *child_dfs: DataFrame,
    crowded: Sequence[Sequence[object]] | None = None,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Left-join one-to-many child DataFrames, producing every combination of a parent's matches.

    AQE cannot split the right side of a left join, so skewed keys are salted. ``crowded`` lists
    them per child DataFrame; if omitted, they are detected by counting rows first. They affect
    only the query plan: without skewed keys, these are plain joins that share one partitioning.
    """
    if crowded is None:
        crowded = crowded_keys(child_dfs, key, crowded_rows)
    for children, skewed_keys in zip(child_dfs, crowded, strict=True):
        if skewed_keys:
            parents = _salted_left_join(parents, children, key, skewed_keys)
        else:
            parents = parents.join(children, key, "left")
    return parents


def crowded_keys(
    dfs: Sequence[DataFrame], key: str, min_rows: int = SKEW_THRESHOLD_ROWS
) -> list[list[object]]:
    """Return each DataFrame's skewed keys: those with at least ``min_rows`` rows.

    The total is capped at ``_MAX_SALTED_KEYS``; a key cut off by the cap has under 0.1% of all rows.
    """
    keys_df = union_all(
        df.select(F.lit(index).alias("relation"), key).filter(F.isnotnull(key))
        for index, df in enumerate(dfs)
    )
    key_counts = (
        keys_df.groupBy("relation", key).count().filter(F.col("count") >= min_rows)
    )
    skewed_keys: list[list[object]] = [[] for _ in dfs]
    for index, value, _ in key_counts.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS):
        skewed_keys[index].append(value)
    return skewed_keys


def _salted_left_join(
    parents: DataFrame, children: DataFrame, key: str, crowded: Sequence[object]
) -> DataFrame:
    """Left-join, salting skewed child rows by partition id and replicating their parents."""
    num_salts = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = F.col(key).isin(*crowded)
    # Replicate only parents that match at least one salt, because unmatched replicas are dropped.
    # These keys are a subset of the skewed keys, so they are small enough to broadcast.
    salt_counts = (
        children.filter(is_skewed).groupBy(key).agg(F.lit(num_salts).alias("_lanes"))
    )
    salted_parents = parents.join(F.broadcast(salt_counts), key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.coalesce("_lanes", F.lit(1)) - 1))
    )
    salt = F.when(is_skewed, F.spark_partition_id() % num_salts).otherwise(0)
    salted_children = children.withColumns({"_lane": salt, "_matched": F.lit(True)})
    joined = salted_parents.join(salted_children, [key, "_lane"], "left")
    return joined.filter(F.col("_matched") | F.isnull("_lanes")).drop(
        "_lanes", "_lane", "_matched"
    )
