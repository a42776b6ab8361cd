"""Helpers for joining narrow lookup tables whose size is known only after materialisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelworks.operators.joins import broadcast_if_small
from gavelworks.operators.reuse import materialise_with_metrics


def materialise_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame in the shared checkpoint directory, counting rows in the same pass."""
    df, metrics = materialise_with_metrics(df, rows=F.count(F.lit(1)))
    return df, metrics["rows"]


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup table of fixed-width rows and add a broadcast hint if it is small.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast_if_small(*materialise_and_count(df))


def hash_key(*columns: Column | str) -> Column:
    """Hash the columns into a fixed-width composite key, treating null as a distinct value."""
    return F.xxhash64(*(F.xxhash64(F.isnull(column), column) for column in columns))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
