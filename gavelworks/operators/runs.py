"""Gap-based sessionisation: runs of rows separated by a minimum period of inactivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import flag, floor_div


def run_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int, **aggregates: Column
) -> DataFrame:
    """Aggregate rows by key and ``block`` (time divided by ``gap``) and number each key's runs.

    Rows in the same block are less than ``gap`` apart, so only a block's first row can start a run.
    The window therefore needs one row per block, and its size depends on the time span rather than
    the row count. Each block has ``first``, ``last``, the ``aggregates`` and a 1-based ``run``.
    """
    blocks = df.groupBy(*keys, floor_div(time_col, gap).alias("block")).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    new_run_flag = flag(F.col("first") - F.lag("last").over(key_window) >= gap)
    return blocks.withColumn("run", F.sum(new_run_flag).over(key_window) + 1)
