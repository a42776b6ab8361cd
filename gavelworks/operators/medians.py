"""Exact medians for groups that are too large to process in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import floor_div

# Sized for microsecond durations: at most 10M values per block and about 3M blocks per year.
_BLOCK_WIDTH = 10_000_000


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    block_width: int = _BLOCK_WIDTH,
) -> DataFrame:
    """Compute the ``median`` per key of integer values that each occur ``weight`` times.

    ``histogram`` has one row per non-null key and value; null values are ignored. Cumulative block
    weights locate the one or two blocks that contain the median, and only those are sorted. For an
    even count, the median is the mean of the two middle values.
    """
    block_keys = [*keys, "_block"]
    values = histogram.dropna(subset=[value]).select(
        *keys, value, weight, floor_div(value, block_width).alias("_block")
    )
    key_window = Window.partitionBy(*keys)
    total_weight = F.sum("_size").over(key_window)
    median_blocks = (
        values.groupBy(*block_keys)
        .agg(F.sum(weight).alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(key_window.orderBy("_block"))
                - F.col("_size"),
                "_lower": floor_div(total_weight + 1, 2),
                "_upper": floor_div(total_weight, 2) + 1,
            }
        )
        .filter(F.col("_before") < F.col("_upper"))
        .filter(F.col("_before") + F.col("_size") >= F.col("_lower"))
    )
    last_rank = F.col("_before") + F.sum(weight).over(
        Window.partitionBy(*block_keys).orderBy(value)
    )

    def value_at_rank(rank_col: str) -> Column:
        return F.min(F.when(F.col("_last_rank") >= F.col(rank_col), F.col(value)))

    return (
        values.join(median_blocks, block_keys)
        .withColumn("_last_rank", last_rank)
        .groupBy(*keys)
        .agg(((value_at_rank("_lower") + value_at_rank("_upper")) / 2).alias("median"))
    )
