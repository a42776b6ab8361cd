"""As-of joins: match each row to the candidate with the same key that is nearest in time.

To avoid a pairwise join, rows and candidates are unioned and sorted within cells (one per key and
time block), and the latest candidate is forward-filled. A small table of cell statistics carries
it across blocks and identifies skewed cells that need salting. The rows are shuffled once, and the
cost is linear even if a key is skewed on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import floor_div
from gavelworks.operators.joins import SKEW_THRESHOLD_ROWS, broadcast_if_small
from gavelworks.operators.reuse import materialise_with_metrics


def asof_join_backward(
    df: DataFrame,
    time: Column,
    candidates: DataFrame,
    keys: Sequence[str],
    block_width: int,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add the ``match`` of the latest candidate at or before ``time``, or null if there is none.

    ``candidates`` must have one row per key and integer ``time``, with a non-null ``match``.
    """
    cell_keys = [*keys, "_block"]
    block = floor_div("_time", block_width)
    left = df.withColumns({"_time": time, "_asks": F.lit(True)}).withColumn(
        "_block", block
    )
    right = candidates.select(*keys, F.col("time").alias("_time"), "match").dropna()
    right = right.withColumn("_block", block)
    timeline = left.unionByName(right, allowMissingColumns=True)

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cell_stats, metrics = materialise_with_metrics(
        timeline.groupBy(*cell_keys)
        .agg(
            F.ceil(F.count("_asks") / crowded_rows).alias("_lanes"),
            F.max(F.when(F.isnull("_asks"), F.col("_time"))).alias("_time"),
        )
        .withColumn("_time", F.max("_time").over(preceding_blocks))
        .filter("_lanes > 0"),
        crowded=F.count_if(F.col("_lanes") > 1),
    )
    carried_forward = cell_stats.join(right.drop("_block"), [*keys, "_time"]).drop(
        "_lanes"
    )
    timeline = timeline.unionByName(carried_forward, allowMissingColumns=True)
    if metrics["crowded"]:
        skewed_cells = broadcast_if_small(
            cell_stats.filter("_lanes > 1"), metrics["crowded"]
        )
        timeline = _salt_skewed_cells(timeline, skewed_cells, cell_keys)
        cell_keys = [*cell_keys, "_lane"]

    cell_window = Window.partitionBy(*cell_keys).orderBy("_time", "_asks")
    latest_match = F.last("match", ignorenulls=True).over(
        cell_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("match", latest_match)
        .filter("_asks")
        .select(*df.columns, "match")
    )


def asof_join_forward(
    df: DataFrame,
    time: Column,
    candidates: DataFrame,
    keys: Sequence[str],
    block_width: int,
) -> DataFrame:
    """Like :func:`asof_join_backward`, but match the earliest candidate strictly after ``time``."""
    time_reversed = candidates.withColumn("time", -F.col("time"))
    return asof_join_backward(df, -(time + 1), time_reversed, keys, block_width)


def _salt_skewed_cells(
    timeline: DataFrame, skewed_cells: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Salt the rows of skewed cells and replicate each cell's candidates to every salt value."""
    salt_counts = skewed_cells.select(F.struct(*cell_keys).alias("_cell"), "_lanes")
    num_salts = F.coalesce("_lanes", F.lit(1))
    row_salt = F.array(F.spark_partition_id() % num_salts)
    salts = F.when(F.col("_asks"), row_salt).otherwise(
        F.sequence(F.lit(0), num_salts - 1)
    )
    joined = timeline.join(salt_counts, F.struct(*cell_keys) == F.col("_cell"), "left")
    return joined.withColumn("_lane", F.explode(salts))
