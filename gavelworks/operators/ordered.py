"""Skew-resistant window operations that avoid sending all rows of a key to one task.

Rows are ordered by an integer column and split into blocks of ``block_width`` consecutive values.
One window runs within each block, and a second carries values across blocks using at most two rows
from each. If a key has one row per value, as it does after an aggregation, no window partition
exceeds ``block_width`` rows or two rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import floor_div

_GAP_CHUNK = 4096


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_width: int,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next``: lag and lead structs of ``columns``, null at a key's ends.

    ``order_by`` must be unique within each key. Its first column determines the blocks.
    """
    row = F.struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    block_neighbours = df.withColumn(
        "_block", floor_div(order_by[0], block_width)
    ).withColumns(
        {
            "previous": F.lag(row).over(block_window),
            "next": F.lead(row).over(block_window),
        }
    )
    # Block boundary rows share the null ``_lane`` partition; interior rows stay split by block.
    is_interior = F.isnotnull("previous") & F.isnotnull("next")
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    return (
        block_neighbours.withColumn("_lane", F.when(is_interior, F.col("_block")))
        .withColumns(
            {
                "previous": F.coalesce("previous", F.lag(row).over(boundary_window)),
                "next": F.coalesce("next", F.lead(row).over(boundary_window)),
            }
        )
        .drop("_block", "_lane")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_width: int,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running sum of ``value``, including ties. Keys and ``value`` must be non-null."""

    def add(prior_blocks: Column, current_block: Column) -> Column:
        return F.coalesce(prior_blocks, F.lit(0)) + current_block

    return _with_running_aggregate(
        df, keys, order_by, block_width, value, name, F.sum, add
    )


def with_last_known(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_width: int,
    value: Column,
    name: str,
) -> DataFrame:
    """Forward-fill the latest non-null ``value``, including ties. Keys must be non-null."""
    sortable = F.when(
        value.isNotNull(), F.struct(F.col(order_by), value.alias("value"))
    )

    def latest(prior_blocks: Column, current_block: Column) -> Column:
        return F.coalesce(current_block, prior_blocks)["value"]

    return _with_running_aggregate(
        df, keys, order_by, block_width, sortable, name, F.max, latest
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_width: int,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, "_block"]
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order_by)
    blocked_df = df.withColumn("_block", floor_div(order_by, block_width))
    prefix_aggregates = (
        blocked_df.groupBy(*block_keys)
        .agg(aggregate(value).alias("_whole"))
        .select(
            *block_keys,
            aggregate(F.col("_whole")).over(prior_blocks_window).alias("_before"),
        )
        .filter(F.isnotnull("_before"))
    )
    running_value = combine(F.col("_before"), aggregate(value).over(block_window))
    joined = blocked_df.join(prefix_aggregates, block_keys, "left")
    return joined.withColumn(name, running_value).drop("_block", "_before")


def fill_gaps(counts: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Add a zero-filled row for each integer position missing between a key's first and last.

    ``counts`` has one row per key and position. Long gaps are split into chunks and repartitioned
    across the cluster before they are exploded into rows.
    """
    measures = [name for name in counts.columns if name not in (*keys, position)]
    chunks = (
        with_neighbours(counts, keys, [position], _GAP_CHUNK, [position])
        .withColumn("_last", F.coalesce(F.col("next")[position] - 1, position))
        .withColumn(
            "_chunk", F.explode(F.sequence(position, "_last", F.lit(_GAP_CHUNK)))
        )
        .repartition(*keys, "_chunk")
    )
    chunk_positions = F.sequence(
        "_chunk", F.least("_last", F.col("_chunk") + (_GAP_CHUNK - 1))
    )
    is_original_row = F.col("_position") == F.col(position)
    return chunks.withColumn("_position", F.explode(chunk_positions)).select(
        *keys,
        F.col("_position").alias(position),
        *(
            F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
