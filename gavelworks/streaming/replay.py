"""Replay stored tables through a streaming job to backfill its output tables."""

from __future__ import annotations

import math
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.sources import files
from gavelworks.sources.tables import read_table
from gavelworks.streaming.job import StreamJob

MIN_BATCHES = 3

_BATCH_ROWS_PER_CORE = 5_000_000
_RANKS_PER_BATCH = 30
_ALL_FILES = 2**31 - 1


def compute_batch_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of batches needed to replay ``row_count`` rows on the current cluster."""
    rows_per_batch = _BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(MIN_BATCHES, math.ceil(row_count / rows_per_batch))


def write_replay_batches(df: DataFrame, order_col: str, output_dir: str) -> list[str]:
    """Range-partition rows by ``order_col`` into similarly sized batches and return their paths.

    All batches are written in one pass. Nulls come first, and empty input yields one empty batch.
    """
    row_count = df.count()
    if not row_count:
        df.write.parquet(output_dir)
        return [output_dir]
    batch_count = compute_batch_count(df.sparkSession, row_count)
    quantiles = [i / batch_count for i in range(1, batch_count)]
    (bounds,) = df.agg(
        F.percentile_approx(order_col, quantiles, _RANKS_PER_BATCH * batch_count)
    ).first()
    lower_bounds = F.filter(
        F.lit(bounds or [0]), lambda bound: bound <= F.col(order_col)
    )
    df.withColumn("delivery", F.size(lower_bounds)).write.partitionBy(
        "delivery"
    ).parquet(output_dir)
    written_names = files.list_names(df.sparkSession, output_dir)
    return [
        f"{output_dir}/{name}"
        for i in range(batch_count)
        if (name := f"delivery={i}") in written_names
    ]


def replay(job: StreamJob, data_dir: str, **order_cols: str) -> DataFrame:
    """Replay whole tables, each ordered by the given column, and return the job's result.

    The job stops after each batch and restarts from its checkpoint for the next one.
    """
    # Files within a replay batch are unordered, so they must not be split across micro-batches.
    job.files_per_batch = _ALL_FILES
    # A replay runs entirely on one cluster, so its state partitions can be sized to that cluster.
    job.state_partitions = (
        job.state_partitions or job.spark.sparkContext.defaultParallelism
    )
    staging_dir = files.create_unique_folder(job.spark, f"{job.home}/replay")
    pending_batches = [
        write_replay_batches(
            read_table(job.spark, data_dir, name),
            order_col,
            f"{staging_dir}/waiting/{name}",
        )
        for name, order_col in order_cols.items()
    ]
    for batch_index, batch_paths in enumerate(zip_longest(*pending_batches)):
        for name, batch_path in zip(order_cols, batch_paths):
            if batch_path:
                files.rename(
                    job.spark, batch_path, f"{staging_dir}/inbox/{name}/{batch_index}"
                )
        job.run(f"{staging_dir}/inbox")
    files.remove_if_owned(job.spark, staging_dir)
    return job.result()
