"""Partitioned writes that produce evenly sized files and report row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_and_count(
    df: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    *,
    arranged: bool = False,
    sort_by: Sequence[str] = (),
) -> int:
    """Write ``df`` to a new folder and return the row count without a second pass.

    Set ``arranged`` if ``df`` is already clustered by the partition columns. Otherwise it is
    rebalanced: small partitions get one file each, and skewed partitions are split across tasks.
    """
    if partition_by and not arranged:
        df = df.hint("rebalance", *partition_by)
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("records"))
    if sort_by:
        observed_df = observed_df.sortWithinPartitions(*partition_by, *sort_by)
    observed_df.write.format(file_format).mode("append").partitionBy(
        *partition_by
    ).save(folder)
    return observation.get["records"]
