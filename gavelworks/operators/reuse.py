"""DataFrame checkpointing and caching helpers. Both approaches tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from gavelworks.sources.files import get_shared_folder


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialise_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics over its rows in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialise(observed), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
