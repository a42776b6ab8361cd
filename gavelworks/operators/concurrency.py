"""Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4


def side_by_side(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Future[Result]]:
    """Run ``job`` for each item and return the completed futures. Jobs fail independently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
