"""Registry of the library's jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gavelworks import plans, streaming
from gavelworks.streaming.exports import EventIngest, PeopleExport
from gavelworks.streaming.late_events import EventDedup, HourlyCounts, ViewToBid
from gavelworks.streaming.monitors import FailureAlerts, FeedSilences, SliceCounts
from gavelworks.streaming.upserts import (
    CurrentProfiles,
    LiveResolutions,
    TitleWatchList,
)

Job = Callable[[SparkSession, str], DataFrame]

STREAMING_JOBS = {
    "event-ingest": EventIngest,
    "people-export": PeopleExport,
    "event-dedup": EventDedup,
    "hourly-counts": HourlyCounts,
    "view-to-bid": ViewToBid,
    "slice-counts": SliceCounts,
    "failure-alerts": FailureAlerts,
    "feed-silences": FeedSilences,
    "current-profiles": CurrentProfiles,
}

# These streaming jobs also read static lookup tables.
LOOKUP_STREAMING_JOBS = {
    "resolutions": LiveResolutions,
    "title-watch-list": TitleWatchList,
}


def discover_jobs() -> dict[str, Job]:
    """Find all ``(spark, data_dir) -> DataFrame`` functions in the job modules."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    jobs = (
        member for module in modules for member in inspect.getmembers(module, _is_job)
    )
    return dict(sorted(dict(jobs).items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )
