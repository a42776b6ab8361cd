"""Entry point that exports both feeds concurrently and builds a load manifest."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import SLICE_MS
from gavelworks.operators.concurrency import side_by_side
from gavelworks.operators.joins import union_all
from gavelworks.plans.exports.feeds import ALL_TIME, Feed, TimeRange
from gavelworks.plans.exports.repair import compare_slices
from gavelworks.plans.exports.settings import ExportSettings
from gavelworks.plans.exports.steps import FeedExporter
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.load_schema import read_schema
from gavelworks.sources.tables import read_table

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class ExportError(RuntimeError):
    """Raised when any feed fails. ``manifest`` covers the successful feeds (None if all failed)."""

    def __init__(
        self, errors: Mapping[str, BaseException], manifest: DataFrame | None
    ) -> None:
        self.errors = errors
        self.manifest = manifest
        super().__init__(
            "; ".join(f"{feed} failed: {error}" for feed, error in errors.items())
        )


def export_feeds(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings,
    time_range: TimeRange = ALL_TIME,
) -> DataFrame:
    """Export both feeds for a time range and return a manifest with one row per feed and slice.

    A failed feed does not stop the other; :class:`ExportError` is raised once both have finished.
    """
    targets = settings.targets()
    for feed in targets:
        read_schema(spark, feed.schema_file)

    def export_feed(feed: Feed) -> DataFrame:
        source_df = _run_with_retries(
            settings, lambda: read_table(spark, data_dir, feed.source_table)
        )
        exporter = FeedExporter(feed, source_df, settings.staging_dir, targets[feed])
        batch = _run_with_retries(settings, lambda: exporter.extract(time_range))
        _run_with_retries(settings, lambda: exporter.load(batch))
        _run_with_retries(settings, lambda: exporter.clean_up(batch))
        return _build_manifest(exporter, time_range)

    futures = side_by_side(spark, export_feed, targets)
    errors = {
        feed.name: error
        for feed, future in futures.items()
        if (error := future.exception())
    }
    manifests = [
        future.result() for feed, future in futures.items() if feed.name not in errors
    ]
    if errors:
        cause = next(iter(errors.values()))
        raise ExportError(
            errors, union_all(manifests) if manifests else None
        ) from cause
    return union_all(manifests)


def _run_with_retries(settings: ExportSettings, step: Callable[[], Result]) -> Result:
    for attempt in range(settings.retries):
        try:
            return step()
        except Exception:
            log.warning("an export step failed and will be tried again", exc_info=True)
            time.sleep(settings.retry_delay_seconds * 2**attempt)
    return step()


def _build_manifest(exporter: FeedExporter, time_range: TimeRange) -> DataFrame:
    feed = exporter.feed
    extracted_df = exporter.source.filter(time_range.holds(feed.clock))
    return compare_slices(feed, extracted_df, exporter.loaded(time_range)).select(
        F.lit(feed.name).alias("feed"),
        "slice_start_ms",
        (F.col("slice_start_ms") + SLICE_MS).alias("slice_end_ms"),
        feed.slice_name().alias("object_key"),
        F.col("source_rows").alias("records_extracted"),
        F.col("table_rows").alias("records_loaded"),
    )


def feed_export_run(
    spark: SparkSession, data_dir: str, settings_json: str = "{}"
) -> DataFrame:
    """Run a full export of both feeds with the given JSON settings and return the manifest."""
    settings = ExportSettings.from_json(
        settings_json, new_job_folder(spark, "feed_export_run")
    )
    return export_feeds(spark, data_dir, settings)
