"""An export that checkpoints its progress so it can resume after stopping between any two steps."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import slice_start
from gavelworks.plans.exports.feeds import EVENTS, TimeRange, epoch_ms
from gavelworks.plans.exports.steps import FeedExporter, StagedBatch
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.journal import Journal
from gavelworks.sources.tables import read_table

STOP_AFTER_LOAD = datetime(2018, 11, 15, tzinfo=UTC)
STOP_BEFORE_LOAD = datetime(2018, 12, 1, tzinfo=UTC)


class ResumableExport:
    """Resumes an export using only the state persisted by earlier runs.

    The state holds the ``staged_until`` watermark, the ``pending`` batches whose load is not yet
    confirmed, and the ``spent`` batches that are loaded and awaiting cleanup. Batches staged by
    another application are not deleted; they stay in ``spent`` until the storage owner expires them.
    """

    def __init__(self, exporter: FeedExporter, progress_dir: str) -> None:
        self.export = exporter
        self.progress = Journal(exporter.spark, progress_dir)
        self._loaded: list[dict[str, Any]] = []

    def run(self, until_ms: int | None = None) -> None:
        """Stage, load and confirm outstanding records before ``until_ms`` (all by default)."""
        self.stage(until_ms)
        self.load()
        self.confirm()

    def stage(self, until_ms: int | None = None) -> None:
        """Stage the records before ``until_ms`` that no run has staged yet."""
        state = self.progress.latest()
        time_range = TimeRange(state.get("staged_until"), until_ms)
        if (
            time_range.start_ms is not None
            and until_ms is not None
            and until_ms <= time_range.start_ms
        ):
            return
        watermark_ms = self._last_slice(time_range) if until_ms is None else until_ms
        pending = [*state.get("pending", []), asdict(self.export.extract(time_range))]
        self.progress.record(state, staged_until=watermark_ms, pending=pending)

    def load(self) -> None:
        """Load all pending batches without duplicating any that an earlier run loaded."""
        for entry in self.progress.latest().get("pending", []):
            self.export.load(_parse_staged_batch(entry))
            self._loaded.append(entry)

    def confirm(self) -> None:
        """Checkpoint this run's successful loads, and only then delete their staged files."""
        state = self.progress.latest()
        pending = state.get("pending", [])
        confirmed = state.get("spent", []) + [
            entry for entry in pending if entry in self._loaded
        ]
        pending = [entry for entry in pending if entry not in self._loaded]
        self.progress.record(state, pending=pending, spent=confirmed)
        awaiting_cleanup = [
            entry
            for entry in confirmed
            if not self.export.clean_up(_parse_staged_batch(entry))
        ]
        self.progress.record(self.progress.latest(), spent=awaiting_cleanup)

    def _last_slice(self, time_range: TimeRange) -> int | None:
        """Return the next run's start. The latest slice may be incomplete, so it is re-exported."""
        time_col = self.export.feed.clock
        records_df = self.export.source.filter(time_range.holds(time_col))
        (latest_slice_ms,) = records_df.agg(slice_start(F.max(time_col))).first()
        return time_range.start_ms if latest_slice_ms is None else latest_slice_ms


def _parse_staged_batch(entry: dict[str, Any]) -> StagedBatch:
    return StagedBatch(TimeRange(**entry["span"]), entry["folder"], entry["records"])


def summarise_slices(events_df: DataFrame) -> DataFrame:
    """Return the record count, processing time range and distinct sender count per slice."""
    return events_df.groupBy("slice_start_ms").agg(
        F.count("*").alias("records"),
        F.min("processed_ms").alias("first_processed_ms"),
        F.max("processed_ms").alias("last_processed_ms"),
        F.count_distinct("distinct_id").alias("senders"),
    )


def export_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_after_load: datetime = STOP_AFTER_LOAD,
    stop_before_load: datetime = STOP_BEFORE_LOAD,
) -> DataFrame:
    """Export the events in three runs, interrupting the first two, and summarise the table."""
    job_dir = new_job_folder(spark, "export_resume_after_stop")

    def restart() -> ResumableExport:
        events_df = read_table(spark, data_dir, EVENTS.source_table)
        exporter = FeedExporter(
            EVENTS, events_df, f"{job_dir}/staging", f"{job_dir}/events"
        )
        return ResumableExport(exporter, f"{job_dir}/progress")

    first_run = restart()
    first_run.stage(epoch_ms(stop_after_load))
    first_run.load()
    restart().stage(epoch_ms(stop_before_load))
    final_run = restart()
    final_run.run()
    return summarise_slices(final_run.export.table.read())
