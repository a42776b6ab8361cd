"""The three steps of every export: extract to staged files, load them, clean up."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gavelworks.plans.exports.feeds import (
    ALL_TIME,
    Feed,
    TimeRange,
    day_partition_dirs,
    feed_table,
    with_export_date,
)
from gavelworks.sources import files
from gavelworks.sources.json_lines import read_json_lines, stage_lines
from gavelworks.sources.load_schema import read_schema

log = logging.getLogger(__name__)

_LOADED_FROM = "loaded_from"


@dataclass(frozen=True)
class StagedBatch:
    """The staged JSON Lines files for a time range, partitioned by day and sorted by slice."""

    span: TimeRange
    folder: str
    records: int


class FeedExporter:
    """Exports time ranges of one feed to its warehouse table. Every step is safe to retry."""

    def __init__(
        self, feed: Feed, source: DataFrame, staging_dir: str, table_path: str
    ) -> None:
        self.feed = feed
        self.source = source
        self.staging_dir = staging_dir
        self.spark = source.sparkSession
        self.schema = read_schema(self.spark, feed.schema_file)
        self.table = feed_table(self.spark, table_path)

    def run(self, time_range: TimeRange = ALL_TIME) -> int:
        """Export a time range and return the record count. A failed load keeps the staged files."""
        batch = self.extract(time_range)
        self.load(batch)
        self.clean_up(batch)
        return batch.records

    def extract(self, time_range: TimeRange) -> StagedBatch:
        """Stage a time range and log the record count, which monitoring expects even when zero."""
        batch_dir, record_count = stage_lines(
            with_export_date(self.feed.lines(self.source, time_range)),
            f"{self.staging_dir}/{self.feed.staging_name(time_range)}",
            partition_by=["export_date"],
            sort_by=["slice_start_ms"],
        )
        log.info(
            "%s: retrieved %d records", self.feed.staging_name(time_range), record_count
        )
        return StagedBatch(time_range, batch_dir, record_count)

    def load(self, batch: StagedBatch) -> None:
        """Load a staged batch into the table, replacing any existing rows in its time range."""
        if self.table.notes().get(_LOADED_FROM) == batch.folder:
            return
        staged_df = read_json_lines(self.spark.read, batch.folder, self.schema)
        batch_draft = self.table.draft(self.feed.table_rows(staged_df), arranged=True)
        if batch_draft.records != batch.records:
            raise OSError(
                f"{batch.folder} holds {batch_draft.records} of its {batch.records} lines"
            )

        in_range = batch.span.holds(self.feed.clock)
        stale_files = self.table.files_holding(
            lambda df: df.filter(in_range), day_partition_dirs(self.table, batch.span)
        )
        drafts = [batch_draft]
        if stale_files:
            drafts.append(
                self.table.draft(
                    self.table.read(stale_files).filter(~in_range), arranged=True
                )
            )
        self.table.publish(drafts, stale_files, {_LOADED_FROM: batch.folder})

    def clean_up(self, batch: StagedBatch) -> bool:
        """Delete the staged files if this application owns them. Return True if none remain."""
        if not files.exists(self.spark, batch.folder):
            return True
        return files.remove_if_owned(self.spark, batch.folder)

    def loaded(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read the table's rows in a time range, scanning only the overlapping daily partitions."""
        return self.table.read(day_partition_dirs(self.table, time_range)).filter(
            time_range.holds(self.feed.clock)
        )
