"""Streaming export jobs for the events and people feeds.

Neither job uses a watermark, so late records are always appended. The output tables have the same
format as the scheduled export's, so the same compaction and repair apply.
"""

from __future__ import annotations

import logging
import math
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gavelworks.plans.exports.feeds import EVENTS, PEOPLE, Feed, feed_table
from gavelworks.sources import files
from gavelworks.sources.json_lines import read_json_lines
from gavelworks.sources.load_schema import read_schema
from gavelworks.sources.stored import CommitMetadata
from gavelworks.sources.tables import read_table
from gavelworks.streaming.job import StreamJob, write_batch_once
from gavelworks.streaming.replay import compute_batch_count, replay

log = logging.getLogger(__name__)


class FeedAppendJob(StreamJob):
    """Appends a stream of a feed's formatted records to its warehouse table, exactly once."""

    feed: ClassVar[Feed]

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.table = feed_table(spark, f"{home}/{self.feed.name}")

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.feed.name: self.feed.table_rows(df).writeStream.foreachBatch(
                self._append
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        def write_batch(metadata: CommitMetadata) -> None:
            row_count = self.table.append(batch, metadata)
            log.info(
                "%s batch %d: retrieved %d records", self.feed.name, batch_id, row_count
            )

        write_batch_once(self.table, batch_id, write_batch)


class EventIngest(FeedAppendJob):
    """Ingests events from staged JSON Lines files.

    If this run owns the input directory, source files are deleted once their rows are committed.
    Otherwise, cleanup is left to the directory's owner.
    """

    feed = EVENTS
    source_table = EVENTS.source_table

    def read(self, input_dir: str) -> DataFrame:
        reader = self.reader().option(
            "cleanSource", "delete" if files.is_owned_by_run(input_dir) else "off"
        )
        schema = read_schema(self.spark, self.feed.schema_file)
        return read_json_lines(reader, f"{input_dir}/{self.source_table}", schema)


class PeopleExport(FeedAppendJob):
    """Formats each profile change as it arrives."""

    feed = PEOPLE
    source_table = PEOPLE.source_table

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return super().sinks(self.feed.lines(df))


def event_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged event files into the warehouse table exactly once, including late events.

    The live job is stopped after its first micro-batch, with most files still unprocessed, and
    then restarted to load the rest.
    """
    events = read_table(spark, data_dir, EVENTS.source_table)
    row_count = events.count()
    batch_count = compute_batch_count(spark, row_count)
    job = EventIngest(spark, files.new_job_folder(spark, "event_ingest_stream"))
    input_dir = files.create_unique_folder(spark, f"{job.home}/inbox")
    staging_path = f"{input_dir}/{job.source_table}"
    EVENTS.lines(events).write.option(
        "maxRecordsPerFile", math.ceil(row_count / batch_count)
    ).json(staging_path)

    file_count = sum(
        name.endswith(".json") for name in files.list_names(spark, staging_path)
    )
    job.files_per_batch = max(file_count // batch_count, 1)
    job.run(input_dir, live=True, batches=1)
    job.run(input_dir)
    files.remove_if_owned(spark, input_dir)
    return job.result().select("export_date", "slice_start_ms", *events.columns)


def people_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream profile changes into the warehouse table, with times as zoned timestamp strings."""
    job = PeopleExport(spark, files.new_job_folder(spark, "people_export_stream"))
    return replay(job, data_dir, people_profiles="time_ms").select(
        "slice_start_ms",
        "distinct_id",
        F.col("last_seen_text").alias("last_seen"),
        "properties",
        F.col("time_text").alias("time"),
        "labels",
    )
