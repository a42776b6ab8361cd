"""Streaming feed monitors: record counts per slice, server error bursts and feed gaps.

These jobs use no watermark. Each batch is reduced to partial aggregates that are merged with the
stored ones, so the results do not depend on file order or batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gavelworks.functions.clock import SLICE_MS, slice_start
from gavelworks.functions.numbers import flag, floor_div, floor_to
from gavelworks.functions.text import non_empty
from gavelworks.operators.joins import union_all
from gavelworks.operators.reuse import cached
from gavelworks.operators.upsert import AggregateTable, UpsertTable
from gavelworks.plans.exports.feeds import FEEDS
from gavelworks.plans.monitoring.failures import (
    ALERT_THRESHOLD,
    ALERT_WINDOW_MS,
    filter_server_failures,
)
from gavelworks.plans.monitoring.overdue import STALENESS_THRESHOLD_MS
from gavelworks.sources.files import new_job_folder
from gavelworks.streaming.job import StreamJob, merge_once
from gavelworks.streaming.replay import replay

_LAST_SEEN_KEY = "last_heard"


class SliceCounts(StreamJob):
    """Maintains ``slices``: record counts and event-time range per two-minute slice of the feed."""

    source_table = "app_events"

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.slices = AggregateTable(
            spark, f"{home}/slices", "slice_start_ms", _merge_slice_counts
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        counts_df = df.select(
            slice_start("processed_ms").alias("slice_start_ms"),
            F.lit(1).alias("records"),
            flag(F.isnull("event_time_ms")).alias("untimed"),
            (1 - flag(non_empty("distinct_id"))).alias("anonymous"),
            F.col("event_time_ms").alias("oldest_event_ms"),
            F.col("event_time_ms").alias("newest_event_ms"),
        )
        return {
            "slices": counts_df.writeStream.foreachBatch(
                partial(merge_once, self.slices)
            )
        }

    def result(self) -> DataFrame:
        return self.slices.read()


def _merge_slice_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("slice_start_ms").agg(
        *(
            F.sum(column).alias(column)
            for column in ("records", "untimed", "anonymous")
        ),
        F.min("oldest_event_ms").alias("oldest_event_ms"),
        F.max("newest_event_ms").alias("newest_event_ms"),
    )


class FailureAlerts(StreamJob):
    """Maintains ``alerts``: one row per five-minute window with three or more HTTP 500 failures.

    ``tallies`` stores each window's count and its three earliest timestamps, which is enough for
    incremental updates no matter how many failures a window has.
    """

    source_table = "app_events"

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.tallies = AggregateTable(
            spark, f"{home}/tallies", "window_start_ms", _merge_failure_counts
        )
        self.alerts = UpsertTable(spark, f"{home}/alerts", "window_start_ms")

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "alerts": filter_server_failures(df).writeStream.foreachBatch(
                self._raise_alerts
            )
        }

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _raise_alerts(self, failures_df: DataFrame, batch_id: int) -> None:
        processed_ms = F.col("processed_ms")
        capped_count = F.least("count", F.lit(ALERT_THRESHOLD)).cast("int")
        counts_per_ms_df = failures_df.groupBy(processed_ms).count()
        partial_counts_df = counts_per_ms_df.select(
            floor_to(processed_ms, ALERT_WINDOW_MS).alias("window_start_ms"),
            F.col("count").alias("failures"),
            F.array_repeat(processed_ms, capped_count).alias("earliest"),
            processed_ms.alias("last_ms"),
        )
        with cached(_merge_failure_counts(partial_counts_df)) as updates_df:
            merge_once(self.tallies, updates_df, batch_id)
            affected_df = self.tallies.read_matching(
                updates_df.select("window_start_ms")
            )
            alerts_df = affected_df.filter(F.col("failures") >= ALERT_THRESHOLD).select(
                "window_start_ms",
                "failures",
                F.array_max("earliest").alias("triggered_ms"),
                "last_ms",
            )
            self.alerts.merge(alerts_df)


def _merge_failure_counts(tallies: DataFrame) -> DataFrame:
    """Merge partial counts into one row per window. Expects at most one row per millisecond."""
    sorted_times = F.sort_array(F.flatten(F.collect_list("earliest")))
    return tallies.groupBy("window_start_ms").agg(
        F.sum("failures").alias("failures"),
        F.slice(sorted_times, 1, ALERT_THRESHOLD).alias("earliest"),
        F.max("last_ms").alias("last_ms"),
    )


class FeedSilences(StreamJob):
    """Maintains ``silences``: gaps of more than five minutes between consecutive records of a feed.

    A gap cannot fit inside a five-minute block, so ``blocks`` stores only each block's first and
    last timestamp. In-order records append new gaps. An out-of-order record triggers a rescan of
    its feed's blocks, and any gap that it fills or splits is retracted.
    """

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.blocks = AggregateTable(
            spark, f"{home}/blocks", "block", _merge_block_bounds
        )
        self.silences = UpsertTable(spark, f"{home}/silences", "last_record_ms", "feed")

    def read(self, input_dir: str) -> DataFrame:
        return union_all(
            self.table_stream(input_dir, feed.source_table).select(
                F.lit(feed.name).alias("feed"), F.col(feed.clock).alias("time_ms")
            )
            for feed in FEEDS
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"silences": df.dropna().writeStream.foreachBatch(self._listen)}

    def result(self) -> DataFrame:
        return self.silences.read()

    def last_heard(self) -> dict[str, int]:
        """Return the timestamp of each feed's latest record."""
        return self.silences.stored.notes().get(_LAST_SEEN_KEY, {})

    def _listen(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update block bounds and gaps. Every step is idempotent, so a batch is safe to retry."""
        time_ms = F.col("time_ms")
        last_seen = self.last_heard()
        block_cols = {
            "block": floor_div(time_ms, STALENESS_THRESHOLD_MS),
            "first_ms": time_ms,
            "last_ms": time_ms,
        }
        incremental_filter = rescan_filter = F.lit(False)
        with cached(
            _merge_block_bounds(batch_df.withColumns(block_cols))
        ) as updates_df:
            self.blocks.merge(updates_df)
            feed_bounds_df = updates_df.groupBy("feed").agg(
                F.min("first_ms"), F.max("last_ms")
            )
            for feed, first_ms, last_ms in feed_bounds_df.collect():
                last_seen_ms, is_feed = (
                    last_seen.get(feed, first_ms),
                    F.col("feed") == feed,
                )
                if first_ms >= last_seen_ms:
                    incremental_filter |= is_feed & (
                        F.col("block") >= last_seen_ms // STALENESS_THRESHOLD_MS
                    )
                else:
                    rescan_filter |= is_feed
                last_seen[feed] = max(last_seen_ms, last_ms)

        gaps_df = _find_gaps(
            self.blocks.read().filter(incremental_filter | rescan_filter)
        )
        existing_gaps_df = (
            self.silences.read() if self.silences.stored.exists() else gaps_df
        )
        stale_keys_df = existing_gaps_df.filter(rescan_filter).select(
            "last_record_ms", "feed"
        )
        self.silences.replace_keys(stale_keys_df, gaps_df, {_LAST_SEEN_KEY: last_seen})


def _merge_block_bounds(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("feed", "block").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )


def _find_gaps(blocks: DataFrame) -> DataFrame:
    """Find gaps between blocks. Window partitions stay small: at most 288 blocks per feed a day."""
    prev_last_ms = F.lag("last_ms").over(Window.partitionBy("feed").orderBy("block"))
    gap_start = F.col("last_record_ms")
    gap_end = F.col("next_record_ms")
    return (
        blocks.withColumns(
            {"last_record_ms": prev_last_ms, "next_record_ms": F.col("first_ms")}
        )
        .select("feed", gap_start, gap_end)
        .filter(gap_end - gap_start > STALENESS_THRESHOLD_MS)
        .withColumn(
            "empty_slices",
            floor_div(gap_end, SLICE_MS) - floor_div(gap_start, SLICE_MS) - 1,
        )
    )


def slice_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event count and event-time range for each two-minute slice of the stream."""
    job = SliceCounts(spark, new_job_folder(spark, "slice_counts_stream"))
    return replay(job, data_dir, app_events="processed_ms")


def http_500_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise a live alert for each five-minute window with three or more HTTP 500 failures."""
    job = FailureAlerts(spark, new_job_folder(spark, "http_500_alert_stream"))
    return replay(job, data_dir, app_events="processed_ms")


def feed_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in which a streaming feed delivers no records for more than five minutes."""
    job = FeedSilences(spark, new_job_folder(spark, "feed_silence_stream"))
    return replay(job, data_dir, app_events="processed_ms", people_profiles="time_ms")
