"""Stateful event-time jobs for events that arrive up to five days late.

Lateness depends only on an event's own event time and processing time, never on its micro-batch or
on other senders' clocks. Rows that a job cannot use are written to a side table, never dropped.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gavelworks.functions.clock import (
    HOUR_MS,
    MAX_DELAY_MS,
    MINUTE_MS,
    event_delay_ms,
    event_timestamp,
)
from gavelworks.functions.numbers import flag, floor_div, floor_to, is_true
from gavelworks.functions.text import non_empty
from gavelworks.operators.reuse import cached
from gavelworks.operators.thinning import deduplicate_within_batches
from gavelworks.operators.upsert import AggregateTable
from gavelworks.plans.events.bidding import BID, JOURNEY_KEY, VIEW
from gavelworks.plans.events.dedup import EVENT_KEY
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.stored import CommitMetadata, StoredTable
from gavelworks.streaming.job import (
    StreamJob,
    merge_once,
    write_batch_once,
    parquet_sink,
)
from gavelworks.streaming.replay import replay

ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

# Extra state retention for rows that are not delivered in processing-time order.
MAX_OUT_OF_ORDER_MS = HOUR_MS

_LATEST_PROCESSED_KEY = "newest_processed_ms"


def is_timely() -> Column:
    """Check that the event time is set and within five days before or after processing time."""
    return is_true(F.abs(event_delay_ms()) <= MAX_DELAY_MS)


def with_event_time_watermark(timely_df: DataFrame) -> DataFrame:
    """Add ``event_at`` to timely events, watermarked five days behind the feed's processing time.

    A watermark tracks the maximum event time, so one sender's clock skew could advance it past
    events that have yet to arrive. Each event is therefore paired with a heartbeat row timestamped
    just after any timely event. Heartbeats drive the watermark and are then filtered out, so state
    is retained for exactly as long as a timely row can still refer to it.
    """
    lead_ms = MAX_DELAY_MS + 1
    heartbeat_at = F.timestamp_millis(F.col("processed_ms") + lead_ms)
    return (
        timely_df.withColumn(
            "event_at", F.explode(F.array(event_timestamp(), heartbeat_at))
        )
        .withWatermark(
            "event_at", f"{lead_ms + MAX_DELAY_MS + MAX_OUT_OF_ORDER_MS} milliseconds"
        )
        .filter(F.col("event_at") < heartbeat_at)
    )


class WatermarkedJob(StreamJob):
    """A job that evicts an event's state once the feed's processing time is five days past it.

    If a file arrives after the state for its rows has been evicted, Spark would silently drop
    them. Every row therefore also reaches the sink through a stateless branch, where rows behind
    the watermark are written to the side table along with the unusable ones. Eviction can lag
    slightly behind the watermark, so such a row may also have been processed normally.
    """

    source_table = "app_events"
    table_name: ClassVar[str]
    side_table_name: ClassVar[str]

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.table = StoredTable(spark, f"{home}/{self.table_name}")
        self.set_aside = StoredTable(spark, f"{home}/{self.side_table_name}")

    @abstractmethod
    def is_usable(self) -> Column:
        """Check whether a row can be processed. Only timely rows may qualify."""

    @abstractmethod
    def results(self, valid_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation, watermarked by :func:`with_event_time_watermark`."""

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        results_df = self.results(df.filter(self.is_usable())).select(
            F.struct("*").alias("result")
        )
        combined_df = df.unionByName(results_df, allowMissingColumns=True)
        return {self.table_name: combined_df.writeStream.foreachBatch(self._store)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_max_ms = F.lit(self.table.notes().get(_LATEST_PROCESSED_KEY)).cast(
            "bigint"
        )
        is_late = F.unix_millis(event_timestamp()) <= prev_max_ms - (
            MAX_DELAY_MS + MAX_OUT_OF_ORDER_MS
        )
        is_side_output = F.isnull("result") & (~self.is_usable() | is_late)
        routed_df = batch_df.select(
            "result",
            F.when(is_side_output, F.struct(*batch_df.drop("result").columns)).alias(
                "aside"
            ),
            F.when(self.is_usable(), F.col("processed_ms")).alias("clock"),
        )

        def append_rows(
            table: StoredTable, column: str, metadata: CommitMetadata
        ) -> None:
            output_df = routed_df.filter(F.isnotnull(column)).select(f"{column}.*")
            table.append(
                output_df, {**metadata, _LATEST_PROCESSED_KEY: max_processed_ms}
            )

        with cached(routed_df):
            # This action also runs a retried batch's stateful operators, which Spark requires.
            (max_processed_ms,) = routed_df.agg(
                F.greatest(F.max("clock"), prev_max_ms)
            ).first()
            for table, column in ((self.set_aside, "aside"), (self.table, "result")):
                write_batch_once(table, batch_id, partial(append_rows, table, column))


class EventDedup(WatermarkedJob):
    """Deduplicates events into ``events``; rows that cannot be checked go to ``unchecked``."""

    table_name, side_table_name = "events", "unchecked"

    def is_usable(self) -> Column:
        return F.isnotnull("insert_id") & is_timely()

    def results(self, valid_df: DataFrame) -> DataFrame:
        watermarked_df = with_event_time_watermark(
            deduplicate_within_batches(valid_df, EVENT_KEY)
        )
        return watermarked_df.dropDuplicates([*EVENT_KEY, "event_at"]).drop("event_at")


class HourlyCounts(StreamJob):
    """Updates ``hours`` as late events arrive; events that are not timely go to ``refused``.

    Each batch's counts are added to the stored totals, so files may arrive in any order.
    """

    source_table = "app_events"

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.hours = AggregateTable(
            spark, f"{home}/hours", "hour_start", _merge_hourly_counts
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        hour_ms = floor_to(F.unix_millis(event_timestamp()), HOUR_MS)
        counts_df = df.filter(is_timely()).select(
            F.timestamp_millis(hour_ms).alias("hour_start"),
            "event_name",
            F.lit(1).alias("events"),
            flag(F.col("processed_ms") >= hour_ms + HOUR_MS).alias("late_events"),
            F.col("processed_ms").alias("settled_ms"),
        )
        return {
            "hours": counts_df.writeStream.foreachBatch(
                partial(merge_once, self.hours)
            ),
            "refused": parquet_sink(df.filter(~is_timely()), f"{self.home}/refused"),
        }

    def result(self) -> DataFrame:
        return self.hours.read()


def _merge_hourly_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("hour_start", "event_name").agg(
        F.sum("events").alias("events"),
        F.sum("late_events").alias("late_events"),
        F.max("settled_ms").alias("settled_ms"),
    )


class ViewToBid(WatermarkedJob):
    """Joins each bid to the views in the preceding 30 minutes and appends to ``attributions``.

    Views and bids that cannot be joined, or arrive too late to be, go to ``unmatchable``.
    """

    table_name, side_table_name = "attributions", "unmatchable"

    def read(self, input_dir: str) -> DataFrame:
        return (
            super()
            .read(input_dir)
            .filter(F.col("event_name").isin(VIEW, BID))
            .drop("properties")
        )

    def is_usable(self) -> Column:
        return (
            is_true(non_empty("distinct_id")) & F.isnotnull("auction_id") & is_timely()
        )

    def results(self, valid_df: DataFrame) -> DataFrame:
        dedup_key = [*JOURNEY_KEY, "event_time_ms"]

        def get_distinct_events(event_name: str, time_col: str) -> DataFrame:
            events_df = valid_df.filter(F.col("event_name") == event_name).select(
                *dedup_key, "processed_ms"
            )
            watermarked_df = with_event_time_watermark(
                deduplicate_within_batches(events_df, dedup_key)
            )
            return watermarked_df.select(
                *JOURNEY_KEY, F.col("event_at").alias(time_col)
            ).dropDuplicates()

        # Add a 30-minute bucket to the join key so that a row is compared only with nearby rows,
        # rather than with five days of state for a hot key such as a busy kiosk.
        viewed_ms = F.unix_millis("viewed_at")
        bid_ms = F.unix_millis("bid_at")
        bid_bucket = floor_div(bid_ms, ATTRIBUTION_WINDOW_MS)
        view_bucket = floor_div(viewed_ms, ATTRIBUTION_WINDOW_MS)
        views_df = get_distinct_events(VIEW, "viewed_at").withColumn(
            "period", view_bucket
        )
        bids_df = get_distinct_events(BID, "bid_at").withColumn(
            "period", F.explode(F.array(bid_bucket - 1, bid_bucket))
        )
        max_lag = F.expr(f"INTERVAL {ATTRIBUTION_WINDOW_MS} MILLISECONDS")
        return (
            views_df.join(bids_df, [*JOURNEY_KEY, "period"])
            .filter(
                F.col("bid_at").between(
                    F.col("viewed_at"), F.col("viewed_at") + max_lag
                )
            )
            .select(
                *JOURNEY_KEY,
                "viewed_at",
                "bid_at",
                (bid_ms - viewed_ms).alias("lag_ms"),
            )
        )


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, retaining state only while a duplicate can still arrive."""
    job = EventDedup(spark, new_job_folder(spark, "event_dedup_stream"))
    return replay(job, data_dir, app_events="processed_ms")


def late_event_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts by event time, including events that arrive up to five days late."""
    job = HourlyCounts(spark, new_job_folder(spark, "late_event_hourly_stream"))
    return replay(job, data_dir, app_events="processed_ms")


def view_to_bid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each streamed bid to the views that preceded it; either side may arrive late."""
    job = ViewToBid(spark, new_job_folder(spark, "view_to_bid_stream"))
    return replay(job, data_dir, app_events="processed_ms")
