"""Tests for streaming jobs under restarts, batch replays, out-of-order data and clock skew."""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gavelworks.functions.clock import DAY_MS, HOUR_MS, MAX_DELAY_MS, MINUTE_MS
from gavelworks.plain_sql import load_sql
from gavelworks.plans.events.dedup import EVENT_KEY
from gavelworks.plans.exports.feeds import EVENTS, FEEDS
from gavelworks.sources import files
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table
from gavelworks.streaming.exports import EventIngest
from gavelworks.streaming.job import write_batch_once
from gavelworks.streaming.late_events import (
    EventDedup,
    HourlyCounts,
    ViewToBid,
    event_dedup_stream,
)
from gavelworks.streaming.monitors import FailureAlerts, FeedSilences, SliceCounts
from gavelworks.streaming.replay import write_replay_batches
from gavelworks.streaming.upserts import (
    CurrentProfiles,
    LiveResolutions,
    TitleWatchList,
    people_current_upsert_stream,
)
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    fail_once,
    read_input_records,
    ms,
    records,
    rows,
    run_sql,
    table,
    utc,
)

NOON = ms("2018-12-10 12:00")


def make_event(event_offset, processed_offset, **columns):
    """Build an event with event and processing times given as milliseconds after noon UTC."""
    timestamps = {
        "event_time_ms": NOON + event_offset - 5 * HOUR_MS,
        "processed_ms": NOON + processed_offset,
    }
    return {
        "insert_id": "i",
        "distinct_id": "ann",
        "auction_id": 1,
        **timestamps,
        **columns,
    }


def split_out_of_order_batches(df):
    """Randomly split the rows into two batches with overlapping time ranges."""
    return df.randomSplit([1.0, 1.0], seed=2)


@pytest.fixture
def home(tmp_path):
    return f"{tmp_path}/home"


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    def process_batch(job, batch, *, crash=False):
        """Process one batch. With ``crash``, fail the job after its first write and restart it."""
        batch_df = (
            table(spark, job.source_table, *batch) if isinstance(batch, list) else batch
        )
        batch_df.coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox/{job.source_table}"
        )
        if crash:
            fail_once(monkeypatch, StoredTable, "publish", after=True)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.run(f"{tmp_path}/inbox")
        job.run(f"{tmp_path}/inbox")

    return process_batch


class TestEventIngest:
    @staticmethod
    def stage(spark, input_dir, *processed_offsets):
        for offset in processed_offsets:
            lines_df = EVENTS.lines(table(spark, "app_events", make_event(0, offset)))
            lines_df.coalesce(1).write.mode("append").json(f"{input_dir}/app_events")

    def test_restart_with_pending_files_ingests_exactly_once(
        self, spark, home, tmp_path, monkeypatch, caplog
    ):
        input_dir = f"{tmp_path}/inbox"
        self.stage(spark, input_dir, 30 * DAY_MS, 0, 0)
        job = EventIngest(spark, home)
        job.files_per_batch = 1
        fail_once(monkeypatch, StoredTable, "publish", after=True)
        with pytest.raises(StreamingQueryException):
            job.run(input_dir)
        assert job.result().count() == 1

        with caplog.at_level(logging.INFO, "gavelworks"):
            job.run(input_dir)
            job.run(input_dir)
        assert rows(job.result(), "processed_ms") == [
            (NOON,),
            (NOON,),
            (NOON + 30 * DAY_MS,),
        ]
        batch_logs = [message for message in caplog.messages if "retrieved" in message]
        assert batch_logs == [
            f"events batch {batch_id}: retrieved 1 records" for batch_id in (1, 2)
        ]
        assert len(get_data_file_mtimes(input_dir)) == 3

    def test_owned_source_files_are_deleted_only_after_commit(
        self, spark, home, tmp_path, monkeypatch
    ):
        input_dir = files.create_unique_folder(spark, f"{tmp_path}/inbox")
        self.stage(spark, input_dir, 0)
        (first_file,) = map(Path, get_data_file_mtimes(input_dir))
        job = EventIngest(spark, home)
        fail_once(monkeypatch, StoredTable, "publish", after=False)
        with pytest.raises(StreamingQueryException):
            job.run(input_dir)
        assert first_file.exists()

        self.stage(spark, input_dir, 1)
        job.run(input_dir)
        deadline = time.monotonic() + 10
        while first_file.exists() and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not first_file.exists()
        assert job.result().count() == 2


def test_write_batch_once_detects_checkpoint_reset(spark, home):
    sink = StoredTable(spark, home)
    write_batch_once(sink, 4, lambda metadata: sink.append(spark.range(1), metadata))
    with pytest.raises(RuntimeError, match="reset"):
        write_batch_once(sink, 0, pytest.fail)


class TestEventDedup:
    def test_emits_each_eligible_event_once(self, spark, data_dir):
        eligible_sql = f"""
            SELECT * EXCLUDE (event_at, delay_ms, payload) FROM ({load_sql("timed_events")})
            WHERE insert_id IS NOT NULL AND abs(delay_ms) <= 432000000"""
        events_by_key = defaultdict(list)
        for event in run_sql(eligible_sql, data_dir).to_pylist():
            events_by_key[*map(event.get, EVENT_KEY)].append(event)
        for output_event in records(event_dedup_stream(spark, data_dir)):
            assert output_event in events_by_key.pop(
                tuple(map(output_event.get, EVENT_KEY))
            )
        assert not events_by_key

    def test_retains_state_only_while_duplicates_can_arrive(self, spark, home, deliver):
        job = EventDedup(spark, home)
        skewed_event = make_event(2 * MAX_DELAY_MS, MAX_DELAY_MS, insert_id="fast")
        far_future_event = make_event(900 * DAY_MS, 0, insert_id="wrong")
        null_id_event = make_event(0, 0, insert_id=None)
        deliver(
            job,
            [
                make_event(0, -MAX_DELAY_MS),
                far_future_event,
                null_id_event,
                skewed_event,
            ],
        )
        deliver(
            job,
            [
                make_event(0, MAX_DELAY_MS),
                make_event(0, MAX_DELAY_MS, insert_id="late"),
            ],
            crash=True,
        )
        later_offset = MAX_DELAY_MS + 2 * HOUR_MS
        deliver(job, [make_event(later_offset, later_offset, insert_id="later")])

        assert rows(job.result(), "insert_id") == [
            ("fast",),
            ("i",),
            ("late",),
            ("later",),
        ]
        assert rows(spark.read.parquet(f"{home}/unchecked"), "insert_id") == [
            (None,),
            ("wrong",),
        ]
        state_df = spark.read.format("statestore").load(f"{home}/progress/events")
        assert rows(state_df, "key.insert_id") == [("fast",), ("later",)]


def test_hourly_counts_include_late_events_and_quarantine_past_max_delay(
    spark, home, deliver
):
    job = HourlyCounts(spark, home)
    deliver(job, [make_event(0, 0), make_event(2 * MAX_DELAY_MS, MAX_DELAY_MS)])
    deliver(
        job, [make_event(0, MAX_DELAY_MS), make_event(0, MAX_DELAY_MS + 1)], crash=True
    )
    assert rows(job.result())[0] == (
        utc("2018-12-10 12:00"),
        None,
        2,
        1,
        NOON + MAX_DELAY_MS,
    )
    quarantined_df = spark.read.parquet(f"{home}/refused")
    assert rows(quarantined_df, "processed_ms") == [(NOON + MAX_DELAY_MS + 1,)]


def test_late_view_is_attributed_then_evicted_from_state(spark, home, deliver):
    def make_view(*offsets):
        return make_event(*offsets, event_name="view_auction")

    def make_bid(*offsets):
        return make_event(*offsets, event_name="place_bid")

    job = ViewToBid(spark, home)
    half_hour = 30 * MINUTE_MS
    six_days = 6 * DAY_MS
    deliver(job, [make_bid(half_hour, half_hour), make_view(9 * DAY_MS, MAX_DELAY_MS)])
    late_events = [
        make_view(0, MAX_DELAY_MS),
        make_view(-1, MAX_DELAY_MS - 1),
        make_bid(half_hour, MAX_DELAY_MS),
    ]
    deliver(
        job,
        [*late_events, make_bid(six_days, six_days), make_view(six_days + 1, six_days)],
    )

    assert rows(job.result(), "viewed_at", "lag_ms") == [
        (utc("2018-12-10 12:00"), half_hour)
    ]
    state_reader = spark.read.format("statestore")
    checkpoint_dir = f"{home}/progress/attributions"
    assert [
        state_reader.load(checkpoint_dir, joinSide=side).count()
        for side in ("left", "right")
    ] == [2, 2]


def test_slice_counts_are_merged_across_batches(spark, home, deliver):
    job = SliceCounts(spark, home)
    deliver(job, [make_event(0, 5)])
    deliver(
        job,
        [make_event(0, 5, distinct_id=""), make_event(0, 119_999, event_time_ms=None)],
        crash=True,
    )
    counts = rows(job.result(), "slice_start_ms", "records", "untimed", "anonymous")
    assert counts == [(NOON, 3, 1, 1)]


def test_restart_does_not_duplicate_alerts(spark, home, deliver):
    def make_failures(*offsets):
        return [
            make_event(0, offset, event_name="http_error", properties='{"status":500}')
            for offset in offsets
        ]

    job = FailureAlerts(spark, home)
    deliver(job, make_failures(1, 7))
    assert job.result().isEmpty()
    deliver(job, make_failures(7, 9, 300_000), crash=True)
    assert rows(job.result()) == [(NOON, 4, NOON + 7, NOON + 9)]


def test_feed_gap_spans_batches_containing_only_the_other_feed(spark, home, tmp_path):
    job = FeedSilences(spark, home)
    for batch in [([0, 300_000], []), ([], [450_000, None]), ([600_001], [450_000])]:
        for feed, timestamps in zip(FEEDS, batch):
            batch_df = table(
                spark, feed.source_table, *({feed.clock: ts} for ts in timestamps)
            )
            batch_df.write.mode("append").parquet(
                f"{tmp_path}/inbox/{feed.source_table}"
            )
        job.run(f"{tmp_path}/inbox")
    assert rows(job.result()) == [("events", 300_000, 600_001, 2)]
    assert job.last_heard() == {"events": 600_001, "people": 450_000}


class TestFilesOutOfOrder:
    """The streaming source reads one file per micro-batch, starting with the newest data."""

    @pytest.fixture
    def follow(self, spark, tmp_path):
        def run_stream(job, *batches):
            (tmp_path / "inbox/people_profiles").mkdir(parents=True)
            for batch in batches:
                batch_df = table(spark, "app_events", *batch).coalesce(1)
                batch_df.write.mode("append").parquet(f"{tmp_path}/inbox/app_events")
            job.files_per_batch = 1
            job.run(f"{tmp_path}/inbox")
            return job

        return run_stream

    NEWEST_FIRST = [
        [make_event(days * DAY_MS, days * DAY_MS)] for days in (30, 29, 28, 0)
    ]

    def test_slice_counts_include_all_rows(self, spark, home, follow):
        job = follow(SliceCounts(spark, home), *self.NEWEST_FIRST)
        assert rows(job.result(), "records") == [(1,)] * 4

    def test_hourly_counts_include_all_rows(self, spark, home, follow):
        job = follow(HourlyCounts(spark, home), *self.NEWEST_FIRST)
        assert rows(job.result(), "events") == [(1,)] * 4

    def test_quarantines_event_too_old_to_deduplicate(self, spark, home, follow):
        job = follow(EventDedup(spark, home), *self.NEWEST_FIRST)
        assert rows(job.result(), "processed_ms") == [
            (NOON + n * DAY_MS,) for n in (28, 29, 30)
        ]
        assert rows(job.set_aside.read(), "processed_ms") == [(NOON,)]

    def test_quarantines_bid_after_view_state_is_evicted(self, spark, home, follow):
        def make_events(name, *days):
            return [
                make_event(day * DAY_MS, day * DAY_MS, event_name=name) for day in days
            ]

        first_batch = make_events("view_auction", 0, 30) + make_events("place_bid", 29)
        later_batches = make_events("view_auction", 28), make_events("place_bid", 0, 28)
        job = follow(ViewToBid(spark, home), first_batch, *later_batches)
        assert rows(job.result(), "bid_at") == [(utc("2019-01-07 12:00"),)]
        assert rows(job.set_aside.read(), "event_name", "processed_ms") == [
            ("place_bid", NOON)
        ]

    def test_retracts_gap_filled_or_split_by_later_file(self, spark, home, follow):
        def make_records(*minutes):
            return [{"processed_ms": minute * MINUTE_MS} for minute in minutes]

        job = follow(
            FeedSilences(spark, home), make_records(10, 18, 30), make_records(0, 14, 20)
        )
        gaps = rows(job.result(), "last_record_ms", "next_record_ms")
        assert gaps == [(0, 10 * MINUTE_MS), (20 * MINUTE_MS, 30 * MINUTE_MS)]


class TestCurrentProfiles:
    @staticmethod
    def check(result_df, data_dir):
        def sort_key(change):
            sort_values = map(change.get, ("time_ms", "last_seen_ms", "properties"))
            return [(value is not None, value) for value in sort_values]

        changes_by_user = defaultdict(list)
        for change in read_input_records(data_dir, "people_profiles"):
            if change["time_ms"] is not None:
                changes_by_user[change["distinct_id"]].append(change)
        for profile in records(result_df):
            user_changes = changes_by_user.pop(profile["distinct_id"])
            assert profile.pop("first_time_ms") == min(
                change["time_ms"] for change in user_changes
            )
            assert profile in user_changes
            assert sort_key(profile) == max(map(sort_key, user_changes))
        assert not changes_by_user

    def test_keeps_latest_profile_per_user(self, spark, data_dir):
        self.check(people_current_upsert_stream(spark, data_dir), data_dir)

    def test_ignores_stale_updates_and_replayed_batches(
        self, spark, awkward, home, deliver
    ):
        job = CurrentProfiles(spark, home)
        for batch_df in split_out_of_order_batches(
            read_table(spark, awkward, job.source_table)
        ):
            deliver(job, batch_df, crash=True)
        self.check(job.result(), awkward)


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [(LiveResolutions, "resolutions_stream"), (TitleWatchList, "title_problem_stream")],
)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, awkward, home, deliver, job_type, statement
):
    job = job_type(spark, home, awkward)
    for batch_df in split_out_of_order_batches(
        read_table(spark, awkward, job.source_table)
    ):
        deliver(job, batch_df, crash=True)
    assert_matches_sql(job.result(), load_sql(statement), awkward)


def test_replay_batches_contain_each_row_once_in_ascending_order(spark, home):
    ids_df = spark.range(90).select(F.nullif("id", F.lit(50)).alias("id"))
    batches = [
        rows(spark.read.parquet(path))
        for path in write_replay_batches(ids_df, "id", home)
    ]
    assert all(20 < len(batch) < 40 for batch in batches)
    assert sum(batches, []) == rows(ids_df)
