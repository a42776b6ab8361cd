"""Tests that approximate jobs stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gavelworks.functions.clock import DAY_MS, HOUR_MS
from gavelworks.plain_sql import load_sql
from gavelworks.plans.events.audience import (
    ActiveSenderSketches,
    active_users_approx,
    find_heavy_senders,
    heavy_senders_approx,
)
from gavelworks.plans.monitoring.lateness import (
    estimate_delay_percentiles,
    lateness_quantiles_approx,
)
from tests.support import read_input_records, ms, rows, run_sql

QUANTILES = (0.5, 0.9, 0.95, 0.99)


def test_active_sender_estimates_are_close_to_exact_counts(spark, data_dir):
    senders_by_day = defaultdict(list)
    for event in read_input_records(data_dir, "app_events"):
        if event["distinct_id"]:
            senders_by_day[event["processed_ms"] // DAY_MS].append(event["distinct_id"])

    actual_rows = rows(active_users_approx(spark, data_dir))
    actual_by_day = {ms(str(day)) // DAY_MS: metrics for day, *metrics in actual_rows}
    assert actual_by_day.keys() == senders_by_day.keys()
    for day, (record_count, *estimates) in actual_by_day.items():
        exact_counts = [
            len(
                {
                    sender
                    for offset in range(window_days)
                    for sender in senders_by_day.get(day - offset, ())
                }
            )
            for window_days in (1, 7, 28)
        ]
        assert record_count == len(senders_by_day[day])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_daily_sketches_stay_small_and_writes_are_idempotent(spark, tmp_path):
    day = F.floor(F.col("id") / 100_000)
    events_df = spark.range(300_000).select(
        (F.col("id") - day * 50_000).cast("string").alias("distinct_id"),
        (day * DAY_MS).alias("processed_ms"),
    )
    sketches = ActiveSenderSketches(spark, str(tmp_path))
    sketches.store_days(events_df)
    sketches.store_days(events_df.filter("processed_ms = 0"))

    assert (
        max(len(sketch) for (sketch,) in rows(sketches.table.read(), "senders"))
        < 40_000
    )
    daily_rows = rows(sketches.estimates(), "processed_date", "records", "users_7d")
    assert [record_count for _, record_count, _ in daily_rows] == [100_000] * 3
    assert [users for *_, users in daily_rows] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.05
    )


def test_heavy_senders_are_exactly_those_meeting_share_threshold(spark, data_dir):
    events = read_input_records(data_dir, "app_events")
    sender_counts = Counter(
        event["distinct_id"] for event in events if event["distinct_id"]
    )
    total = sender_counts.total()
    assert rows(heavy_senders_approx(spark, data_dir)) == sorted(
        (sender, count, total)
        for sender, count in sender_counts.items()
        if 200 * count >= total
    )


def test_detects_sender_at_threshold_among_many_single_event_senders(spark):
    row_id = F.col("id")
    unique_sender = row_id.cast("string")
    sender = (
        F.when(row_id < 500, "heavy")
        .when(row_id < 999, "nearly")
        .otherwise(unique_sender)
    )
    events_df = spark.range(100_000).select(sender.alias("distinct_id"))
    assert rows(find_heavy_senders(events_df)) == [("heavy", 500, 100_000)]


def test_delay_percentiles_are_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    query = f"FROM ({load_sql('timed_events')}) WHERE delay_ms IS NOT NULL ORDER BY delay_ms"
    for event in (
        run_sql(query, data_dir).select(["event_name", "delay_ms"]).to_pylist()
    ):
        delays[event["event_name"]].append(event["delay_ms"])

    actual_rows = rows(lateness_quantiles_approx(spark, data_dir))
    assert {row[0]: row[1] for row in actual_rows} == {
        name: len(values) for name, values in delays.items()
    }
    for name, count, *estimates in actual_rows:
        for quantile, estimate in zip(QUANTILES, estimates):
            left = bisect_left(delays[name], estimate)
            right = bisect_right(delays[name], estimate)
            rank_error = min(
                abs(rank - quantile * count) for rank in range(left + 1, right + 1)
            )
            assert rank_error <= 0.001 * count + 1


def test_delay_percentiles_are_within_rank_error_across_many_partitions(spark):
    count = 400_009
    events_df = spark.range(count, numPartitions=40).select(
        F.lit("view").alias("event_name"),
        F.lit(0).alias("event_time_ms"),
        (5 * HOUR_MS + F.col("id") * 7919 % count).alias("processed_ms"),
    )
    ((_, _, *estimates),) = rows(estimate_delay_percentiles(events_df))
    assert estimates == pytest.approx([q * count for q in QUANTILES], abs=0.001 * count)
