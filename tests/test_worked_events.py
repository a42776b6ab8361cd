"""Tests for feed and status log analytics and monitoring against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from gavelworks.functions.clock import DAY_MS, HOUR_MS
from tests.support import ms, utc


def make_event(user, name, wall_clock, **columns):
    fields = {"distinct_id": user, "event_name": name, "event_time_ms": ms(wall_clock)}
    return {"processed_ms": 0, "auction_id": 1, **fields, **columns}


def status(status_id, auction_id, name, time=None, **columns):
    fields = {"status_name": name, "status_time": time and utc(f"2018-12-10 {time}")}
    return {"id": status_id, "auction_id": auction_id, **fields, **columns}


def test_http_500_bursts_at_window_boundaries(job_rows):
    def make_failures(*timestamps, status="500"):
        failure = {"event_name": "http_error", "properties": f'{{"status": {status}}}'}
        return [{"processed_ms": ts, **failure} for ts in timestamps]

    just_inside = make_failures(0, 1, 299_999)
    just_outside = make_failures(1_000_000, 1_000_001, 1_300_000) + make_failures(
        1_000_002, status='"500"'
    )
    two_incidents = make_failures(*[2_000_000] * 3, 2_299_999, *[2_599_999] * 3)
    assert job_rows(
        "http_500_bursts", app_events=just_inside + just_outside + two_incidents
    ) == [
        (299_999, 299_999, 1, 3),
        (2_000_000, 2_299_999, 4, 4),
        (2_599_999, 2_599_999, 3, 3),
    ]


def test_session_times_out_after_30_elapsed_minutes_of_inactivity(job_rows):
    events = [
        make_event("ann", "view_auction", "2018-12-10 10:00"),
        make_event("ann", "place_bid", "2018-12-10 10:29"),
        make_event(
            "ann", "place_bid", "2018-12-10 10:29", processed_ms=9, auction_id=2
        ),
        make_event("ann", "search", "2018-12-10 10:59", auction_id=None),
        make_event("bob", "search", "2018-11-04 01:50"),
        make_event("bob", "search", "2018-11-04 02:05"),
        make_event("", "search", "2018-12-10 10:00"),
    ]
    assert job_rows("event_sessions", app_events=events) == [
        ("ann", 1, utc("2018-12-10 15:00"), utc("2018-12-10 15:29"), 2, 1, 2),
        ("ann", 2, utc("2018-12-10 15:59"), utc("2018-12-10 15:59"), 1, 0, 0),
        ("bob", 1, utc("2018-11-04 05:50"), utc("2018-11-04 05:50"), 1, 0, 1),
        ("bob", 2, utc("2018-11-04 07:05"), utc("2018-11-04 07:05"), 1, 0, 1),
    ]


def test_dedup_keeps_earliest_processed_record(job_rows):
    events = [
        {"insert_id": "a", "processed_ms": 9, "properties": "a"},
        {"insert_id": "a", "processed_ms": 5, "properties": "z", "auction_id": 1},
        {"insert_id": "a", "processed_ms": 5, "properties": "b", "auction_id": 2},
        {"insert_id": "a", "processed_ms": 7, "distinct_id": "reuser"},
        *({"processed_ms": ts} for ts in (1, 1, 2)),
    ]
    assert job_rows("event_dedup", app_events=events) == [
        (None, None, None, None, 1, None, None, 2, 1),
        (None, None, None, None, 2, None, None, 1, 2),
        ("a", None, None, None, 5, 2, "b", 3, 9),
        ("a", "reuser", None, None, 7, None, None, 1, 7),
    ]


def test_funnel_counts_only_ordered_steps_within_one_day(job_rows):
    events = [
        *(
            make_event(user, "view_auction", "2018-12-10 10:00")
            for user in ("ann", "bob", "cy", "dee")
        ),
        make_event("ann", "place_bid", "2018-12-10 10:00"),
        make_event("ann", "checkout", "2018-12-11 10:00"),
        make_event("bob", "checkout", "2018-12-10 10:01"),
        make_event("bob", "place_bid", "2018-12-10 10:02"),
        make_event("cy", "place_bid", "2018-12-10 09:59"),
        make_event("dee", "place_bid", "2018-12-11 10:00:00.001"),
    ]
    assert job_rows("bid_funnel", app_events=events) == [
        (date(2018, 12, 10), 4, 2, 1, 0.5, 60.0)
    ]


def test_retention_weeks_start_on_monday(job_rows):
    active_days = [
        ("ann", "03"),
        ("ann", "04"),
        ("ann", "17"),
        ("bob", "09"),
        ("bob", "10"),
        ("guest", "03"),
    ]
    assert job_rows(
        "weekly_retention",
        app_events=[
            make_event(user, "search", f"2018-12-{day}") for user, day in active_days
        ],
        people_profiles=[{"distinct_id": user} for user in ("ann", "ann", "bob")],
    ) == [
        (date(2018, 12, 3), 0, 2, 2, 1.0),
        (date(2018, 12, 3), 1, 1, 2, 0.5),
        (date(2018, 12, 3), 2, 1, 2, 0.5),
    ]


def test_engagement_excludes_duplicates_and_events_after_auction_end(job_rows):
    def make_bid(user, time, amount, **columns):
        return make_event(
            user, "place_bid", time, properties=f'{{"amount": {amount}}}', **columns
        )

    events = [
        make_bid("ann", "2018-12-10 10:00", 50),
        make_bid("ann", "2018-12-10 10:00", 50, processed_ms=9),
        make_bid("ann", "2018-12-10 10:00", '"90"'),
        make_bid("bob", "2018-12-10 10:00:00.001", 70),
        make_event("cy", "view_auction", "2018-12-09"),
        make_event("", "watch", "2018-12-09"),
    ]
    auctions = [
        {"id": 1, "dealer_id": 7, "sold": True, "end_time": utc("2018-12-10 15:00")}
    ]
    actual = job_rows("auction_engagement", app_events=events, auctions=auctions)
    assert actual == [(1, 7, True, 1, 1, 2, 2, 1, 50.0)]


def test_lateness_profile_assigns_delay_to_first_matching_bucket(job_rows):
    delays = [
        -1,
        0,
        120_000,
        120_001,
        HOUR_MS,
        DAY_MS,
        DAY_MS + 1,
        5 * DAY_MS,
        5 * DAY_MS + 1,
    ]
    event_times = [None, *(ms("2018-12-10 07:00") - delay for delay in delays)]
    events = [
        {"processed_ms": ms("2018-12-10 12:00"), "event_time_ms": ts}
        for ts in event_times
    ]
    assert job_rows("event_lateness_profile", app_events=events) == [
        (date(2018, 12, 10), 10, 1, 1, 2, 2, 1, 2, 1, 5 * DAY_MS + 1)
    ]


def test_hourly_volume_anomalies_use_trailing_seven_day_baseline(job_rows):
    baseline_counts = [18, 18, 20, 20, 22, 22, 90]
    events = [
        {"processed_ms": day * DAY_MS + hour * HOUR_MS}
        for hour, latest_count in enumerate([31, 30, 10, 9])
        for day, record_count in enumerate([*baseline_counts, latest_count])
        for _ in range(record_count)
    ]
    actual = job_rows("feed_volume_anomalies", app_events=events)
    assert {row[2:] for row in actual[: 7 * 24]} == {(None, None, "unknown")}
    assert actual[7 * 24 :] == [
        (utc("1970-01-08 00:00"), 31, 20, 2, "spike"),
        (utc("1970-01-08 01:00"), 30, 20, 2, "normal"),
        (utc("1970-01-08 02:00"), 10, 20, 2, "normal"),
        (utc("1970-01-08 03:00"), 9, 20, 2, "drop"),
    ]


def test_schema_drift_lists_payload_fields_by_type(job_rows):
    payloads = [
        '{"a": 1, "a.b": null}',
        '{"a": "1"}',
        '{"a": 2.5}',
        "{}",
        "[1]",
        '{"a": ',
    ]
    assert job_rows(
        "payload_schema_drift",
        app_events=[
            {"processed_ms": n * DAY_MS, "properties": p}
            for n, p in enumerate(payloads)
        ],
        people_profiles=[
            {"distinct_id": "ann", "properties": '{"\\u0041": {"b": []}}'}
        ],
    ) == [
        ("events", "a", "number", 2, 0.5, date(1970, 1, 1), date(1970, 1, 3)),
        ("events", "a", "string", 1, 0.25, date(1970, 1, 2), date(1970, 1, 2)),
        ("events", "a.b", "null", 1, 0.25, date(1970, 1, 1), date(1970, 1, 1)),
        ("people", "A", "object", 1, 1.0, None, None),
    ]


def test_key_audit_counts_orphans_and_unreferenced_parents(job_rows):
    actual = job_rows(
        "orphan_key_audit",
        auctions=[{"id": 1}, {"id": 2}],
        auction_payments=[{"auction_id": key} for key in (1, 1, None, 8, 8, 8, 9)],
        vehicle_titles=[{"id": 5, "auction_id": 2, "deleted": True}],
        title_notes=[{"id": 1, "title_id": 5}, {"id": 2, "title_id": 2}],
    )
    assert actual == [
        ("auction_arbitrations", 0, 0, 0, 0, 2, 0),
        ("auction_payments", 7, 1, 4, 2, 1, 2),
        ("auction_status", 0, 0, 0, 0, 2, 0),
        ("auction_transports", 0, 0, 0, 0, 2, 0),
        ("condition_answers", 0, 0, 0, 0, 2, 0),
        ("title_notes", 2, 0, 1, 1, 0, 1),
        ("vehicle_titles", 1, 0, 0, 0, 1, 1),
    ]


def test_latest_status_is_last_inserted_record(job_rows):
    status_log = [
        status(1, 7, "active", "15:00", notes="old"),
        status(2, 7, None, "14:00"),
        status(3, 8, None, "15:00"),
        status(4, 8, "sold", notes="untimed"),
        status(5, None, "sold"),
    ]
    assert job_rows("latest_auction_status", auction_status=status_log) == [
        (7, 2, "active", 2, None, None, datetime(2018, 12, 10, 9), True),
        (8, 2, None, 4, "sold", "untimed", None, False),
    ]


def test_transition_durations_exclude_null_and_backdated_timestamps(job_rows):
    end_statuses = [
        ("sold", "10:01"),
        ("sold", "10:04"),
        ("sold", "09:00"),
        ("sold", None),
        ("Sold", None),
    ]
    status_log = [status(n, n, "active", "10:00") for n in range(5)]
    status_log += [
        status(9, 0, None),
        *(status(10 + n, n, *end) for n, end in enumerate(end_statuses)),
    ]
    assert job_rows("auction_status_transitions", auction_status=status_log) == [
        ("active", "Sold", 1, 0.2, 1, 0, None, None),
        ("active", "sold", 4, 0.8, 1, 1, 150.0, 240.0),
    ]
