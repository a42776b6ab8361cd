"""Compare profile changes and history with plain Python reference implementations."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date
from itertools import groupby, pairwise

import pytest

from gavelworks.functions.clock import DAY_MS, epoch_ms_to_date
from gavelworks.operators.upsert import UpsertTable
from gavelworks.plans.exports.feeds import EVENTS, PEOPLE, feed_table
from gavelworks.plans.people.changes import (
    people_property_changes,
    get_property_changes,
)
from gavelworks.plans.people.erasure import erase_people
from gavelworks.plans.people.history import ProfileHistory
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table
from tests.support import (
    get_data_file_mtimes,
    fail_once,
    read_input_records,
    rows,
    parse_strict_json,
    table,
)


def read_timelines(data_dir):
    """Return each person's snapshots as (time, parsed properties) pairs in time order."""
    payloads = defaultdict(lambda: defaultdict(list))
    for row in read_input_records(data_dir, "people_profiles"):
        if row["time_ms"] is not None and isinstance(
            parse_strict_json(row["properties"]), dict
        ):
            payloads[row["distinct_id"]][row["time_ms"]].append(row["properties"])
    return {
        person: [(time, json.loads(max(by_time[time]))) for time in sorted(by_time)]
        for person, by_time in sorted(payloads.items())
    }


def make_profiles(spark, payloads):
    snapshots = (
        {"distinct_id": "ann", "time_ms": time, "properties": payload}
        for time, payload in payloads.items()
    )
    return table(spark, "people_profiles", *snapshots)


def test_property_changes_compare_json_values(spark, data_dir):
    expected = []
    for person, timeline in read_timelines(data_dir).items():
        for (prev_time, old_props), (time, new_props) in pairwise(timeline):
            for name in sorted(old_props | new_props):
                distinct_values = {
                    json.dumps(props.get(name), sort_keys=True)
                    for props in (old_props, new_props)
                }
                change = (
                    "added"
                    if name not in old_props
                    else "removed" if name not in new_props else None
                )
                if change or len(distinct_values) == 2:
                    expected.append(
                        (person, time, name, change or "changed", prev_time)
                    )
    assert rows(people_property_changes(spark, data_dir)) == expected


def test_property_changes_ignore_json_formatting(spark):
    payloads = {
        1: '{"n": 100, "list": [7, "é"], "text": "1.0"}',
        2: '{"list": [7.0, "\\u00e9"], "n": 1e2, "text": "1"}',
    }
    assert rows(get_property_changes(make_profiles(spark, payloads)), "member") == [
        ("text",)
    ]


def test_numbers_are_compared_exactly_at_any_depth(spark):
    pairs = {
        "large": ("10000000", "1e7"),
        "small": ("0.0001", "1E-4"),
        "zero": ("-0.0", "0e5"),
        "nested": ('[{"a": 10000000, "b": -0.0001}]', '[{"b": -10e-5, "a": 1.0e+7}]'),
        "long": ("1234567890123456789", "1.234567890123456789e18"),
        "last digit": ("1234567890123456789", "1234567890123456788"),
        "sign": ("1", "-1"),
        "type": ("1", '[0, "1e0"]'),
        "null": ("null", '"null"'),
    }
    payloads = {
        version: "{%s}"
        % ", ".join(f'"{name}": {pair[version]}' for name, pair in pairs.items())
        for version in (0, 1)
    }
    changes = rows(
        get_property_changes(make_profiles(spark, payloads)), "member", "change"
    )
    assert changes == [
        (name, "changed") for name in ("last digit", "null", "sign", "type")
    ]


def test_erasure_deletes_linked_ids_on_retry_and_preserves_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_identify_event(day, distinct_id, previous_id):
        event = {
            "event_name": "identify",
            "properties": json.dumps({"previous_id": previous_id}),
        }
        return {"distinct_id": distinct_id, "processed_ms": day * DAY_MS, **event}

    def write_feed_table(feed, *records):
        target = feed_table(spark, f"{tmp_path}/{feed.name}")
        source_df = table(spark, feed.source_table, *records)
        target.append(source_df.withColumn("export_date", epoch_ms_to_date(feed.clock)))
        return target

    identify_events = [
        make_identify_event(0, "ann", "phone"),
        make_identify_event(1, "phone", "cookie"),
        make_identify_event(2, "bob", "tablet"),
    ]
    events = write_feed_table(
        EVENTS,
        *identify_events,
        make_identify_event(0, "", "ann"),
        make_identify_event(0, None, "ann"),
    )
    people = write_feed_table(
        PEOPLE,
        *(
            {"distinct_id": distinct_id}
            for distinct_id in ("cookie", "cookie", "bob", "cy")
        ),
    )
    requests_df = spark.createDataFrame(
        [("ann",), ("ann",), ("cy",), ("",)], "distinct_id string"
    )
    unaffected_mtimes = get_data_file_mtimes(f"{events.path}/export_date=1970-01-03")

    fail_once(monkeypatch, StoredTable, "publish", after=True)
    with pytest.raises(InterruptedError):
        erase_people(events, people, requests_df)
    assert rows(erase_people(events, people, requests_df)) == [
        ("events", date(1970, 1, 1), 3, 2, 1),
        ("events", date(1970, 1, 2), 1, 0, 1),
        ("events", date(1970, 1, 3), 1, 1, 0),
        ("people", None, 1, 1, 0),
    ]
    assert rows(spark.read.parquet(events.path), "distinct_id") == [
        (None,),
        ("",),
        ("bob",),
    ]
    assert rows(people.read(), "distinct_id") == [("bob",)]
    assert (
        get_data_file_mtimes(f"{events.path}/export_date=1970-01-03")
        == unaffected_mtimes
    )


def test_late_arriving_change_splits_validity_interval_on_retry(
    spark, tmp_path, monkeypatch
):
    history = ProfileHistory(spark, str(tmp_path))
    history.merge(make_profiles(spark, {10: '{"plan": "pro"}', 30: '{"plan": "pro"}'}))
    assert rows(history.versions.read()) == [("ann", 1, "pro", None, 10, None, True)]

    late_df = make_profiles(spark, {20: '{"plan": "basic"}'})
    fail_once(monkeypatch, UpsertTable, "merge", after=False)
    with pytest.raises(InterruptedError):
        history.merge(late_df)
    history.merge(late_df)
    assert rows(history.versions.read()) == [
        ("ann", 1, "pro", None, 10, 20, False),
        ("ann", 2, "basic", None, 20, 30, False),
        ("ann", 3, "pro", None, 30, None, True),
    ]


def test_history_is_independent_of_batching(spark, awkward, tmp_path):
    def get_tracked_values(snapshot):
        values = map(snapshot[1].get, ("plan", "region"))
        return [value if isinstance(value, str) else None for value in values]

    expected = []
    for person, timeline in read_timelines(awkward).items():
        starts = [
            (tracked, next(run)[0])
            for tracked, run in groupby(timeline, get_tracked_values)
        ]
        for version, ((tracked, start), (_, end)) in enumerate(
            pairwise([*starts, ([], None)]), 1
        ):
            expected.append((person, version, *tracked, start, end, end is None))

    history = ProfileHistory(spark, str(tmp_path))
    for batch_df in read_table(spark, awkward, "people_profiles").randomSplit(
        [1.0, 1.0], seed=1
    ):
        history.merge(batch_df)
    assert rows(history.versions.read()) == expected
