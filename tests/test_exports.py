"""Tests that exports never lose or duplicate records across reruns and interruptions."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gavelworks.plans.exports.backfill import backfill
from gavelworks.plans.exports.compaction import compact_days, compact_event_table
from gavelworks.plans.exports.feeds import EVENTS, PEOPLE, TimeRange, feed_table
from gavelworks.plans.exports.interval import export_interval
from gavelworks.plans.exports.payload_load import (
    PAYLOAD_SCHEMA,
    InvalidRecordError,
    load_records,
)
from gavelworks.plans.exports.repair import repair_slices
from gavelworks.plans.exports.resume import ResumableExport
from gavelworks.plans.exports.run import ExportError, export_feeds
from gavelworks.plans.exports.settings import ExportSettings
from gavelworks.plans.exports.steps import FeedExporter
from gavelworks.sources import files
from gavelworks.sources.load_schema import InvalidSchemaError
from gavelworks.sources.stored import StoredTable
from tests.support import (
    get_data_file_mtimes,
    fail_once,
    ms,
    rows,
    table,
    utc,
    write_tables,
)

MIDNIGHT = ms("2018-12-10")
OFFSETS = [-60_000, -1, 0, 0, 119_999, 120_000, 240_000]
EVENT_ROWS = [{"processed_ms": MIDNIGHT + offset} for offset in OFFSETS]


@pytest.fixture
def events(spark):
    return table(spark, "app_events", *EVENT_ROWS)


@pytest.fixture
def places(tmp_path):
    return f"{tmp_path}/staging", f"{tmp_path}/events"


@pytest.fixture
def export(events, places):
    return FeedExporter(EVENTS, events, *places)


def offsets(df):
    return [processed_ms - MIDNIGHT for (processed_ms,) in rows(df, "processed_ms")]


class TestScheduledRun:
    def test_interval_start_is_truncated_to_minute(self):
        expected = TimeRange(1544400000000, 1544400120000)
        assert TimeRange.of_run(datetime(2018, 12, 10, 0, 0, 28, 123456)) == expected
        assert (
            TimeRange.of_run(datetime.fromisoformat("2018-12-09T19:00:59-05:00"))
            == expected
        )

    def test_reruns_are_idempotent_and_adjacent_intervals_do_not_overlap(
        self, events, places, export
    ):
        def run_export(run_time):
            return offsets(export_interval(EVENTS, events, utc(run_time), *places))

        assert run_export("2018-12-10 00:00:28") == [0, 0, 119_999]
        assert run_export("2018-12-10 00:02:00") == [120_000]
        assert run_export("2018-12-10 00:00:59") == [0, 0, 119_999]
        assert offsets(export.table.read()) == [0, 0, 119_999, 120_000]
        assert run_export("2018-12-09 23:59:00") == [-60_000, -1, 0, 0]
        assert offsets(export.table.read()) == OFFSETS[:-1]
        assert not get_data_file_mtimes(places[0])

    def test_empty_interval_reports_zero_records_and_creates_table(
        self, export, caplog
    ):
        with caplog.at_level(logging.INFO, "gavelworks"):
            assert export.run(TimeRange(0, 120_000)) == 0
        assert "data/19700101-events_interval-0: retrieved 0 records" in caplog.messages
        assert export.table.read().count() == 0

    def test_profiles_are_staged_by_date_feed_and_start_with_zoned_timestamps(
        self, spark, places
    ):
        profiles_df = table(
            spark, "people_profiles", {"distinct_id": "ann", "time_ms": 1544400028123}
        )
        FeedExporter(PEOPLE, profiles_df, *places).extract(
            TimeRange(MIDNIGHT, MIDNIGHT + 120_000)
        )
        (staged_path,) = get_data_file_mtimes(places[0])
        assert "/data/20181210-people_interval-1544400000000." in staged_path
        record = json.loads(Path(staged_path).read_text())
        assert record["time"] == "2018-12-10T00:00:28.123 America/New_York"

    def test_failed_load_keeps_staged_files_and_leaves_table_unchanged(
        self, export, places, monkeypatch
    ):
        fail_once(monkeypatch, StoredTable, "publish", after=False)
        with pytest.raises(InterruptedError):
            export.run()
        assert get_data_file_mtimes(places[0])
        assert not export.table.exists()

    def test_load_fails_when_staged_lines_are_missing(self, export, places):
        staged = export.extract(TimeRange())
        Path(min(get_data_file_mtimes(places[0]))).write_text("")
        with pytest.raises(OSError, match="5 of its 7 lines"):
            export.load(staged)


class TestBackfill:
    def test_consecutive_ranges_match_full_backfill(self, events, places):
        partial_df = backfill(
            EVENTS, events, *places, TimeRange(None, MIDNIGHT + 120_000)
        )
        assert offsets(partial_df) == OFFSETS[:5]
        assert (
            offsets(backfill(EVENTS, events, *places, TimeRange(MIDNIGHT + 120_000)))
            == OFFSETS
        )
        assert offsets(backfill(EVENTS, events, *places)) == OFFSETS

    def test_overwrites_only_requested_slice(self, events, places):
        backfill(EVENTS, events, *places)
        result_df = backfill(
            EVENTS, events.limit(0), *places, TimeRange(MIDNIGHT, MIDNIGHT + 120_000)
        )
        assert offsets(result_df) == [-60_000, -1, 120_000, 240_000]

    def test_rejects_range_not_aligned_to_slice_boundaries(self, events, places):
        with pytest.raises(ValueError, match="between slices"):
            backfill(EVENTS, events, *places, TimeRange(MIDNIGHT + 1))


class TestBothFeeds:
    @pytest.fixture
    def feeds(self, spark, tmp_path):
        profiles = [
            {"distinct_id": "ann", "time_ms": MIDNIGHT},
            {"distinct_id": "untimed"},
        ]
        return write_tables(
            tmp_path / "data", app_events=EVENT_ROWS, people_profiles=profiles
        )

    @pytest.fixture
    def settings(self, tmp_path):
        return ExportSettings.from_json('{"retry_delay_seconds": 0}', str(tmp_path))

    def test_settings_apply_defaults_and_reject_unknown_keys(self):
        parsed_settings = ExportSettings.from_json(
            '{"dataset": "s3a://b/d", "people_table": "p"}', "/home"
        )
        assert parsed_settings.staging_dir == "/home/staging"
        assert list(parsed_settings.targets().values()) == [
            "s3a://b/d/events",
            "s3a://b/d/p",
        ]
        with pytest.raises(ValueError, match="peoples_table"):
            ExportSettings.from_json('{"peoples_table": "p"}', "/home")

    def test_invalid_schema_aborts_both_feeds_before_any_write(
        self, spark, feeds, tmp_path
    ):
        (tmp_path / "bad.json").write_text("[")
        settings_json = json.dumps({"people_schema": f"{tmp_path}/bad.json"})
        with pytest.raises(InvalidSchemaError):
            export_feeds(
                spark,
                feeds,
                ExportSettings.from_json(settings_json, f"{tmp_path}/home"),
            )
        assert not (tmp_path / "home").exists()

    @pytest.mark.parametrize(
        ("step", "after"), [("extract", False), ("load", True), ("clean_up", True)]
    )
    def test_failed_step_is_retried_without_duplicating_records(
        self, spark, feeds, settings, monkeypatch, step, after
    ):
        fail_once(monkeypatch, FeedExporter, step, after=after)
        manifest_df = export_feeds(spark, feeds, settings)
        totals_df = manifest_df.groupBy("feed").sum(
            "records_extracted", "records_loaded"
        )
        assert rows(totals_df) == [("events", 7, 7), ("people", 1, 1)]
        assert not get_data_file_mtimes(settings.staging_dir)

    def test_failing_feed_does_not_block_other_feed(self, spark, feeds, settings):
        Path(feeds, "app_events.parquet").write_text(
            "a corrupted file, made up for the test"
        )
        with pytest.raises(ExportError) as exc_info:
            export_feeds(spark, feeds, settings)
        assert list(exc_info.value.errors) == ["events"]
        assert rows(exc_info.value.manifest, "feed", "records_loaded") == [
            ("people", 1)
        ]


class TestResume:
    @pytest.fixture
    def restart(self, events, places, tmp_path):
        def create_export(source_df=events):
            return ResumableExport(
                FeedExporter(EVENTS, source_df, *places), f"{tmp_path}/progress"
            )

        return create_export

    def test_restarts_between_steps_do_not_lose_or_duplicate_records(
        self, restart, export, places
    ):
        restart().stage(MIDNIGHT)
        restart().load()
        restart().stage(MIDNIGHT + 120_000)
        restart().confirm()
        assert offsets(export.table.read()) == OFFSETS[:2]
        assert len(get_data_file_mtimes(places[0])) == 2

        restart().load()
        restart().run()
        assert offsets(export.table.read()) == OFFSETS
        assert not get_data_file_mtimes(places[0])

    def test_rerun_loads_new_records_in_latest_slice(self, spark, restart, export):
        restart().run()
        restart(
            table(
                spark, "app_events", *EVENT_ROWS, {"processed_ms": MIDNIGHT + 240_001}
            )
        ).run()
        assert offsets(export.table.read()) == [*OFFSETS, 240_001]

    def test_files_staged_by_another_application_are_loaded_and_tracked(
        self, restart, export, monkeypatch
    ):
        restart().stage(MIDNIGHT)
        monkeypatch.setattr(files, "_own_paths", set())
        restart().run()
        assert offsets(export.table.read()) == OFFSETS
        (consumed_batch,) = restart().progress.latest()["spent"]
        assert get_data_file_mtimes(consumed_batch["folder"])


class TestRepair:
    def test_reloads_only_mismatched_slices(self, spark, events, places):
        target_table = feed_table(spark, places[1])
        for batch_offsets in ([-60_000, -1], [120_000, 120_000, 240_000, 360_000]):
            batch_df = table(
                spark,
                "app_events",
                *({"processed_ms": MIDNIGHT + offset} for offset in batch_offsets),
            )
            target_table.append(EVENTS.table_rows(EVENTS.lines(batch_df)))
        (valid_partition_file,) = [
            file for file in target_table.files() if "2018-12-09/" in file
        ]

        assert rows(repair_slices(EVENTS, events, target_table)) == [
            (MIDNIGHT, "missed", 0, 3),
            (MIDNIGHT + 120_000, "duplicated", 2, 1),
            (MIDNIGHT + 360_000, "duplicated", 1, 0),
        ]
        assert offsets(target_table.read()) == OFFSETS
        assert valid_partition_file in target_table.files()
        assert repair_slices(EVENTS, events, target_table).isEmpty()


class TestCompaction:
    @pytest.fixture
    def fragmented(self, spark, events, places):
        target_table = feed_table(spark, places[1])
        bucketed_df = EVENTS.table_rows(EVENTS.lines(events)).withColumn(
            "task", (F.col("slice_start_ms") / 120_000 % 4).cast("int")
        )
        repartitioned_df = bucketed_df.repartitionById(4, "task").drop("task")
        target_table.publish([target_table.draft(repartitioned_df, arranged=True)])
        return target_table

    def test_rewrites_only_partitions_with_excess_files(self, fragmented):
        untouched_file, *_ = fragmented.files()
        assert rows(compact_event_table(fragmented)) == [
            (date(2018, 12, 9), 2, 1, 0, 1, 1),
            (date(2018, 12, 10), 5, 3, 0, 3, 1),
        ]
        assert offsets(fragmented.read()) == OFFSETS
        compacted_files = fragmented.files()
        assert untouched_file in compacted_files
        compact_days(fragmented)
        assert fragmented.files() == compacted_files

    def test_partition_above_target_size_keeps_multiple_files(self, fragmented):
        max_file_bytes = max(
            Path(file).stat().st_size for file in get_data_file_mtimes(fragmented.path)
        )
        report_df = compact_event_table(fragmented, int(1.7 * max_file_bytes))
        assert rows(report_df, "records", "files_after") == [(2, 1), (5, 2)]

    def test_interrupted_run_can_be_restarted(self, fragmented, monkeypatch):
        fail_once(monkeypatch, StoredTable, "draft", after=True)
        with pytest.raises(InterruptedError):
            compact_days(fragmented)
        assert offsets(fragmented.read()) == OFFSETS
        assert rows(compact_event_table(fragmented), "records", "files_after") == [
            (2, 1),
            (5, 1),
        ]

    def test_preserves_concurrently_appended_rows(
        self, fragmented, events, monkeypatch
    ):
        def append_then_publish(target_table, *args):
            monkeypatch.undo()
            target_table.append(
                EVENTS.table_rows(EVENTS.lines(events, TimeRange(MIDNIGHT + 240_000)))
            )
            return target_table.publish(*args)

        monkeypatch.setattr(StoredTable, "publish", append_then_publish)
        compact_days(fragmented)
        assert offsets(fragmented.read()) == [*OFFSETS, 240_000]

    def test_keeps_original_files_if_compacted_files_are_missing_rows(
        self, fragmented, monkeypatch
    ):
        original_draft = StoredTable.draft
        monkeypatch.setattr(
            StoredTable,
            "draft",
            lambda self, df, **_: original_draft(self, df.limit(4)),
        )
        with pytest.raises(RuntimeError, match="2018-12-10"):
            compact_days(fragmented)
        assert offsets(fragmented.read()) == OFFSETS


class TestPayloadLoad:
    # Invalid raw records and their expected verdicts. The corrupt records are synthetic.
    REFUSED = [
        ("", "empty"),
        ('{"device": "web",}', "malformed"),
        ('{"device": null, "status": "x"}', "missing_required"),
        ('{"status": 5e2, "device": "web"}', "wrong_type"),
    ]
    GOOD = '{\n"device": "web", "amount": 7, "proxy": null, "Status": "x"}'

    @pytest.fixture
    def tables(self, spark, tmp_path):
        return [
            StoredTable(spark, f"{tmp_path}/{name}")
            for name in ("loaded", "quarantine")
        ]

    @pytest.fixture
    def load(self, spark, places, tables):
        def load_payloads(*payloads, strict):
            raw_df = spark.createDataFrame(
                [(text,) for text in payloads], "raw_text string"
            )
            load_records(raw_df, PAYLOAD_SCHEMA, places[0], *tables, strict=strict)

        return load_payloads

    def test_invalid_records_are_quarantined_with_raw_text_and_verdict(
        self, load, tables, places
    ):
        load(self.GOOD, *(text for text, _ in self.REFUSED), strict=False)
        load(self.GOOD, strict=True)
        assert rows(tables[0].read()) == [("web", None, 7.0, None, None)] * 2
        assert rows(tables[1].read(), "raw_text", "verdict") == self.REFUSED
        assert not get_data_file_mtimes(places[0])

    def test_strict_load_appends_nothing_if_any_record_is_invalid(self, load, tables):
        with pytest.raises(InvalidRecordError, match="malformed"):
            load(self.GOOD, "[]", strict=True)
        assert not any(target_table.exists() for target_table in tables)
