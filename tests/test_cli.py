"""Tests for the CLI commands, from listing jobs to maintaining exported tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from gavelworks.cli import main
from gavelworks.plans.exports.feeds import feed_table
from gavelworks.plans.ledger.current import get_current_table
from gavelworks.sources import files
from gavelworks.streaming.monitors import SliceCounts
from tests.support import get_data_file_mtimes, ms, rows, table, utc, write_tables


def test_list_prints_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "base_denorm",
        "feed_export_run",
        "view_to_bid_stream",
    } <= descriptions.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_output_and_fails_if_path_exists(spark, awkward, tmp_path):
    command = [
        "run",
        "orphan_key_audit",
        "--data",
        awkward,
        "--out",
        f"{tmp_path}/audit",
    ]
    main(command)
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 7
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_export_repair_and_compact_on_same_table(spark, tmp_path, capsys, monkeypatch):
    timestamps = [ms(f"2018-12-10 00:0{minute}") for minute in (0, 2, 4)]
    input_dir = write_tables(
        tmp_path / "data", app_events=[{"processed_ms": ts} for ts in timestamps]
    )
    events_table = feed_table(spark, f"{tmp_path}/analytics/clicks")
    (tmp_path / "settings.json").write_text('{"event_table": "clicks"}')
    export_args = ["export", "--data", input_dir, "--home", str(tmp_path)]
    export_args += ["--settings", f"{tmp_path}/settings.json"]

    main([*export_args, "--at", "2018-12-10T00:00:28"])
    main([*export_args, "--between", "2018-12-10T00:04", "2018-12-11"])
    assert events_table.read().count() == 2
    repair_args = [
        "repair",
        "events",
        "--data",
        input_dir,
        "--table",
        events_table.path,
    ]
    main([*repair_args, "--between", "2018-12-09", "2018-12-10T00:02"])
    assert events_table.read().count() == 2
    main(repair_args)
    uncompacted_files = events_table.files()
    monkeypatch.setattr(files, "_own_paths", set())
    main(["compact", "--table", events_table.path])
    assert rows(events_table.read(), "processed_ms") == [(ts,) for ts in timestamps]

    capsys.readouterr()
    main(["unused", "--table", events_table.path])
    (unused_dir,) = capsys.readouterr().out.split()
    assert sorted(get_data_file_mtimes(unused_dir)) == [
        f"{unused_dir}/{file}" for file in uncompacted_files
    ]


def test_load_ledger_appends_history_and_upserts_current_table(spark, tmp_path):
    bill = {
        "entity": "bill",
        "record_id": 1,
        "fetched_at": utc("2018-12-10"),
        "private_note": "é",
    }
    versions = [bill | {"sync_token": token} for token in (0, 1)]
    fetch_dir = write_tables(tmp_path / "fetch", ledger_records=versions)
    main(["load-ledger", "--data", fetch_dir, "--home", str(tmp_path)])
    bills_df = spark.read.parquet(f"{tmp_path}/tables/table=ledger_bill")
    assert rows(bills_df, "sync_token", "private_note") == [(0, " "), (1, " ")]
    assert rows(
        get_current_table(spark, f"{tmp_path}/current").read(), "sync_token"
    ) == [(1,)]

    (tmp_path / "notes.json").write_text('[{"name": "private_note", "type": "STRING"}]')
    entity_args = ["--entity", "bill", "notes", f"{tmp_path}/notes.json"]
    main(["load-ledger", "--data", fetch_dir, "--home", str(tmp_path), *entity_args])
    assert (
        rows(spark.read.parquet(f"{tmp_path}/notes").drop("ingest_date"))
        == [(" ",)] * 2
    )


def test_check_feeds_alerts_on_empty_feeds(spark, empty, tmp_path):
    main(
        [
            "check-feeds",
            "--data",
            empty,
            "--home",
            f"{tmp_path}/home",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "raised") == [(True,), (True,)]


def test_stream_stops_after_processing_available_input(spark, tmp_path):
    table(spark, "app_events", {"processed_ms": 1}).write.parquet(
        f"{tmp_path}/inbox/app_events"
    )
    stream_args = [
        "--inbox",
        f"{tmp_path}/inbox",
        "--home",
        f"{tmp_path}/home",
        "--until-done",
    ]
    main(["stream", "slice-counts", *stream_args])
    assert rows(SliceCounts(spark, f"{tmp_path}/home").result(), "records") == [(1,)]
    with pytest.raises(SystemExit, match="needs --data"):
        main(["stream", "resolutions", *stream_args])
