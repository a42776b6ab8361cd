"""Tests for stored tables, staged JSON lines, schema files and directory management."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gavelworks.sources import files
from gavelworks.sources.evolution import SchemaConflictError
from gavelworks.sources.journal import Journal
from gavelworks.sources.json_lines import read_json_lines, stage_lines
from gavelworks.sources.load_schema import InvalidSchemaError, read_schema
from gavelworks.sources.stored import StoredTable
from tests.support import get_data_file_mtimes, fail_once, rows


@pytest.fixture
def days(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "day int, note string")


@pytest.fixture
def stored(spark, tmp_path, days):
    table = StoredTable(spark, str(tmp_path / "table"), ("day",))
    table.append(days((1, "a"), (2, "b"), (None, "c")))
    return table


@pytest.fixture
def later_run(stored, monkeypatch):
    """Simulate a new run that owns none of the files written so far."""
    monkeypatch.setattr(files, "_own_paths", set())


def test_replace_preserves_unaffected_files_and_retains_previous_run_files(
    stored, days, later_run
):
    mtimes_before = get_data_file_mtimes(stored.path)
    replaced_files = stored.files_holding(lambda df: df.filter("note > 'a'"))
    stored.replace(replaced_files, days((2, "new")))

    assert rows(stored.read()) == [(1, "a"), (2, "new")]
    assert rows(stored.spark.read.parquet(stored.path), "day", "note") == [
        (1, "a"),
        (2, "new"),
    ]
    assert len(mtimes_before.items() & get_data_file_mtimes(stored.path).items()) == 1
    (archive_dir,) = stored.unused_folders()
    assert all(Path(stored.path, archive_dir, file).exists() for file in replaced_files)


def test_replace_deletes_files_written_by_current_run(stored, days):
    stored.replace(stored.files(), days((2, "new")))
    assert len(get_data_file_mtimes(stored.path)) == 1
    assert stored.unused_folders() == []


@pytest.mark.parametrize("step", ["retire", "move"])
def test_next_run_completes_interrupted_commit(stored, days, monkeypatch, step):
    fail_once(monkeypatch, files, step, after=True)
    with pytest.raises(InterruptedError):
        stored.publish(
            [stored.draft(days((1, "x"), (3, "y")))], stored.files(), {"batch": 7}
        )
    monkeypatch.setattr(files, "_own_paths", set())
    assert stored.notes() == {"batch": 7}
    assert rows(stored.read()) == [(1, "x"), (3, "y")]


def test_journal_entry_size_does_not_grow_with_table(stored, days):
    for day in range(8):
        stored.append(days((day, "more")))
    assert (
        len(
            {entry.stat().st_size for entry in Path(stored.path, "_journal").glob("0*")}
        )
        == 1
    )
    assert stored.read().count() == 11


def test_failed_write_preserves_previous_state(stored, days):
    failing_df = days((1, "x"), (2, "y")).withColumn(
        "note", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        stored.replace(stored.files(), failing_df)
    assert rows(stored.read()) == [(None, "c"), (1, "a"), (2, "b")]


def test_replace_fails_on_concurrent_write_conflict(stored, days):
    snapshot_files = stored.files()
    stored.replace(snapshot_files, days((1, "first")))
    with pytest.raises(RuntimeError, match="another writer"):
        stored.replace(snapshot_files, days((1, "second")))


def test_append_rejects_new_columns_by_default(stored, days):
    with pytest.raises(SchemaConflictError, match="column extra is absent"):
        stored.append(days((3, "d")).withColumn("extra", F.lit(1)))


def test_journal_returns_latest_entry_and_rejects_conflicting_commit(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == {}
    for version in range(1, 19):
        previous_entry = journal.latest()
        journal.record(previous_entry, value=version)
        assert journal.latest()["value"] == version
    with pytest.raises(FileExistsError):
        journal.record(previous_entry, value=0)


def test_removes_only_folders_created_by_current_run(spark, tmp_path):
    owned_dir = files.create_unique_folder(spark, str(tmp_path / "staged"))
    assert not files.remove_if_owned(spark, str(tmp_path))
    assert Path(owned_dir).exists()
    assert files.remove_if_owned(spark, owned_dir)
    assert not Path(owned_dir).exists()


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_staging_cleans_up_folder(days, tmp_path):
    failing_df = days((1, "a")).select(F.raise_error("source gone").cast("int"))
    with pytest.raises(Exception, match="source gone"):
        stage_lines(failing_df, f"{tmp_path}/staged")
    assert not list(tmp_path.iterdir())


# Synthetic corrupt records.
@pytest.mark.parametrize(
    "line",
    [
        '{"slice_start_ms": 0, "proc',
        '{"slice_start_ms": 0, "processed_ms": "soon"}',
        "{}",
        '{"slice_start_ms": 0, "processed_ms": 1, "insert_id": {"an": "object"}}',
        '{"slice_start_ms": 0, "processed_ms": 1} junk',
        '{"slice_start_ms": 0, "processed_ms": 1}' * 2,
    ],
)
def test_read_json_lines_fails_on_corrupt_record(spark, tmp_path, line):
    (tmp_path / "lines.json").write_text(
        '{"slice_start_ms": 0, "processed_ms": 1}\n' + line
    )
    parsed_df = read_json_lines(
        spark.read, str(tmp_path), read_schema(spark, "events.json")
    )
    with pytest.raises(Exception, match="not exactly one JSON object|does not fit"):
        parsed_df.collect()


def test_read_json_lines_accepts_formatting_variations(spark, tmp_path):
    lines = [
        '{"slice_start_ms":0,"distinct_id":"é","time":"","labels":[null],"time_ms":1}',
        "",
        ' {"time_ms": 1, "labels": [null], "more": {}, "time": "", "distinct_id": "\\u00e9",'
        ' "slice_start_ms": 0, "properties": null}',
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines), encoding="utf-8")
    parsed_df = read_json_lines(
        spark.read, str(tmp_path), read_schema(spark, "people.json")
    )
    assert rows(parsed_df) == [(0, "é", None, None, "", [None], 1)] * 2


def test_read_schema_parses_types_and_modes(spark, tmp_path):
    parts = {
        "name": "parts",
        "type": "RECORD",
        "fields": [{"name": "at", "type": "DATETIME"}],
    }
    fields = [
        {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
        {**parts, "mode": "REPEATED"},
    ]
    (tmp_path / "schema.json").write_text(json.dumps(fields))
    schema = read_schema(spark, f"{tmp_path}/schema.json")
    assert (
        schema.simpleString()
        == "struct<id:bigint,parts:array<struct<at:timestamp_ntz>>>"
    )
    assert [field.nullable for field in schema] == [False, True]


@pytest.mark.parametrize(
    "text",
    [
        '[{"name": "a"',
        "[]",
        '[{"type": "STRING"}]',
        '[{"name": "a", "type": "TEXT"}]',
        '[{"name": "a", "type": "STRING", "mode": "OFTEN"}]',
        '[{"name": "a", "type": "STRING"}, {"name": "A", "type": "DATE"}]',
    ],
)
def test_read_schema_rejects_invalid_file(spark, tmp_path, text):
    (tmp_path / "schema.json").write_text(text)
    with pytest.raises(InvalidSchemaError, match="schema.json"):
        read_schema(spark, f"{tmp_path}/schema.json")
