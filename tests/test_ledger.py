"""Tests for ledger loads and merges."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gavelworks.plain_sql import load_sql
from gavelworks.plans.ledger.current import (
    get_current_table,
    upsert_fetch,
    split_by_fetch_month,
)
from gavelworks.plans.ledger.evolving import append_with_schema_evolution
from gavelworks.plans.ledger.normalise import (
    DECLARED_TYPES,
    FETCH_KEY,
    ledger_freeform_normalise,
    ledger_normalise_load,
    load_normalised,
)
from gavelworks.plans.ledger.tables import EntityTables, with_ingest_date
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    fail_once,
    read_input_records,
    records,
    rows,
    run_sql,
    assert_same_records,
    parse_strict_json,
    table,
    utc,
)


def fetch(spark, *overrides):
    defaults = {
        "entity": "invoice",
        "record_id": 1,
        "sync_token": 0,
        "fetched_at": utc("2018-11-01"),
    }
    return table(
        spark, "ledger_records", *({**defaults, **override} for override in overrides)
    )


def cleaned(value):
    """Recursively replace each non-ASCII run and line break in string values with a space."""
    match value:
        case str():
            runs = (
                "".join(run) if is_ascii else " "
                for is_ascii, run in groupby(value, str.isascii)
            )
            return (
                "".join(runs).replace("\r\n", " ").replace("\r", " ").replace("\n", " ")
            )
        case list():
            return list(map(cleaned, value))
        case dict():
            return dict(zip(value, map(cleaned, value.values())))
    return value


def unpacked(value, parse_float=Decimal):
    """Recursively decode the JSON in a normalised value. Assumes no input text starts with "{"."""
    match value:
        case str() if value.startswith("{"):
            members = json.loads(value, parse_float=parse_float)
            return {
                name: unpacked(member, parse_float) for name, member in members.items()
            }
        case list():
            return [unpacked(element, parse_float) for element in value]
        case dict():
            pytest.fail("an inner object was not turned into text")
    return value


def test_loaded_records_decode_to_cleaned_input(spark, data_dir):
    parsed = run_sql(load_sql("ledger_iso_times"), data_dir).to_pylist()
    dates_by_text = {row["raw_text"]: row for row in parsed}
    expected = []
    for record in read_input_records(data_dir, "ledger_records"):
        date_fields = {
            name: dates_by_text[record[name]]
            for name in DECLARED_TYPES
            if record[name] is not None
        }
        if all(result["readable"] for result in date_fields.values()):
            for name, result in date_fields.items():
                record[name] = result[
                    "as_date" if DECLARED_TYPES[name] == "DATE" else "as_utc"
                ]
            record["ingest_date"] = record.pop("fetched_at").date()
            del record["extra"]
            expected.append(cleaned(record))

    loaded = records(ledger_normalise_load(spark, data_dir))
    assert_same_records(
        [dict(zip(row, map(unpacked, row.values()))) for row in loaded], expected
    )


def test_freeform_records_decode_to_cleaned_input(spark, data_dir):
    expected = {}
    for record in read_input_records(data_dir, "ledger_records"):
        if record["extra"] is not None:
            value = parse_strict_json(record["extra"])
            fetch_key = tuple(map(record.get, FETCH_KEY))
            expected[fetch_key] = cleaned(value) if isinstance(value, dict) else None
    actual = rows(ledger_freeform_normalise(spark, data_dir))
    assert [(row[:-1], unpacked(row[-1], float)) for row in actual] == sorted(
        expected.items()
    )


def test_serialises_structs_exactly_and_quarantines_invalid_dates(spark, tmp_path):
    line_item = {
        "description": 'é"\t\x1b\\u00E9',
        "amount": Decimal("5.00"),
        "detail": {"item": 'a"/'},
    }
    batch_df = fetch(
        spark,
        {"line_items": [line_item, None], "last_updated": "2018-12-10T10:00:00-05:00"},
        {
            "record_id": 2,
            "txn_date": "n/a",
            "due_date": "2018-12-10",
            "last_updated": "",
        },
    )
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine")
    tables = load_normalised(
        with_ingest_date(batch_df),
        DECLARED_TYPES,
        str(tmp_path),
        quarantine,
        add_offset=True,
    )

    expected_json = (
        r'{"line_num": null, "description": " \"\t\u001b\\u00E9", "amount": 5.00, '
        r'"detail": "{\"item\": \"a\\\"/\", \"taxable\": null}"}'
    )
    assert rows(tables.read(), "line_items", "last_updated") == [
        ([expected_json, None], datetime(2018, 12, 10, 5))
    ]
    assert rows(quarantine.read(), "record_id", "txn_date", "unreadable_fields") == [
        (2, "n/a", "txn_date,last_updated")
    ]


def test_append_writes_all_rows_and_preserves_existing_partitions(spark, tmp_path):
    first_df = with_ingest_date(fetch(spark, {}))
    tables = EntityTables(spark, f"{tmp_path}/dataset", first_df.schema)
    assert tables.append(first_df) == 1
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert tables.append(first_df.limit(0)) == 0
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    entities = ["invoice", "invoice", "", "../x:é*"]
    second_df = fetch(
        spark, *({"entity": name, "fetched_at": utc("2018-11-02")} for name in entities)
    )
    assert tables.append(with_ingest_date(second_df)) == 4
    assert [tables.read(name).count() for name in entities] == [3, 3, 1, 1]
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert get_data_file_mtimes(tmp_path) == get_data_file_mtimes(tmp_path / "dataset")
    assert rows(tables.read(), "entity") == sorted(
        (name,) for name in ["invoice", *entities]
    )


def test_upsert_is_order_independent_and_recovers_from_interruption(
    spark, awkward, tmp_path, monkeypatch
):
    october_df, november_df, december_df = split_by_fetch_month(
        read_table(spark, awkward, "ledger_records")
    )
    current_table = get_current_table(spark, str(tmp_path))
    upsert_fetch(current_table, december_df)
    rows_before = rows(current_table.read())
    fail_once(monkeypatch, StoredTable, "draft", after=True)
    with pytest.raises(InterruptedError):
        upsert_fetch(current_table, october_df)
    assert rows(current_table.read()) == rows_before

    for batch_df in (october_df, november_df, december_df):
        upsert_fetch(current_table, batch_df)
    assert_matches_sql(current_table.read(), load_sql("ledger_current_merge"), awkward)


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, tmp_path):
    source_df = fetch(spark, {"total_amt": Decimal(3), "tags": ["x"]})
    target = StoredTable(spark, str(tmp_path))
    append_with_schema_evolution(target, [source_df.select("record_id", "total_amt")])
    mtimes_before = get_data_file_mtimes(tmp_path)

    incompatible_df = source_df.select(
        "record_id", F.col("total_amt").cast("string"), "balance"
    )
    rejected = append_with_schema_evolution(target, [incompatible_df])
    assert rejected[1].columns == {"total_amt": ("decimal(12,2)", "string")}
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    batches = [
        incompatible_df,
        source_df.select("tags", "total_amt", "record_id"),
        source_df.select("record_id"),
    ]
    assert list(append_with_schema_evolution(target, batches)) == [1]
    assert rows(target.read()) == [(1, None, None), (1, 3, None), (1, 3, ["x"])]
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
