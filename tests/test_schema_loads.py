"""Tests for loads that use caller-supplied schema files, covering every field type and mode."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from gavelworks.plans.exports.payload_load import InvalidRecordError, load_json_lines
from gavelworks.plans.ledger.schema_loads import (
    LoadTarget,
    load_with_declared_schemas,
    nested_schema_load,
)
from gavelworks.sources.load_schema import InvalidSchemaError
from gavelworks.sources.stored import StoredTable
from tests.support import records, rows, table, utc, write_tables

# Maps each type to (valid JSON value, expected loaded value, invalid JSON value).
TYPE_CASES = {
    "STRING": ("é\n", "é\n", {"a": 1}),
    "INTEGER": (2**63 - 1, 2**63 - 1, 1.5),
    "FLOAT": (1e300, 1e300, "1.5"),
    "NUMERIC": (0.125, Decimal("0.125"), 1e-10),
    "BOOLEAN": (False, False, 0),
    "DATE": ("20181210", date(2018, 12, 10), "2018-12-10T00"),
    "DATETIME": ("2018-12-10 10:00", datetime(2018, 12, 10, 10), "2018-12-10T10:00Z"),
    "TIMESTAMP": ("2018-12-10T10:00-05", utc("2018-12-10 15:00"), "2018-02-30"),
}


def field(name, dtype, mode="NULLABLE", **kwargs):
    return {"name": name, "type": dtype, "mode": mode, **kwargs}


def record(number, entity="invoice", **columns):
    key = {"entity": entity, "record_id": number, "sync_token": 0}
    return {**key, "fetched_at": utc("2018-12-11 23:00"), **columns}


def schema_file(directory, *fields):
    (directory / "schema.json").write_text(json.dumps(fields))
    return f"{directory}/schema.json"


def test_every_type_is_loaded_or_reported_invalid_at_any_depth(spark, tmp_path):
    lists_field = field(
        "lists",
        "RECORD",
        fields=[field(dtype, dtype, "REPEATED") for dtype in TYPE_CASES],
    )
    part_fields = [
        lists_field,
        *(field(dtype, dtype, "REQUIRED") for dtype in TYPE_CASES),
    ]
    schema_path = schema_file(
        tmp_path, field("parts", "RECORD", "REPEATED", fields=part_fields)
    )
    valid, expected, invalid = (
        {dtype: cases[i] for dtype, cases in TYPE_CASES.items()} for i in range(3)
    )

    def make_payload(scalars, elements):
        return {
            "parts": [
                {**scalars, "lists": {dtype: [elements[dtype]] for dtype in TYPE_CASES}}
            ]
        }

    # Synthetic invalid lines, mapped to the field paths expected to fail validation.
    invalid_lines = {
        json.dumps(make_payload(invalid, valid)): sorted(
            f"parts.{dtype}" for dtype in TYPE_CASES
        ),
        json.dumps(make_payload(valid, invalid)): sorted(
            f"parts.lists.{dtype}" for dtype in TYPE_CASES
        ),
        json.dumps({"parts": [valid | {"DATE": None, "lists": []}]}): [
            "parts.DATE",
            "parts.lists",
        ],
        '{"parts": [null, 7]}': ["parts"],
        '{"parts": {}}': ["parts"],
        "{}{}": ["$"],
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/lines").write_text(
        "\n".join([json.dumps(make_payload(valid, valid)), '{"a": 1}', *invalid_lines])
    )
    target, quarantine = (
        StoredTable(spark, f"{tmp_path}/{name}") for name in ("table", "refused")
    )
    load_json_lines(f"{tmp_path}/in", schema_path, target, quarantine)

    assert records(target.read()) == [make_payload(expected, expected), {"parts": []}]
    assert dict(rows(quarantine.read(), "raw_text", "faults")) == invalid_lines


def test_nested_load_preserves_structure_and_reports_invalid_fields(
    spark, job_rows, tmp_path
):
    raw_times = {
        "txn_date": "2018-12",
        "due_date": "2018-12-10",
        "last_updated": "2018-12-10T10+01",
    }
    line_item = {"amount": Decimal(1), "description": "ignored"}
    valid = record(1, total_amt=Decimal("1.50"), line_items=[line_item], **raw_times)
    invalid_items = [{"detail": {}}, {}, None]
    invalid = record(
        2, due_date="2018-12-10T10Z", tags=["a", None], line_items=invalid_items
    )
    invalid_fields = "due_date line_items line_items.amount line_items.detail.item tags total_amt txn_date"

    parsed_times = date(2018, 12, 1), datetime(2018, 12, 10), utc("2018-12-10 09:00")
    assert job_rows("nested_schema_load", ledger_records=[valid, valid, invalid]) == [
        *[("invoice", 1, [], *parsed_times, 1.5, [], [{"amount": 1, "detail": None}])]
        * 2,
        ("invoice", 2, invalid_fields.split(), *[None] * 6),
    ]
    with pytest.raises(InvalidRecordError, match="line_items.detail.item"):
        nested_schema_load(
            spark, write_tables(tmp_path / "bad", ledger_records=[invalid]), strict=True
        )


def test_each_entity_is_loaded_with_its_own_schema_file(job_rows):
    common_fields = {
        "txn_date": "2018-12-10T22:00:00.5-05:00",
        "last_updated": "2018-12-10T10:00-05:00",
        "contact": {"name": "Zoé"},
        "tags": ["a\nb", None],
    }
    ledger = [
        record(1, dealer_id=7, due_date="undeclared", **common_fields),
        record(2, "bill", dealer_id=7, **common_fields),
        record(3),
        record(4, "bill", txn_date="soon"),
        record(5, "Bill", **common_fields),
    ]
    ingest_date = date(2018, 12, 11)
    contact_json = '{"name": "Zo ", "address": null}'
    bill_values = (
        None,
        "2018-12-11T03:00:00.500000",
        "2018-12-10T10:00-05:00",
        None,
        ["a b", None],
    )
    assert job_rows("ledger_schema_file_load", ledger_records=ledger) == [
        ("bill", ingest_date, 2, 0, None, *bill_values),
        (
            "invoice",
            ingest_date,
            1,
            0,
            None,
            7,
            "2018-12-10",
            "2018-12-10T15:00:00",
            contact_json,
            None,
        ),
    ]


def test_load_appends_to_existing_tables_and_reports_invalid_fields(spark, tmp_path):
    contact_field = field(
        "contact", "RECORD", fields=[field("name", "STRING", "REQUIRED")]
    )
    targets = {
        "invoice": LoadTarget(
            "mine", schema_file(tmp_path, contact_field, field("due_date", "TIMESTAMP"))
        )
    }
    batch_df = table(
        spark,
        "ledger_records",
        record(1, contact={"name": "é"}, due_date="2018"),
        record(2, contact={}, due_date="?"),
        record(3, "bill"),
    )
    for _ in range(2):
        assert load_with_declared_schemas(batch_df, str(tmp_path), targets) == {
            "mine": 1
        }
    loaded_df = spark.read.parquet(f"{tmp_path}/mine")
    assert (
        rows(loaded_df) == [({"name": " "}, utc("2018-01-01"), date(2018, 12, 11))] * 2
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused").distinct()
    assert rows(rejected_df, "record_id", "faults") == [
        (2, ["contact.name", "due_date"]),
        (3, ["entity"]),
    ]


@pytest.mark.parametrize(
    "wrong", [field("a", "TEXT"), field("unknown", "DATE"), field("tags", "DATE")]
)
def test_invalid_schema_fails_load_before_any_write(spark, tmp_path, wrong):
    targets = {
        "bill": LoadTarget("a", "ledger_bill.json"),
        "invoice": LoadTarget("b", schema_file(tmp_path, wrong)),
    }
    with pytest.raises(InvalidSchemaError):
        load_with_declared_schemas(
            table(spark, "ledger_records", record(1)), f"{tmp_path}/dataset", targets
        )
    assert not (tmp_path / "dataset").exists()


@pytest.mark.parametrize("name", ["nested_schema_load", "ledger_schema_file_load"])
def test_empty_ledger_loads_no_rows(job_rows, name):
    assert job_rows(name) == []
