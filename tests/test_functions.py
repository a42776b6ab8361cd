"""Unit tests for column expressions on individual values."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gavelworks.functions import clock, json_values
from gavelworks.functions.freeform import normalise_json
from gavelworks.functions.iso_dates import iso_date, iso_datetime
from gavelworks.functions.normalise import normalise_value
from gavelworks.functions.numbers import floor_div
from gavelworks.functions.text import clean_text
from tests.support import ms, records, utc


@pytest.fixture
def check(spark):
    def check_expression(expression, cases, value_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {value_type}"
        )
        actual_rows = records(
            input_df.select(expression(F.col("value")).alias("result"))
        )
        assert [
            (value, row["result"]) for (value, _), row in zip(cases, actual_rows)
        ] == cases

    return check_expression


def test_floor_division_is_exact_and_rounds_down(check):
    values = [-121, -120, -1, 0, 119, 120, 2**62 + 1]
    check(
        lambda value: floor_div(value, 120),
        {value: value // 120 for value in values},
        "bigint",
    )


def test_local_time_handles_dst_transitions(check):
    cases = {
        utc("2018-11-04 05:50"): datetime(2018, 11, 4, 1, 50),
        utc("2018-11-04 06:10:00.000001"): datetime(2018, 11, 4, 1, 10, 0, 1),
        utc("2018-03-11 07:00"): datetime(2018, 3, 11, 3),
        utc("1970-01-01 00:00"): datetime(1969, 12, 31, 19),
        utc("2099-07-01 03:30"): datetime(2099, 6, 30, 23, 30),
        None: None,
    }
    check(clock.local_time, cases, "timestamp")
    check(
        clock.local_date,
        {utc_ts: local_ts and local_ts.date() for utc_ts, local_ts in cases.items()},
        "timestamp",
    )


def test_local_millis_and_zoned_string_resolve_to_same_instant(check):
    cases = {
        1544400028123: utc("2018-12-10 05:00:28.123"),
        ms("2018-11-04 01:30"): utc("2018-11-04 05:30"),
        ms("2018-03-11 02:30"): utc("2018-03-11 07:30"),
        None: None,
    }
    check(clock.wall_clock_instant, cases, "bigint")
    check(
        lambda value: clock.parse_zoned_timestamp(clock.zoned_text(value)),
        cases,
        "bigint",
    )
    check(
        clock.wall_clock_kind,
        zip(cases, ["plain", "ambiguous", "skipped", None]),
        "bigint",
    )


def test_timestamps_are_formatted_with_millisecond_precision(check):
    check(
        clock.utc_text,
        {0: "1970-01-01T00:00:00.000Z", 50: "1970-01-01T00:00:00.050Z"},
        "bigint",
    )
    check(
        clock.zoned_text,
        {1544400028123: "2018-12-10T00:00:28.123 America/New_York"},
        "bigint",
    )


def test_iso_datetime_converts_to_utc(check):
    check(
        iso_datetime,
        {
            "2018-12-10T10:00:00-05:00": datetime(2018, 12, 10, 15),
            "20181210T100000Z": datetime(2018, 12, 10, 10),
            "2018-12-10 1030+0530": datetime(2018, 12, 10, 5),
            "20181210T10+01": datetime(2018, 12, 10, 9),
            "2018-12-10T23:59:59.9999999": datetime(2018, 12, 10, 23, 59, 59, 999999),
            "2016-02-29": datetime(2016, 2, 29),
            "2018-12": datetime(2018, 12, 1),
            "2018": datetime(2018, 1, 1),
        },
    )


def test_iso_date_ignores_offset_and_legacy_datetime_mode_adds_it(check):
    text = "2018-12-10T23:00:00-05:00"
    check(iso_date, {text: date(2018, 12, 10)})
    check(
        lambda value: iso_datetime(value, add_offset=True),
        {text: datetime(2018, 12, 10, 18)},
    )


def test_invalid_date_strings_parse_to_null(check):
    invalid_dates = [
        "",
        "2018-02-29",
        "2018-13",
        "201812",
        "2018-1-5",
        "2018-12-10 ",
        "2018-12-10\n",
    ]
    invalid_dates += [
        "2018-12-10Z",
        "2018-12T10",
        "2018-12-10T10:60",
        "2018-12-10t10",
        "٢٠١٨",
        None,
    ]
    check(iso_date, dict.fromkeys(invalid_dates))
    check(iso_datetime, dict.fromkeys(invalid_dates))


def test_clean_text_replaces_only_non_ascii_runs_and_line_breaks(check):
    cases = {"éè\r\nB‘": "  B ", "🚗🔧\tx  y": " \tx  y", "\ré\n": "   ", "\n\r": "  "}
    cases |= {"": "", None: None}
    check(clean_text, cases)


def test_parse_object_accepts_only_single_complete_json_object(check):
    # Synthetic malformed inputs.
    invalid_inputs = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},1',
        '{"a":1}]',
        '{"a":1},0]',
        "{} //",
        "\f{}",
    ]
    invalid_inputs += [
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":',
    ]
    invalid_inputs += ["[{}]", "1", "", None]
    cases = {
        **dict.fromkeys(invalid_inputs, False),
        "{}": True,
        ' \n{"a": "}"}\t': True,
    }
    check(lambda text: json_values.parse_object(text).isNotNull(), cases)


def test_compact_removes_only_insignificant_whitespace(check):
    unchanged = ['{"a":"x , y","b":null}', '"a b"', "1.50", "null", '["\\\\"," "]']
    unchanged.append(json.dumps("é, \n" * 50_000))
    cases = {
        ' {"a" : [1 ,\n 2.0]} ': '{"a":[1,2.0]}',
        " 7": "7",
        "7 ": "7",
        "[ ]": "[]",
    }
    cases |= {"[1": None, None: None}
    check(json_values.compact, {**cases, **{text: text for text in unchanged}})


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (json_values.as_string, {'"7"': "7", '"true"': "true", '"é"': "é"}),
        (
            json_values.as_number,
            {"7": 7.0, "7.0": 7.0, "7e0": 7.0, str(2**63): 2.0**63},
        ),
        (json_values.as_whole_number, {"7": 7}),
        (json_values.as_boolean, {"true": True}),
    ],
)
def test_json_values_are_never_coerced(check, reader, accepted):
    json_strings = [
        '"7"',
        '"true"',
        '"é"',
        "7",
        "7.0",
        "7e0",
        str(2**63),
        "true",
        "null",
        "[7]",
        "{}",
    ]
    check(
        lambda text: reader(F.parse_json(text)),
        {text: accepted.get(text) for text in json_strings},
    )


def test_map_is_normalised_like_struct(check):
    value_type = "map<string,struct<tags:array<string>,day:date>>"
    nested_json = json.dumps({"tags": [" x", None], "day": "2018-12-10"})
    check(
        lambda value: normalise_value(value, DataType.fromDDL(value_type)),
        [
            (
                {'É"🚗': (["éx", None], date(2018, 12, 10))},
                json.dumps({'É"🚗': nested_json}),
            ),
            ({}, "{}"),
            (None, None),
        ],
        value_type,
    )


def test_free_form_json_is_normalised_bottom_up(check):
    deep_array = "[" * 300 + "]" * 300
    very_deep_array = "[" * 5000 + "1.0" + "]" * 5000
    check(
        normalise_json,
        {
            '{"b":1.50,"a":[1E5,-0,true,null]}': '{"b": 1.50, "a": [1E5, -0, true, null]}',
            '{"a":{"b":"é\\r\\n/"}}': '{"a": "{\\"b\\": \\"  /\\"}"}',
            '{"É":[{"🚗":"\x7f"}]}': r'{"\u00c9": ["{\"\\ud83d\\ude97\": \"\\u007f\"}"]}',
            f'{{"a":{deep_array}}}': f'{{"a": {deep_array}}}',
            '{"a":%s,"b":{"c":"]é"}}'
            % very_deep_array: '{"a": %s, "b": "{\\"c\\": \\"] \\"}"}'
            % very_deep_array,
            **dict.fromkeys(
                '{"a":%s%s' % (very_deep_array, suffix)
                for suffix in ("", "]", "}}", ',"b":NaN}')
            ),
            **dict.fromkeys(['{"a":NaN}', '{"a":1} x', "[{}]", '"{}"', ""]),
        },
    )
