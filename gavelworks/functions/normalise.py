"""Flattening of typed, nested records for loading into flat ASCII tables.

Strings are cleaned, arrays remain arrays, and structs and maps are serialised to JSON. The rules
apply bottom-up, so a nested struct appears in its parent as a JSON-encoded string. The schema is
traversed once when the plan is built; rows are processed using only native expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gavelworks.functions.text import NON_ASCII_RUN, clean_text, is_ascii

_NESTED_TYPES = (StructType, MapType)
# Printable ASCII without quotes or backslashes needs no cleaning or escaping.
_PLAIN_TEXT = r"\A[ !#-\[\]-~]*+\z"
# Matches an escape sequence, a run of other ASCII characters, or a run of non-ASCII characters.
_JSON_STRING_SEGMENT = rf"\\u.{{4}}|\\.|[\x00-\x5B\x5D-\x7F]+|{NON_ASCII_RUN}"


def normalise_value(value: Column, data_type: DataType) -> Column:
    """Normalise a value of the given type, preserving nulls."""
    if isinstance(data_type, StringType):
        return clean_text(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: normalise_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return _serialise_struct(value, data_type)
    if isinstance(data_type, MapType):
        return _serialise_map(value, data_type)
    return value


def _serialise_struct(value: Column, data_type: StructType) -> Column:
    entries = [
        F.concat(
            F.lit(f"{json.dumps(field.name)}: "),
            _serialise_value(value[field.name], field.dataType),
        )
        for field in data_type
    ]
    return F.when(value.isNotNull(), _enclose("{", F.concat_ws(", ", *entries), "}"))


def _serialise_map(value: Column, data_type: MapType) -> Column:
    def serialise_entry(entry: Column) -> Column:
        key = _escape_and_quote(entry["key"].cast("string"))
        return F.concat(
            key, F.lit(": "), _serialise_value(entry["value"], data_type.valueType)
        )

    return _enclose(
        "{", F.array_join(F.transform(F.map_entries(value), serialise_entry), ", "), "}"
    )


def _serialise_value(value: Column, data_type: DataType) -> Column:
    """Normalise a value and serialise it as JSON for embedding in a record."""
    if isinstance(data_type, StringType):
        text = F.when(value.rlike(_PLAIN_TEXT), _enclose('"', value, '"')).when(
            value.isNotNull(), _escape_and_quote(clean_text(value))
        )
    elif isinstance(data_type, _NESTED_TYPES):
        text = _quote_plain_text(normalise_value(value, data_type))
    elif isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda element: _serialise_value(element, data_type.elementType)
        )
        text = _enclose("[", F.array_join(elements, ", "), "]")
    elif isinstance(data_type, (NumericType, BooleanType)):
        text = value.cast("string")
    else:
        text = _serialise_scalar(value)
    return F.coalesce(text, F.lit("null"))


def _quote_plain_text(text: Column) -> Column:
    """Encode text as a JSON string, assuming it contains no control characters."""
    for character in ("\\", '"'):
        text = F.replace(text, F.lit(character), F.lit(f"\\{character}"))
    return _enclose('"', text, '"')


def _escape_and_quote(text: Column) -> Column:
    """Encode any text as an ASCII JSON string, using lowercase hex digits in ``\\u`` escapes."""

    def escape_segment(segment: Column) -> Column:
        code_units = F.lower(F.hex(F.encode(segment, "UTF-16BE")))
        return (
            F.when(segment.startswith("\\u"), F.lower(segment))
            .when(is_ascii(segment), segment)
            .otherwise(F.regexp_replace(code_units, ".{4}", r"\\u$0"))
        )

    segments = F.regexp_extract_all(
        _serialise_scalar(text), F.lit(_JSON_STRING_SEGMENT), 0
    )
    return F.array_join(F.transform(segments, escape_segment), "")


def _serialise_scalar(scalar: Column) -> Column:
    return F.btrim(F.to_json(F.array(scalar), {"timeZone": "UTC"}), F.lit("[]"))


def _enclose(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))
