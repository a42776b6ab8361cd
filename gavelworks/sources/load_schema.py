"""Parse load schemas: JSON files that define the name, type and mode of each field.

The mode is NULLABLE (the default), REQUIRED or REPEATED. A RECORD defines nested ``fields``.
"""

from __future__ import annotations

import json
from importlib import resources
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gavelworks.sources import files

_SCALAR_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
}
_MODES = ("NULLABLE", "REQUIRED", "REPEATED")


class InvalidSchemaError(ValueError):
    """Raised when a schema file cannot be parsed."""


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema file. A bare file name refers to a schema bundled with this package."""
    if "/" in path:
        text = files.read_text(spark, path)
    else:
        text = (resources.files(__package__) / "schemas" / path).read_text(
            encoding="utf-8"
        )
    try:
        return _parse_struct_type(json.loads(text))
    except ValueError as error:
        raise InvalidSchemaError(f"{path}: {error}") from error


def _parse_struct_type(entries: Any) -> StructType:
    if not isinstance(entries, list) or not entries:
        raise ValueError("expected a non-empty list of fields")
    schema = StructType([_parse_struct_field(entry) for entry in entries])
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ValueError(f"a field name is used twice in {schema.names}")
    return schema


def _parse_struct_field(entry: Any) -> StructField:
    if (
        not isinstance(entry, dict)
        or not isinstance(entry.get("name"), str)
        or not entry["name"]
    ):
        raise ValueError(f"a field needs a name: {entry!r}")
    name = entry["name"]
    type_name = str(entry.get("type"))
    mode = entry.get("mode", "NULLABLE")
    if mode not in _MODES:
        raise ValueError(f"field {name} has unknown mode {mode}")
    data_type = (
        _parse_struct_type(entry.get("fields"))
        if type_name == "RECORD"
        else _SCALAR_TYPES.get(type_name)
    )
    if data_type is None:
        raise ValueError(f"field {name} has unknown type {type_name}")
    if mode == "REPEATED":
        data_type = ArrayType(data_type)
    return StructField(name, data_type, nullable=mode != "REQUIRED")
