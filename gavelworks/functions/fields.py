"""Validation of values against a load schema, including nested fields.

A *parsed field* is a struct of a ``present`` flag and a typed ``value``, which is null on a type
mismatch. Array elements and struct fields are themselves parsed fields. Parse once into a column,
then derive both the values and the validation errors from that column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gavelworks.functions import json_values
from gavelworks.functions.iso_dates import (
    has_offset,
    has_time,
    iso_date,
    iso_datetime,
    iso_instant,
)

# Path that refers to the entire record.
ROOT_PATH = "$"

_ERROR_SEPARATOR = "\n"


def make_parsed_field(present: Column, value: Column) -> Column:
    """Build a parsed field from a presence flag and a typed value."""
    return F.struct(present.alias("present"), value.alias("value"))


def parse_json_fields(record: Column, schema: StructType) -> Column:
    """Convert a JSON object variant to parsed fields, ignoring members not in the schema."""
    return F.struct(
        *(
            _parse_json_field(
                json_values.member(record, field.name), field.dataType
            ).alias(field.name)
            for field in schema
        )
    )


def typed_fields(
    parsed_fields: Column, schema: StructType, *, null_lists: bool
) -> list[Column]:
    """Extract the typed field values. Missing arrays become empty unless ``null_lists`` is set."""

    def extract_value(parsed: Column, data_type: DataType) -> Column:
        value = parsed["value"]
        if isinstance(data_type, StructType):
            fields = typed_fields(value, data_type, null_lists=null_lists)
            return F.when(value.isNotNull(), F.struct(*fields))
        if isinstance(data_type, ArrayType):
            elements = F.transform(
                value, lambda element: extract_value(element, data_type.elementType)
            )
            return elements if null_lists else F.coalesce(elements, F.array())
        return value

    return [
        extract_value(parsed_fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def invalid_field_paths(
    parsed_fields: Column, schema: StructType, *, null_elements: bool
) -> Column:
    """Return the sorted, dotted paths of type mismatches and missing required fields.

    Unless ``null_elements`` is set, a null element is reported as an error on its array.
    """

    def validate_fields(parsed: Column, fields: StructType, prefix: str) -> Column:
        errors = (
            validate_value(
                parsed[field.name], field.dataType, prefix + field.name, field.nullable
            )
            for field in fields
        )
        return F.concat(*errors)

    def validate_value(
        parsed: Column, data_type: DataType, path: str, nullable: bool
    ) -> Column:
        value, nested_errors = parsed["value"], F.lit("")
        if isinstance(data_type, StructType):
            nested_errors = validate_fields(value, data_type, f"{path}.")
        elif isinstance(data_type, ArrayType):
            element_type = data_type.elementType
            element_errors = F.transform(
                value, lambda x: validate_value(x, element_type, path, null_elements)
            )
            nested_errors = F.array_join(element_errors, "")
        field_error = F.when(
            parsed["present"] | F.lit(not nullable), path + _ERROR_SEPARATOR
        ).otherwise("")
        return F.when(value.isNotNull(), nested_errors).otherwise(field_error)

    # Most records are valid, and an empty string is much cheaper to build than an empty array.
    paths = F.split(validate_fields(parsed_fields, schema, ""), _ERROR_SEPARATOR)
    return F.sort_array(F.array_except(paths, F.array(F.lit(""))))


def _parse_json_field(value: Column, data_type: DataType) -> Column:
    return make_parsed_field(
        value.isNotNull() & ~F.is_variant_null(value),
        _cast_json_value(value, data_type),
    )


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``; return null on a type mismatch or lossy conversion."""
    text = json_values.as_string(value)
    match data_type:
        case StringType():
            return text
        case LongType():
            return json_values.as_whole_number(value)
        case DoubleType():
            return json_values.as_number(value)
        case BooleanType():
            return json_values.as_boolean(value)
        case DecimalType():
            decimal_value = value.try_cast(data_type)
            return F.when(
                decimal_value.cast("double") == json_values.as_number(value),
                decimal_value,
            )
        case DateType():
            return F.when(~has_time(text), iso_date(text))
        case TimestampNTZType():
            return F.when(~has_offset(text), iso_datetime(text))
        case TimestampType():
            return iso_instant(text)
        case ArrayType():
            elements = F.try_variant_get(value, "$", "array<variant>")
            return F.transform(
                elements, lambda x: _parse_json_field(x, data_type.elementType)
            )
        case StructType():
            return F.when(
                json_values.members(value).isNotNull(),
                parse_json_fields(value, data_type),
            )
    raise TypeError(f"{data_type.simpleString()} is not a type of a load schema")
