"""Stage DataFrames as JSON Lines and load them with strict schema validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gavelworks.functions.fields import (
    invalid_field_paths,
    parse_json_fields,
    typed_fields,
)
from gavelworks.functions.json_values import parse_object
from gavelworks.sources import files
from gavelworks.sources.writing import write_and_count


def stage_lines(
    df: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> tuple[str, int]:
    """Write ``df`` as JSON Lines to a new staging folder and return its path and the row count.

    Each attempt uses its own folder, so a retry never mixes with a failed attempt's output.
    """
    folder = files.create_unique_folder(df.sparkSession, prefix)
    try:
        return folder, write_and_count(
            df, folder, "json", partition_by, sort_by=sort_by
        )
    except Exception:
        files.remove_if_owned(df.sparkSession, folder)
        raise


def read_json_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, schema: StructType
) -> DataFrame:
    """Read JSON Lines using ``spark.read`` or ``spark.readStream``.

    The job fails unless every non-blank line is exactly one JSON object that matches the schema's
    types and contains all required fields.

    Spark's built-in JSON parser is fast but lenient: it coerces any value to a string and ignores
    content after a line's first object. Its result is therefore used only if it round-trips to the
    original line, as all Spark-staged data does. Other lines fall back to strict parsing.
    """
    options = {"allowNonNumericNumbers": "false", "timeZone": "UTC"}
    line, parsed = F.col("value"), F.col("guess")
    not_null_checks = (
        parsed[field.name].isNotNull() for field in schema if not field.nullable
    )
    is_valid = reduce(and_, not_null_checks, F.to_json(parsed, options) == line)
    return (
        reader.text(folder)
        .filter(F.trim(line) != "")
        .select(line, F.from_json(line, schema, options).alias("guess"))
        .select(
            F.inline(
                F.array(
                    F.when(is_valid, parsed).otherwise(_parse_line_strict(line, schema))
                )
            )
        )
    )


def _parse_line_strict(line: Column, schema: StructType) -> Column:
    def parse_fields(record: Column) -> Column:
        return F.when(record.isNotNull(), parse_json_fields(record, schema))

    def build_validated_row(parsed: Column) -> Column:
        errors = F.array_join(
            invalid_field_paths(parsed, schema, null_elements=True), ", "
        )
        return (
            F.when(
                parsed.isNull(), F.raise_error("a line is not exactly one JSON object")
            )
            .when(
                errors != "",
                F.raise_error(F.concat(F.lit("a line does not fit "), errors)),
            )
            .otherwise(F.struct(*typed_fields(parsed, schema, null_lists=True)))
        )

    # Bind each intermediate result to a lambda argument so it is evaluated only once.
    return F.transform(
        F.transform(F.array(parse_object(line)), parse_fields), build_validated_row
    )[0]
