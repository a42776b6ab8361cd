"""Validate raw JSON records against a schema file, load valid ones and quarantine the rest.

Spark's JSON reader coerces numbers to strings and does not report why a line failed to parse.
Each record is instead parsed into a variant, which preserves value types, and then validated.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gavelworks.functions import evaluate_once
from gavelworks.functions.fields import (
    ROOT_PATH,
    invalid_field_paths,
    parse_json_fields,
    typed_fields,
)
from gavelworks.functions.json_values import parse_object
from gavelworks.operators.reuse import cached
from gavelworks.sources import files
from gavelworks.sources.json_lines import stage_lines
from gavelworks.sources.load_schema import InvalidSchemaError, read_schema
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table

log = logging.getLogger(__name__)

PAYLOAD_SCHEMA = "event_payload.json"


class InvalidRecordError(ValueError):
    """Raised when a record fails schema validation during a strict load."""


def validate_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``raw_text``, adding ``verdict``, ``faults`` and typed ``fields`` (null if invalid).

    ``faults`` lists the paths of invalid fields, or ``$`` if the text is not a JSON object. A
    missing array loads as an empty array, and null array elements are invalid.
    """
    parsed, errors = F.col("_found"), F.col("faults")
    parse_expr = F.when(
        F.isnotnull("_record"), parse_json_fields(F.col("_record"), schema)
    )
    invalid_paths = invalid_field_paths(parsed, schema, null_elements=False)
    missing_required = [
        ~parsed[field.name]["present"] for field in schema if not field.nullable
    ]
    status = (
        F.when(F.coalesce("raw_text", F.lit("")) == "", "empty")
        .when(parsed.isNull(), "malformed")
        .when(reduce(or_, missing_required, F.lit(False)), "missing_required")
        .when(F.size(errors) > 0, "wrong_type")
        .otherwise("loaded")
    )
    fields = F.when(
        F.size(errors) == 0, F.struct(*typed_fields(parsed, schema, null_lists=False))
    )
    return (
        records_df.withColumn("_record", parse_object("raw_text"))
        .withColumn("_found", evaluate_once(parse_expr))
        .withColumn(
            "faults",
            F.when(parsed.isNull(), F.lit([ROOT_PATH])).otherwise(invalid_paths),
        )
        .select(
            *records_df.columns, status.alias("verdict"), errors, fields.alias("fields")
        )
    )


def append_validated(
    records_df: DataFrame,
    schema: StructType,
    table: StoredTable,
    quarantine: StoredTable,
    *,
    strict: bool = False,
) -> None:
    """Append records with valid ``raw_text`` and quarantine the rest with their validation errors.

    Other columns pass through. If ``strict``, any invalid record fails the load before writing.
    """
    passthrough_cols = records_df.drop("raw_text").columns
    if conflicting_cols := sorted({*passthrough_cols} & {*schema.names}):
        raise InvalidSchemaError(
            f"the records already have the columns {', '.join(conflicting_cols)}"
        )
    is_valid = F.col("verdict") == "loaded"
    invalid_text = F.when(~is_valid, F.col("raw_text"))
    with cached(
        validate_records(records_df, schema).withColumn("raw_text", invalid_text)
    ) as validated_df:
        invalid_df = validated_df.filter(~is_valid).drop("fields")
        if strict and (invalid_row := invalid_df.drop("raw_text").first()):
            raise InvalidRecordError(
                f"nothing was loaded, because of {invalid_row.asDict()}"
            )
        quarantine_draft = quarantine.draft(invalid_df)
        loaded_count = table.append(
            validated_df.filter(is_valid).select(*passthrough_cols, "fields.*")
        )
        quarantine.publish([quarantine_draft])
    log.info(
        "%s: loaded %d records and quarantined %d",
        table.path,
        loaded_count,
        quarantine_draft.records,
    )


def load_json_lines(
    input_dir: str,
    schema_file: str,
    table: StoredTable,
    quarantine: StoredTable,
    *,
    strict: bool = False,
) -> None:
    """Load a directory of JSON Lines files with :func:`append_validated`, one record per line."""
    schema = read_schema(table.spark, schema_file)
    lines_df = table.spark.read.text(input_dir, recursiveFileLookup=True).toDF(
        "raw_text"
    )
    append_validated(lines_df, schema, table, quarantine, strict=strict)


def load_records(
    records_df: DataFrame,
    schema_file: str,
    staging_dir: str,
    table: StoredTable,
    quarantine: StoredTable,
    *,
    strict: bool = False,
) -> None:
    """Stage records and load them with :func:`append_validated`. ``raw_text`` may be multiline."""
    spark = records_df.sparkSession
    schema = read_schema(spark, schema_file)
    batch_dir, _ = stage_lines(records_df, f"{staging_dir}/records")
    staged_df = spark.read.json(batch_dir, records_df.schema, mode="FAILFAST")
    append_validated(staged_df, schema, table, quarantine, strict=strict)
    files.remove_if_owned(spark, batch_dir)


def event_payload_schema_load(
    spark: SparkSession,
    data_dir: str,
    schema_file: str = PAYLOAD_SCHEMA,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load all event payloads against a schema file and return each record's validation result."""
    job_dir = files.new_job_folder(spark, "event_payload_schema_load")
    table = StoredTable(spark, f"{job_dir}/payloads")
    quarantine = StoredTable(spark, f"{job_dir}/quarantine")
    records_df = read_table(spark, data_dir, "app_events").select(
        "insert_id", "processed_ms", F.col("properties").alias("raw_text")
    )
    load_records(
        records_df, schema_file, f"{job_dir}/staging", table, quarantine, strict=strict
    )
    loaded_df = table.read().withColumn("verdict", F.lit("loaded"))
    quarantined_df = quarantine.read().drop("raw_text", "faults")
    return quarantined_df.unionByName(loaded_df, allowMissingColumns=True)
