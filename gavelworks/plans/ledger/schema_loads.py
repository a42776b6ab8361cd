"""Ledger loads whose table columns and types are defined by caller-supplied schema files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gavelworks.functions import evaluate_once
from gavelworks.functions.fields import (
    invalid_field_paths,
    make_parsed_field,
    typed_fields,
)
from gavelworks.functions.iso_dates import iso_date, iso_datetime, iso_instant
from gavelworks.functions.normalise import normalise_value
from gavelworks.operators.joins import union_all
from gavelworks.operators.reuse import cached
from gavelworks.plans.exports.payload_load import load_json_lines
from gavelworks.plans.ledger.tables import with_ingest_date
from gavelworks.sources import files
from gavelworks.sources.load_schema import InvalidSchemaError, read_schema
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table

log = logging.getLogger(__name__)

NESTED_SCHEMA = "ledger_nested.json"

_TIME_PARSERS = {
    DateType(): iso_date,
    TimestampNTZType(): iso_datetime,
    TimestampType(): iso_instant,
}


@dataclass(frozen=True)
class LoadTarget:
    """The target table for an entity and the schema file that defines it."""

    table: str
    schema_file: str

    def stored(self, spark: SparkSession, dataset: str) -> StoredTable:
        """Return the target table under ``dataset``, partitioned by ingestion date."""
        return StoredTable(spark, f"{dataset}/{self.table}", ("ingest_date",))


TARGETS = {
    "invoice": LoadTarget("invoices", "ledger_invoice.json"),
    "bill": LoadTarget("bills", "ledger_bill.json"),
}


def load_with_declared_schemas(
    batch: DataFrame, dataset: str, targets: Mapping[str, LoadTarget] = TARGETS
) -> dict[str, int]:
    """Append each entity's declared fields to its table; return the written row count per table.

    Strings are parsed if declared as a date or timestamp, and normalised otherwise. A record is
    quarantined unmodified in ``<dataset>/refused`` if a value cannot be parsed, a required value
    is null or its entity has no target; ``faults`` lists the invalid fields. All rows are staged
    before any table is updated.
    """
    spark = batch.sparkSession
    records = with_ingest_date(batch)
    validated = {}
    for entity, target in targets.items():
        schema = read_schema(spark, target.schema_file)
        validated[entity] = _validate_records(
            records.filter(F.col("entity") == entity), schema
        )
    quarantine = StoredTable(spark, f"{dataset}/refused")
    unknown_entity_df = records.filter(
        F.isnull("entity") | ~F.col("entity").isin(*targets)
    )
    staged_rejects = [
        quarantine.draft(unknown_entity_df.withColumn("faults", F.lit(["entity"])))
    ]
    staged_writes = []
    for entity, target in targets.items():
        with cached(validated[entity]) as df:
            valid_df = df.filter(F.isnull("refused")).select("ingest_date", "fields.*")
            staged_writes.append(
                (target, target.stored(spark, dataset).draft(valid_df))
            )
            staged_rejects.append(
                quarantine.draft(df.filter(F.isnotnull("refused")).select("refused.*"))
            )

    rows_written = dict.fromkeys((target.table for target in targets.values()), 0)
    for target, staged_write in staged_writes:
        rows_written[target.table] += target.stored(spark, dataset).publish(
            [staged_write]
        )
    log.info(
        "%s: wrote %s and quarantined %d",
        dataset,
        rows_written,
        quarantine.publish(staged_rejects),
    )
    return rows_written


def _validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return ``ingest_date``, typed ``fields`` and, if invalid, the raw record as ``refused``."""
    parsed = F.col("_found")
    parse_expr = _parse_fields(F.struct(*records.columns), records.schema, schema)
    errors = invalid_field_paths(parsed, schema, null_elements=True).alias("faults")
    return records.withColumn("_found", evaluate_once(parse_expr)).select(
        "ingest_date",
        F.struct(*typed_fields(parsed, schema, null_lists=True)).alias("fields"),
        F.when(F.size(errors) > 0, F.struct(*records.columns, errors)).alias("refused"),
    )


def _parse_fields(record: Column, source: StructType, target: StructType) -> Column:
    if missing_fields := [name for name in target.names if name not in source.names]:
        raise InvalidSchemaError(
            f"the records have no field {', '.join(missing_fields)}"
        )
    fields = (
        (name, source[name].dataType, target[name].dataType) for name in target.names
    )
    return F.struct(
        *(_parse_field(record[name], *types).alias(name) for name, *types in fields)
    )


def _parse_field(value: Column, source_type: DataType, target_type: DataType) -> Column:
    match source_type, target_type:
        case ArrayType(), ArrayType():
            element_types = source_type.elementType, target_type.elementType
            parsed = F.transform(
                value, lambda element: _parse_field(element, *element_types)
            )
        case StructType(), StructType():
            parsed = F.when(
                value.isNotNull(), _parse_fields(value, source_type, target_type)
            )
        case StringType() | StructType() | MapType(), StringType():
            parsed = normalise_value(value, source_type)
        case StringType(), _ if target_type in _TIME_PARSERS:
            parsed = _TIME_PARSERS[target_type](value)
        case NumericType(), LongType():
            parsed = F.when(
                value.try_cast(target_type) == value, value.try_cast(target_type)
            )
        case NumericType(), NumericType() | StringType():
            parsed = value.try_cast(target_type)
        case _ if source_type == target_type:
            parsed = value
        case _:
            raise InvalidSchemaError(
                f"cannot load {source_type.simpleString()} as {target_type.simpleString()}"
            )
    return make_parsed_field(value.isNotNull(), parsed)


def ledger_schema_file_load(
    spark: SparkSession, data_dir: str, targets: Mapping[str, LoadTarget] = TARGETS
) -> DataFrame:
    """Load each entity into its own table, using the fields and types in its schema file.

    Return the union of the tables. Their schemas may declare different types for the same field,
    so dates and timezone-naive timestamps are formatted as ISO strings.
    """
    dataset = files.new_job_folder(spark, "ledger_schema_file_load")
    load_with_declared_schemas(
        read_table(spark, data_dir, "ledger_records"), dataset, targets
    )
    tables = []
    for entity, target in targets.items():
        df = _format_temporal_columns(target.stored(spark, dataset).read())
        tables.append(df.select(F.lit(entity).alias("entity"), "*"))
    return union_all(tables, allow_missing=True)


def _format_temporal_columns(df: DataFrame) -> DataFrame:
    formatted_cols = {}
    for name, dtype in df.drop("ingest_date").dtypes:
        if dtype in ("date", "timestamp_ntz"):
            text = F.replace(F.col(name).cast("string"), F.lit(" "), F.lit("T"))
            padded_to_micros = F.rpad(text, F.instr(text, ".") + 6, "0")
            formatted_cols[name] = F.when(
                text.contains("."), padded_to_micros
            ).otherwise(text)
    return df.withColumns(formatted_cols)


def nested_schema_load(
    spark: SparkSession,
    data_dir: str,
    schema_file: str = NESTED_SCHEMA,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage the ledger as JSON Lines, load it with a nested schema and report invalid fields."""
    read_schema(spark, schema_file)
    job_dir = files.new_job_folder(spark, "nested_schema_load")
    table = StoredTable(spark, f"{job_dir}/records")
    quarantine = StoredTable(spark, f"{job_dir}/refused")
    staging_dir = files.create_unique_folder(spark, f"{job_dir}/staging")
    read_table(spark, data_dir, "ledger_records").write.json(f"{staging_dir}/lines")
    load_json_lines(staging_dir, schema_file, table, quarantine, strict=strict)
    files.remove_if_owned(spark, staging_dir)

    key = F.from_json("raw_text", "entity string, record_id bigint")
    rejected_df = (
        quarantine.read().select(key.alias("key"), "faults").select("key.*", "faults")
    )
    loaded_df = table.read().withColumn("faults", F.array().cast("array<string>"))
    return rejected_df.unionByName(loaded_df, allowMissingColumns=True)
