"""Normalise fetched invoices and bills for loading into flat warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gavelworks.functions.freeform import normalise_json
from gavelworks.functions.iso_dates import iso_date, iso_datetime
from gavelworks.functions.normalise import normalise_value
from gavelworks.operators.reuse import cached
from gavelworks.plans.ledger.tables import EntityTables, with_ingest_date
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table

log = logging.getLogger(__name__)

# Fields that the accounting service declares as dates and sends as ISO-8601 strings.
DECLARED_TYPES = {"txn_date": "DATE", "due_date": "DATE", "last_updated": "DATETIME"}

FETCH_KEY = ("entity", "record_id", "sync_token", "fetched_at")


def normalise_records(
    records_df: DataFrame,
    declared_types: Mapping[str, str],
    *,
    add_offset: bool = False,
) -> DataFrame:
    """Parse the DATE and DATETIME fields in ``declared_types`` and normalise the rest by data type.

    ``entity`` identifies the target table and is left unchanged. The added ``refused`` struct is
    null unless a date fails to parse, in which case it holds the original record and the failed
    field names in ``unreadable_fields``. See :func:`iso_datetime` for ``add_offset``.
    """
    parsers = {
        "DATE": iso_date,
        "DATETIME": partial(iso_datetime, add_offset=add_offset),
    }
    for name, declared_type in declared_types.items():
        if name not in records_df.columns or declared_type not in parsers:
            raise ValueError(f"cannot read field {name} as {declared_type}")

    def normalise_field(field: StructField) -> Column:
        if field.name in declared_types:
            return F.col(f"_read_{field.name}")
        value = F.col(field.name)
        return (
            value if field.name == "entity" else normalise_value(value, field.dataType)
        )

    parse_failures = (
        F.when(F.isnotnull(name) & F.isnull(f"_read_{name}"), name)
        for name in declared_types
    )
    invalid_fields = F.concat_ws(",", *parse_failures)
    quarantine_record = F.struct(
        *records_df.columns, invalid_fields.alias("unreadable_fields")
    )
    return records_df.withColumns(
        {
            f"_read_{name}": parsers[declared_type](name)
            for name, declared_type in declared_types.items()
        }
    ).select(
        *(normalise_field(field).alias(field.name) for field in records_df.schema),
        F.when(invalid_fields != "", quarantine_record).alias("refused"),
    )


def load_normalised(
    records_df: DataFrame,
    declared_types: Mapping[str, str],
    dataset: str,
    quarantine: StoredTable,
    *,
    add_offset: bool = False,
) -> EntityTables:
    """Normalise records that have an ``ingest_date`` and append them to their entity tables.

    Records with an unparseable date are quarantined unchanged, with ``unreadable_fields`` added.
    """
    with cached(
        normalise_records(records_df, declared_types, add_offset=add_offset)
    ) as normalised_df:
        valid_df = normalised_df.filter(F.isnull("refused")).drop("refused")
        tables = EntityTables(records_df.sparkSession, dataset, valid_df.schema)
        quarantine_draft = quarantine.draft(
            normalised_df.filter(F.isnotnull("refused")).select("refused.*")
        )
        tables.append(valid_df)
    log.info(
        "%s: quarantined %d records",
        quarantine.path,
        quarantine.publish([quarantine_draft]),
    )
    return tables


def load_fetch(
    fetch_df: DataFrame,
    dataset: str,
    declared_types: Mapping[str, str] = DECLARED_TYPES,
    *,
    add_offset: bool = False,
) -> EntityTables:
    """Load fetched records partitioned by fetch date, dropping the free-form ``extra`` column."""
    data_cols = fetch_df.drop("entity", "fetched_at", "extra").columns
    records_df = with_ingest_date(fetch_df).select("entity", "ingest_date", *data_cols)
    quarantine = StoredTable(fetch_df.sparkSession, f"{dataset}/quarantine")
    return load_normalised(
        records_df, declared_types, dataset, quarantine, add_offset=add_offset
    )


def parse_distinct_dates(
    records_df: DataFrame, declared_types: Mapping[str, str] = DECLARED_TYPES
) -> DataFrame:
    """Count each distinct date string and parse it once in each mode: date, UTC and legacy."""
    date_strings_df = records_df.select(
        F.explode(F.array(*declared_types)).alias("raw_text")
    ).dropna()
    return (
        date_strings_df.groupBy("raw_text")
        .agg(F.count("*").alias("occurrences"))
        .withColumns(
            {
                "readable": iso_date("raw_text").isNotNull(),
                "as_date": iso_date("raw_text"),
                "as_utc": iso_datetime("raw_text"),
                "as_legacy": iso_datetime("raw_text", add_offset=True),
            }
        )
    )


def normalise_extras(records_df: DataFrame) -> DataFrame:
    """Deduplicate and normalise the free-form ``extra`` JSON of each fetched version."""
    extras_df = (
        records_df.filter(F.isnotnull("extra")).select(*FETCH_KEY, "extra").distinct()
    )
    return extras_df.select(*FETCH_KEY, normalise_json("extra").alias("normalised"))


def ledger_normalise_load(
    spark: SparkSession,
    data_dir: str,
    declared_types: Mapping[str, str] = DECLARED_TYPES,
) -> DataFrame:
    """Normalise all invoices and bills field by field and load them into daily partitions."""
    records_df = read_table(spark, data_dir, "ledger_records")
    return load_fetch(
        records_df, new_job_folder(spark, "ledger_normalise_load"), declared_types
    ).read()


def ledger_iso_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger's ISO-8601 strings as dates, UTC timestamps and legacy-mode timestamps."""
    return parse_distinct_dates(read_table(spark, data_dir, "ledger_records"))


def ledger_freeform_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the ledger's free-form JSON, regardless of structure or nesting depth."""
    return normalise_extras(read_table(spark, data_dir, "ledger_records"))
