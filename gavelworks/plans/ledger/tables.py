"""Ledger warehouse tables: one per entity, partitioned by ingestion date."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gavelworks.functions.clock import utc_date
from gavelworks.functions.numbers import MONEY_SUM_TYPE
from gavelworks.sources import files
from gavelworks.sources.evolution import conform_to_schema
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import read_table

log = logging.getLogger(__name__)

LATER_FETCHES_FROM = date(2018, 12, 1)


def with_ingest_date(records: DataFrame) -> DataFrame:
    """Add the UTC date on which each record was fetched."""
    return records.withColumn("ingest_date", utc_date("fetched_at"))


class EntityTables:
    """The Parquet tables ``<dataset>/tables/table=ledger_<entity>``, created with ``schema``.

    Each is a partition of one stored table, so any number of them can be written in a single pass.
    """

    def __init__(self, spark: SparkSession, dataset: str, schema: StructType) -> None:
        self.stored = StoredTable(spark, f"{dataset}/tables", ("table", "ingest_date"))
        self._schema = schema

    def append(self, batch: DataFrame) -> int:
        """Append each row to the table for its ``entity`` and return the number of rows written.

        Rows for all entities are staged before any table is updated.
        """
        df = batch if self.stored.exists() else conform_to_schema(batch, self._schema)
        rows_written = self.stored.append(
            df.withColumn("table", _table_name(F.col("entity")))
        )
        log.info("%s: wrote %d records", self.stored.path, rows_written)
        return rows_written

    def read(self, entity: str | None = None) -> DataFrame:
        """Read one entity's table, or all tables if ``entity`` is None."""
        df = self.stored.read()
        if entity is not None:
            df = df.filter(F.col("table") == _table_name(F.lit(entity)))
        return df.drop("table")


def _table_name(entity: Column) -> Column:
    """Build the table name, URL-encoded so it is always a safe folder name inside the dataset."""
    return F.concat(F.lit("ledger_"), F.url_encode(entity))


def compute_daily_totals(records: DataFrame) -> DataFrame:
    """Aggregate record counts and total amounts by entity and ingestion date."""
    return records.groupBy("entity", "ingest_date").agg(
        F.count("*").alias("records"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.sum("total_amt").cast(MONEY_SUM_TYPE).alias("total_amt"),
    )


def ledger_daily_append(
    spark: SparkSession, data_dir: str, cutoff_date: date = LATER_FETCHES_FROM
) -> DataFrame:
    """Append an earlier, an empty and a later batch of records, then compute daily totals."""
    records = with_ingest_date(read_table(spark, data_dir, "ledger_records"))
    tables = EntityTables(
        spark, files.new_job_folder(spark, "ledger_daily_append"), records.schema
    )
    is_later = F.col("fetched_at") >= datetime.combine(cutoff_date, time(), UTC)
    for batch in (
        records.filter(~is_later),
        records.filter(F.lit(False)),
        records.filter(is_later),
    ):
        tables.append(batch)
    return compute_daily_totals(tables.read())
