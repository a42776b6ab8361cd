"""Maintain the current version of each invoice and bill.

The accounting service sometimes returns versions out of order, so records are ordered by version
number, with fetch time used only as a tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import utc_date
from gavelworks.operators.extremes import last_per_key
from gavelworks.operators.upsert import AggregateTable
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.tables import read_table

RECORD_KEY = ("entity", "record_id")
_VERSION_ORDER = ("sync_token", "fetched_at")
_MERGED_FIELDS = ("dealer_id", "auction_id", "total_amt", "balance")


def get_current_versions(records_df: DataFrame, *fields: str) -> DataFrame:
    """Return the key and the given fields of each record's current version."""
    versions_df = records_df.select(*RECORD_KEY, *_VERSION_ORDER, *fields)
    return last_per_key(versions_df, RECORD_KEY, _VERSION_ORDER).drop(*_VERSION_ORDER)


def get_current_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the current-version table maintained by :func:`upsert_fetch`."""
    return AggregateTable(spark, path, "record_id", _get_latest_versions)


def upsert_fetch(table: AggregateTable, fetch_df: DataFrame) -> None:
    """Upsert fetched records. The merge is idempotent and order-independent."""
    first_fetched_at = F.col("fetched_at").alias("first_fetched_at")
    table.merge(
        fetch_df.select(*RECORD_KEY, *_VERSION_ORDER, first_fetched_at, *_MERGED_FIELDS)
    )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    first_fetched_at = F.min("first_fetched_at")
    latest_df = last_per_key(
        rows, RECORD_KEY, _VERSION_ORDER, first_fetched_at=first_fetched_at
    )
    return latest_df.select(*rows.columns)


def split_by_fetch_month(records_df: DataFrame) -> list[DataFrame]:
    """Split records by UTC fetch month, oldest first, using range filters for data skipping."""
    fetched_us = F.unix_micros("fetched_at")
    by_month = records_df.groupBy(F.trunc(utc_date("fetched_at"), "month"))
    return [
        records_df.filter(
            F.col("fetched_at").between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
        )
        for _, *bounds in sorted(
            by_month.agg(F.min(fetched_us), F.max(fetched_us)).collect()
        )
    ]


def ledger_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched records into the current-version table in monthly batches."""
    records_df = read_table(spark, data_dir, "ledger_records")
    table = get_current_table(spark, new_job_folder(spark, "ledger_current_merge"))
    for fetch_df in split_by_fetch_month(records_df) or [records_df]:
        upsert_fetch(table, fetch_df)
    return table.read()
