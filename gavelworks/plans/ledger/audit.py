"""Ledger audits: field-level change history and timestamp errors caused by the legacy time mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import MINUTE_US, wall_clock_micros_between
from gavelworks.functions.iso_dates import iso_datetime
from gavelworks.functions.numbers import floor_div, sum_if
from gavelworks.operators.extremes import last_per_key
from gavelworks.operators.ordered import with_neighbours
from gavelworks.plans.ledger.current import RECORD_KEY
from gavelworks.sources.tables import read_table

AUDITED_FIELDS = ("dealer_id", "auction_id", "due_date", "total_amt", "balance")

_VERSIONS_PER_BLOCK = 10_000


def get_field_changes(records_df: DataFrame) -> DataFrame:
    """Return one row per record version and audited field changed since the previous version."""
    version_key = [*RECORD_KEY, "sync_token"]
    string_cols = [F.col(field).cast("string") for field in AUDITED_FIELDS]
    versions_df = last_per_key(
        records_df.select(*version_key, "fetched_at", *string_cols),
        version_key,
        ["fetched_at"],
    )
    with_previous_df = with_neighbours(
        versions_df, RECORD_KEY, ["sync_token"], _VERSIONS_PER_BLOCK, AUDITED_FIELDS
    )
    comparisons = [
        F.struct(
            F.lit(field).alias("field"),
            F.col("previous")[field].alias("old_value"),
            F.col(field).alias("new_value"),
        )
        for field in AUDITED_FIELDS
    ]
    return (
        with_previous_df.filter(F.isnotnull("previous"))
        .select(*version_key, F.inline(F.array(*comparisons)))
        .filter(~F.equal_null("old_value", "new_value"))
    )


def summarise_legacy_time_errors(records_df: DataFrame) -> DataFrame:
    """Count fetched rows by entity and by the legacy mode's ``last_updated`` error in minutes.

    The error is twice the timestamp's UTC offset. Rows shifted into a different UTC day or month
    are also counted separately, since those are the ones that affect reports.
    """
    correct_time = F.col("true_time")
    legacy_time = F.col("legacy_time")
    correct_date = correct_time.cast("date")
    legacy_date = legacy_time.cast("date")
    error_minutes = floor_div(
        wall_clock_micros_between(correct_time, legacy_time), MINUTE_US
    )
    return (
        records_df.groupBy("entity", "last_updated")
        .count()
        .withColumn("true_time", iso_datetime("last_updated"))
        .withColumn("legacy_time", iso_datetime("last_updated", add_offset=True))
        .groupBy("entity", error_minutes.alias("error_minutes"))
        .agg(
            sum_if(correct_time.isNotNull(), "count").alias("records"),
            sum_if(correct_date != legacy_date, "count").alias("wrong_day"),
            sum_if(F.last_day(correct_date) != F.last_day(legacy_date), "count").alias(
                "wrong_month"
            ),
        )
        .filter(F.col("records") > 0)
    )


def ledger_field_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to amounts, due dates and parties between consecutive record versions."""
    return get_field_changes(read_table(spark, data_dir, "ledger_records"))


def ledger_legacy_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure legacy time mode errors to decide whether historical loads need a backfill."""
    return summarise_legacy_time_errors(read_table(spark, data_dir, "ledger_records"))
