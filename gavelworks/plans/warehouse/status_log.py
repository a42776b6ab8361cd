"""Current statuses and status transitions, derived from the auction status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.clock import SECOND_US, local_time
from gavelworks.functions.numbers import is_true, sum_if
from gavelworks.operators.medians import exact_median
from gavelworks.operators.ordered import with_neighbours
from gavelworks.operators.reuse import materialise
from gavelworks.sources.tables import read_table

_IDS_PER_BLOCK = 100_000


def get_current_statuses(statuses: DataFrame) -> DataFrame:
    """Return each auction's first and latest status, ordered by id.

    ``backdated`` is true if another entry has a later timestamp than the current one.
    """
    current_status_time = F.max_by("status_time", "id")
    return (
        statuses.dropna(subset=["auction_id"])
        .groupBy("auction_id")
        .agg(
            F.count("*").alias("statuses"),
            F.min_by("status_name", "id").alias("first_status"),
            F.max("id").alias("current_id"),
            F.max_by("status_name", "id").alias("current_status"),
            F.max_by("notes", "id").alias("current_notes"),
            local_time(current_status_time).alias("current_dt_est"),
            is_true(F.max("status_time") > current_status_time).alias("backdated"),
        )
    )


def get_status_transitions(statuses: DataFrame) -> DataFrame:
    """Return each pair of consecutive statuses per auction, with the elapsed microseconds."""
    entries = statuses.dropna(subset=["auction_id", "status_name"]).drop("notes")
    linked = with_neighbours(
        entries, ["auction_id"], ["id"], _IDS_PER_BLOCK, ["status_name", "status_time"]
    )
    return linked.filter(F.isnotnull("previous")).select(
        F.col("previous.status_name").alias("from_status"),
        F.col("status_name").alias("to_status"),
        (F.unix_micros("status_time") - F.unix_micros("previous.status_time")).alias(
            "micros"
        ),
    )


def summarise_transitions(statuses: DataFrame) -> DataFrame:
    """Aggregate transition counts and durations for each pair of statuses."""
    group_keys = ["from_status", "to_status"]
    micros = F.col("micros")
    transition_count = F.col("count")
    durations = materialise(
        get_status_transitions(statuses).groupBy(*group_keys, "micros").count()
    )
    medians = exact_median(durations.filter(micros >= 0), group_keys, "micros", "count")
    totals = durations.groupBy(*group_keys).agg(
        F.sum(transition_count).alias("moves"),
        sum_if(micros.isNull(), transition_count).alias("untimed"),
        sum_if(micros < 0, transition_count).alias("backdated"),
        F.max(F.when(micros >= 0, micros)).alias("longest"),
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_status"))
    return totals.join(medians, group_keys, "left").select(
        *group_keys,
        "moves",
        (F.col("moves") / outgoing_total).alias("share"),
        "untimed",
        "backdated",
        (F.col("median") / SECOND_US).alias("median_seconds"),
        (F.col("longest") / SECOND_US).alias("max_seconds"),
    )


def latest_auction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the status log to each auction's first and current status."""
    return get_current_statuses(read_table(spark, data_dir, "auction_status"))


def auction_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and durations of auction status transitions."""
    return summarise_transitions(read_table(spark, data_dir, "auction_status"))
