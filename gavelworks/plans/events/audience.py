"""Audience metrics: active users, retention cohorts and heavy-hitter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.clock import epoch_ms_to_date
from gavelworks.functions.text import non_empty
from gavelworks.operators.upsert import UpsertTable
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.tables import read_table, read_tables

ACTIVE_WINDOW_DAYS = (1, 7, 28)
HEAVY_HITTER_SHARE = 0.005

# 2^15 registers take 16 KB per day and have a standard error of 0.6%.
_SKETCH_BITS = 15


def retention_cohorts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute weekly retention for users with a profile, in cohorts by first active week."""
    week = F.trunc(epoch_ms_to_date("event_time_ms"), "week")
    # Deduplicate early so later steps see one row per user and week, regardless of event volume.
    active_weeks = events.select("distinct_id", week.alias("week")).dropna().distinct()
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.join(profiles.select("distinct_id").distinct(), "distinct_id")
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("distinct_id"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_people"))
        .withColumn(
            "cohort_size",
            F.max("active_people").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_people") / F.col("cohort_size"))
    )


class ActiveSenderSketches:
    """Stored daily HyperLogLog sketches of senders, merged to estimate multi-day counts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, "processed_date")

    def store_days(self, events: DataFrame) -> None:
        """Upsert one sketch per day. Stored days are replaced, so pass complete days of events."""
        daily_sketches = (
            events.filter(non_empty("distinct_id"))
            .groupBy(epoch_ms_to_date("processed_ms").alias("processed_date"))
            .agg(
                F.count("*").alias("records"),
                F.hll_sketch_agg("distinct_id", _SKETCH_BITS).alias("senders"),
            )
        )
        self.table.merge(daily_sketches)

    def estimates(self) -> DataFrame:
        """Estimate distinct senders over the trailing 1, 7 and 28 days for each stored day."""
        age = F.col("age")
        return (
            self.table.read()
            .withColumn(
                "age",
                F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS) - 1))),
            )
            .groupBy(F.date_add("processed_date", age).alias("processed_date"))
            .agg(
                F.max(F.when(age == 0, F.col("records"))).alias("records"),
                *(
                    F.hll_sketch_estimate(
                        F.hll_union_agg(F.when(age < days, F.col("senders")))
                    ).alias(f"users_{days}d")
                    for days in ACTIVE_WINDOW_DAYS
                ),
            )
            .dropna(subset=["records"])
        )


def find_heavy_senders(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the ids that account for at least ``min_share`` of all events.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass
    counts only those candidates, which removes false positives and gives exact counts.
    """
    senders = events.filter(non_empty("distinct_id")).select("distinct_id")
    # The sketch holds at most 2 / min_share ids, so it is safe to broadcast.
    sketch = senders.freqItems(["distinct_id"], min_share / 2)
    candidates = F.broadcast(
        sketch.select(F.explode("distinct_id_freqItems").alias("candidate"))
    )
    return (
        senders.join(candidates, F.col("distinct_id") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("distinct_id"))
        .agg(F.count("*").alias("estimated_events"))
        .withColumn(
            "total_events", F.sum("estimated_events").over(Window.partitionBy())
        )
        .filter(F.isnotnull("distinct_id"))
        .filter(F.col("estimated_events") / F.col("total_events") >= min_share)
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly retention cohorts for users with a profile."""
    return retention_cohorts(
        *read_tables(spark, data_dir, "app_events", "people_profiles")
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active senders from stored daily sketches."""
    sketches = ActiveSenderSketches(spark, new_job_folder(spark, "active_users_approx"))
    sketches.store_days(read_table(spark, data_dir, "app_events"))
    return sketches.estimates()


def heavy_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kiosks and bots that send a large share of all events, without counting every id."""
    return find_heavy_senders(read_table(spark, data_dir, "app_events"))
