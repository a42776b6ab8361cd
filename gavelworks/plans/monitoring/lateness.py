"""Event lateness metrics, used to validate the five-day allowed lateness of exports and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MAX_DELAY_MS,
    SLICE_MS,
    epoch_ms_to_date,
    event_delay_ms,
)
from gavelworks.sources.tables import read_table

PERCENTILES = (50, 90, 95, 99)

# The rank error of an estimate is at most the row count divided by this value.
_QUANTILE_ACCURACY = 5_000


def compute_daily_lateness(events: DataFrame) -> DataFrame:
    """Count the events in each delay bucket per processing date."""
    delay = F.col("delay_ms")
    buckets = {
        "untimed": delay.isNull(),
        "early": delay < 0,
        "within_slice": delay.between(0, SLICE_MS),
        "within_hour": delay.between(SLICE_MS + 1, HOUR_MS),
        "within_day": delay.between(HOUR_MS + 1, DAY_MS),
        "within_five_days": delay.between(DAY_MS + 1, MAX_DELAY_MS),
        "too_late": delay > MAX_DELAY_MS,
    }
    return (
        events.withColumn("delay_ms", event_delay_ms())
        .groupBy(epoch_ms_to_date("processed_ms").alias("processed_date"))
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(condition).alias(name) for name, condition in buckets.items()),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def estimate_delay_percentiles(events: DataFrame) -> DataFrame:
    """Estimate delay percentiles per event name using quantile sketches merged across tasks."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(event_delay_ms(), quantiles, _QUANTILE_ACCURACY)
    return (
        events.dropna(subset=["event_time_ms"])
        .groupBy("event_name")
        .agg(
            F.count("*").alias("records"),
            *(
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event lateness per processing date."""
    return compute_daily_lateness(read_table(spark, data_dir, "app_events"))


def lateness_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles per event name, to decide how long reports wait for late data."""
    return estimate_delay_percentiles(read_table(spark, data_dir, "app_events"))
