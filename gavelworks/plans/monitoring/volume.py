"""Feed volume monitoring, including time slices and hours with no records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.clock import HOUR_MS, SLICE_MS
from gavelworks.functions.numbers import floor_div
from gavelworks.operators.ordered import fill_gaps
from gavelworks.plans.exports.feeds import FEEDS, read_feed_records
from gavelworks.sources.tables import read_table

HISTORY_DAYS = 7
MAX_DEVIATIONS = 5


def slice_counts(records: DataFrame) -> DataFrame:
    """Count records per time slice from each feed's first slice to its last, zero-filling gaps."""
    counts = (
        records.dropna(subset=["time_ms"])
        .groupBy("feed", floor_div("time_ms", SLICE_MS).alias("slice"))
        .agg(F.count("*").alias("records"))
    )
    return fill_gaps(counts, ["feed"], "slice").select(
        "feed", (F.col("slice") * SLICE_MS).alias("slice_start_ms"), "records"
    )


def detect_hourly_anomalies(
    events: DataFrame, max_deviations: int = MAX_DEVIATIONS
) -> DataFrame:
    """Compare each hour's record count with the same hour on the previous seven days.

    Uses the median and median absolute deviation (MAD) instead of mean and variance, so that a
    past outage does not mask the next one.
    """

    def median(values: Column) -> Column:
        return F.get(F.sort_array(values), HISTORY_DAYS // 2)

    hourly_counts = events.groupBy(
        floor_div("processed_ms", HOUR_MS).alias("hour")
    ).agg(F.count("*").alias("records"))
    same_hour_window = Window.partitionBy(F.col("hour") % 24).orderBy("hour")
    history = F.collect_list("records").over(
        same_hour_window.rowsBetween(-HISTORY_DAYS, -1)
    )
    deviation = F.col("records") - F.col("usual")
    threshold = max_deviations * F.greatest("spread", F.lit(1))
    status = (
        F.when(deviation.isNull(), "unknown")
        .when(deviation > threshold, "spike")
        .when(deviation < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        fill_gaps(hourly_counts, [], "hour")
        .withColumn("history", history)
        .withColumn(
            "usual", F.when(F.size("history") == HISTORY_DAYS, median(F.col("history")))
        )
        .withColumn(
            "spread",
            median(F.transform("history", lambda n: F.abs(n - F.col("usual")))),
        )
        .select(
            F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
            "records",
            "usual",
            "spread",
            status.alias("verdict"),
        )
    )


def slice_counts_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's record count per two-minute slice, with 0 for empty slices."""
    return slice_counts(read_feed_records(spark, data_dir, FEEDS))


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which the event feed's volume is far above or below its baseline."""
    return detect_hourly_anomalies(read_table(spark, data_dir, "app_events"))
