"""Incident detection for bursts of HTTP 500 errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions import evaluate_once
from gavelworks.functions.clock import MINUTE_MS
from gavelworks.functions.json_values import as_number, member, parse_object
from gavelworks.functions.numbers import floor_div
from gavelworks.operators.runs import run_blocks
from gavelworks.sources.tables import read_table

# Alert when at least ALERT_THRESHOLD failures occur within ALERT_WINDOW_MS.
ALERT_THRESHOLD = 3
ALERT_WINDOW_MS = 5 * MINUTE_MS


def filter_server_failures(events: DataFrame) -> DataFrame:
    """Return ``processed_ms`` for each HTTP error event with a numeric status of 500."""
    return (
        events.filter(F.col("event_name") == "http_error")
        .withColumn(
            "status", evaluate_once(member(parse_object("properties"), "status"))
        )
        .filter(as_number(F.col("status")) == 500)
        .select("processed_ms")
    )


def compute_rolling_failure_counts(
    failures: DataFrame, window_ms: int = ALERT_WINDOW_MS
) -> DataFrame:
    """Count ``failures`` per millisecond and add the trailing-window count as ``load``.

    Rows are partitioned into window-sized time buckets, and each partition also includes the
    previous bucket. The rolling count is the difference of two cumulative sums, because a sliding
    frame would be recomputed for every row.
    """
    bucket = floor_div("processed_ms", window_ms)
    bucket_window = Window.partitionBy("block").orderBy("processed_ms")

    def cumulative_sum(offset_ms: int) -> Column:
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        return F.coalesce(F.sum("failures").over(frame), F.lit(0))

    return (
        failures.groupBy("processed_ms")
        .agg(F.count("*").alias("failures"))
        .withColumn("block", F.explode(F.array(bucket, bucket + 1)))
        .withColumn("load", cumulative_sum(0) - cumulative_sum(-window_ms))
        .filter(F.col("block") == bucket)
        .drop("block")
    )


def detect_incidents(
    events: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    window_ms: int = ALERT_WINDOW_MS,
) -> DataFrame:
    """Sessionise failures whose rolling count reaches ``threshold`` into one row per incident.

    Consecutive breaches within ``window_ms`` of each other belong to the same incident.
    """
    breaches = compute_rolling_failure_counts(
        filter_server_failures(events), window_ms
    ).filter(F.col("load") >= threshold)
    blocks = run_blocks(
        breaches,
        [],
        "processed_ms",
        window_ms,
        failures=F.sum("failures"),
        load=F.max("load"),
    )
    return (
        blocks.groupBy("run")
        .agg(
            F.min("first").alias("opened_ms"),
            F.max("last").alias("last_ms"),
            F.sum("failures").alias("alarming_failures"),
            F.max("load").alias("peak_load"),
        )
        .drop("run")
    )


def http_500_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the incidents in which three or more calls failed with HTTP 500 in five minutes."""
    return detect_incidents(read_table(spark, data_dir, "app_events"))
