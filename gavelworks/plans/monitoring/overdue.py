"""Freshness alerts for currently stale feeds, raised without waiting for the feed to resume."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import MINUTE_MS
from gavelworks.operators.joins import union_all
from gavelworks.operators.reuse import materialise, materialise_with_metrics
from gavelworks.operators.upsert import AggregateTable
from gavelworks.plans.exports.feeds import FEEDS, TimeRange, epoch_ms
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.tables import read_table

log = logging.getLogger(__name__)

STALENESS_THRESHOLD_MS = 5 * MINUTE_MS
CHECK_TIMES = (
    datetime(2018, 10, 28, tzinfo=UTC),
    datetime(2018, 12, 9, 21, tzinfo=UTC),
    datetime(2018, 12, 9, 23, tzinfo=UTC),
    datetime(2018, 12, 10, tzinfo=UTC),
    datetime(2018, 12, 17, 1, tzinfo=UTC),
    datetime(2018, 12, 23, tzinfo=UTC),
)

_ALERT_KEY = ("feed", "last_record_ms")


class FeedFreshnessMonitor:
    """Maintains ``alerts``: raised and resolved times, keyed by feed and last record time."""

    def __init__(
        self, spark: SparkSession, path: str, limit_ms: int = STALENESS_THRESHOLD_MS
    ) -> None:
        self.spark = spark
        self.limit_ms = limit_ms
        self.alerts = AggregateTable(spark, path, "feed", _merge_alerts)

    def check(self, data_dir: str, as_of: datetime | None = None) -> DataFrame:
        """Return each feed's status at ``as_of`` (default: now) and whether it ``raised`` an alert.

        Open alerts are marked as resolved if the feed has since delivered newer records.
        """
        checked_ms = epoch_ms(as_of or datetime.now(UTC))
        feed_status = materialise(self._feeds_at(data_dir, checked_ms))
        null_resolved_ms = F.lit(None).cast("bigint").alias("resolved_ms")
        check_time = F.lit(checked_ms).cast("bigint")
        candidates = feed_status.filter("overdue").select(
            *_ALERT_KEY, check_time.alias("raised_ms"), null_resolved_ms
        )
        existing_alerts = (
            self.alerts.read() if self.alerts.stored.exists() else candidates.limit(0)
        )

        existing_keys = existing_alerts.select(F.struct(*_ALERT_KEY).alias("silence"))
        new_alerts = candidates.join(
            existing_keys, F.struct(*_ALERT_KEY) == F.col("silence"), "left_anti"
        )
        latest_times = feed_status.select(
            "feed", F.col("last_record_ms").alias("newest")
        ).dropna()
        resolved_alerts = (
            existing_alerts.filter(F.isnull("resolved_ms"))
            .join(latest_times, "feed")
            .filter(
                F.isnull("last_record_ms") | (F.col("last_record_ms") < F.col("newest"))
            )
            .select(*_ALERT_KEY, "raised_ms", check_time.alias("resolved_ms"))
        )
        changes, metrics = materialise_with_metrics(
            new_alerts.unionByName(resolved_alerts),
            changes=F.count("*"),
            raised=F.collect_set(F.when(F.isnull("resolved_ms"), F.col("feed"))),
        )
        if metrics["changes"] or not self.alerts.stored.exists():
            self.alerts.merge(changes)
        for feed in metrics["raised"]:
            log.warning(
                "the %s feed has been silent for more than %d ms", feed, self.limit_ms
            )
        return feed_status.withColumn(
            "raised", F.col("feed").isin(list(metrics["raised"]))
        )

    def _feeds_at(self, data_dir: str, checked_ms: int) -> DataFrame:
        check_time = F.lit(checked_ms).cast("bigint")
        feed_stats = union_all(
            read_table(self.spark, data_dir, feed.source_table)
            .filter(TimeRange(None, checked_ms + 1).holds(feed.clock))
            .agg(
                F.lit(feed.name).alias("feed"),
                check_time.alias("checked_ms"),
                F.count("*").alias("records"),
                F.max(feed.clock).alias("last_record_ms"),
            )
            for feed in FEEDS
        )
        staleness_ms = check_time - F.col("last_record_ms")
        is_overdue = staleness_ms.isNull() | (staleness_ms > self.limit_ms)
        return feed_stats.withColumns(
            {"silent_ms": staleness_ms, "overdue": is_overdue}
        )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_ALERT_KEY).agg(
        *(F.min(c).alias(c) for c in ("raised_ms", "resolved_ms"))
    )


def feed_overdue_alert(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check feed freshness at each of the given times, alerting once per outage."""
    monitor = FeedFreshnessMonitor(spark, new_job_folder(spark, "feed_overdue_alert"))
    return union_all([monitor.check(data_dir, as_of) for as_of in check_times])
