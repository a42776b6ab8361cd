"""Daily backlog of titles on hand, open arbitrations and undelivered transports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.clock import local_date
from gavelworks.operators.joins import union_all
from gavelworks.operators.reuse import materialise
from gavelworks.sources.tables import read_tables


def build_work_items(
    titles: DataFrame, arbitrations: DataFrame, transports: DataFrame
) -> DataFrame:
    """Return one row per work item with its ``queue`` and local ``opens`` and ``closes`` dates."""

    def to_work_items(
        queue: str, df: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        dates = df.select(
            start.cast("date").alias("opens"), end.cast("date").alias("closes")
        )
        return dates.withColumn("queue", F.lit(queue))

    received = local_date("title_received_date")
    sent = local_date("title_sent_date")
    opened = F.col("arb_open_dt_est")
    closed = F.col("arb_close_dt_est")
    created = F.col("created_dt_est")
    delivered = F.col("delivered_dt_est")
    queues = [
        to_work_items("title", titles.filter(~F.col("deleted")), received, sent),
        to_work_items("arbitration", arbitrations.distinct(), opened, closed),
        to_work_items("transport", transports.distinct(), created, delivered),
    ]
    return union_all(queues).filter(F.coalesce("closes", "opens") >= F.col("opens"))


def compute_daily_backlog(items: DataFrame) -> DataFrame:
    """Compute opened, closed and backlog counts and the oldest open item's age per queue and date.

    To avoid exploding each item into one row per open day, items are counted only on their open
    and close dates. The backlog and age come from running aggregates over those dates.
    """
    queue_window = Window.partitionBy("queue").orderBy("date")
    gap_end_date = F.coalesce(F.date_sub(F.lead("date").over(queue_window), 1), "date")
    running_totals = _with_oldest_open_date(
        materialise(_get_activity_dates(items))
    ).withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("closed")).over(queue_window),
            "oldest": F.max("oldest").over(queue_window),
            "quiet_until": gap_end_date,
        }
    )
    has_activity = F.col("local_date") == F.col("date")
    return running_totals.withColumn(
        "local_date", F.explode(F.sequence("date", "quiet_until"))
    ).select(
        "queue",
        "local_date",
        *(
            F.when(has_activity, F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "backlog",
        F.when(F.col("backlog") > 0, F.datediff("local_date", "oldest")).alias(
            "oldest_open_days"
        ),
    )


def _get_activity_dates(items: DataFrame) -> DataFrame:
    """Count the items opened and closed per queue and date.

    ``done`` is the latest close date of the items opened that day, or ``date.max`` if any is open.
    """
    is_open_event = F.col("side") == 0
    return (
        items.select(
            "*", F.posexplode(F.array("opens", "closes")).alias("side", "date")
        )
        .dropna(subset=["date"])
        .groupBy("queue", "date")
        .agg(
            F.count_if(is_open_event).alias("opened"),
            F.count_if(~is_open_event).alias("closed"),
            F.max(F.when(is_open_event, F.coalesce("closes", F.lit(date.max)))).alias(
                "done"
            ),
        )
    )


def _with_oldest_open_date(activity_dates: DataFrame) -> DataFrame:
    """Record each open date as ``oldest`` on the first day from then with no earlier item open."""
    preceding_window = (
        Window.partitionBy("queue")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_date_changes = (
        activity_dates.filter(F.isnotnull("done"))
        .withColumn("turn", F.greatest("date", F.max("done").over(preceding_window)))
        .groupBy("queue", "turn")
        .agg(F.max("date").alias("oldest"))
        .withColumnRenamed("turn", "date")
    )
    return activity_dates.join(oldest_date_changes, ["queue", "date"], "left")


def open_work_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of titles on hand, open arbitrations and undelivered transports."""
    table_names = ("vehicle_titles", "auction_arbitrations", "auction_transports")
    return compute_daily_backlog(
        build_work_items(*read_tables(spark, data_dir, *table_names))
    )
