"""Transport margin and delivery time reports."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import HOUR_US, wall_clock_micros_between
from gavelworks.functions.numbers import MONEY_SUM_TYPE, money_sum, sum_if
from gavelworks.operators.medians import exact_median
from gavelworks.operators.reuse import materialise
from gavelworks.sources.tables import read_table

SHORT_MILES = 100
MEDIUM_MILES = 500

# Transport stages in their expected chronological order.
STAGES = ("created", "requested", "posted", "assigned", "picked_up", "delivered")


def compute_transport_margins(transports: DataFrame) -> DataFrame:
    """Compute margin and median delivery time by month and distance band, over distinct rows."""
    distance, charged, paid = map(
        F.col, ("distance", "price_charged_to_customer", "price_paid")
    )
    distance_band = (
        F.when(distance >= MEDIUM_MILES, "long")
        .when(distance >= SHORT_MILES, "medium")
        .when(distance > 0, "short")
        .otherwise("unknown")
    )
    is_priced = charged.isNotNull() & paid.isNotNull()
    by_duration = materialise(
        transports.dropna(subset=["delivered_dt_est"])
        .distinct()
        .groupBy(
            F.trunc(F.col("delivered_dt_est").cast("date"), "month").alias(
                "delivery_month"
            ),
            distance_band.alias("band"),
            wall_clock_micros_between("requested_dt_est", "delivered_dt_est").alias(
                "micros"
            ),
        )
        .agg(
            F.count("*").alias("hauls"),
            F.count_if(is_priced).alias("priced"),
            F.sum(F.when(is_priced, charged)).alias("charged"),
            F.sum(F.when(is_priced, paid)).alias("paid"),
            F.count_if(paid > charged).alias("loss_hauls"),
        )
    )
    group_keys = ["delivery_month", "band"]
    medians = exact_median(
        by_duration.filter("micros >= 0"), group_keys, "micros", "hauls"
    )
    totals = by_duration.groupBy(*group_keys).agg(
        F.sum("hauls").alias("hauls"),
        F.sum("priced").alias("priced"),
        money_sum("charged").alias("charged"),
        money_sum("paid").alias("paid"),
        (money_sum("charged") - money_sum("paid")).cast(MONEY_SUM_TYPE).alias("margin"),
        F.sum("loss_hauls").alias("loss_hauls"),
    )
    median_hours = (F.col("median") / HOUR_US).alias("median_hours")
    return totals.join(medians, group_keys, "left").select(
        *totals.columns, median_hours
    )


def compute_stage_wait_times(transports: DataFrame) -> DataFrame:
    """Compute wait times by creation month and stage for transports that reached the prior stage.

    A transport with no timestamp for the stage is ``skipped`` if it reached a later one, else
    ``waiting``. It is ``backdated`` if its wait is negative. The median excludes all three.
    """
    stage_times = [F.col(f"{stage}_dt_est") for stage in STAGES]
    transitions = [
        F.struct(
            F.lit(STAGES[index]).alias("stage"),
            previous_time.isNotNull().alias("due"),
            F.coalesce(*stage_times[index:]).isNull().alias("waiting"),
            wall_clock_micros_between(previous_time, stage_time).alias("micros"),
        )
        for index, (previous_time, stage_time) in enumerate(
            pairwise(stage_times), start=1
        )
    ]
    month = F.trunc(stage_times[0].cast("date"), "month").alias("created_month")
    group_keys = ["created_month", "stage"]
    wait_counts = materialise(
        transports.filter(stage_times[0].isNotNull())
        .distinct()
        .select(month, F.inline(F.array(*transitions)))
        .filter("due")
        .groupBy(*group_keys, "waiting", "micros")
        .count()
    )
    transport_count = F.col("count")
    categories = {
        "waiting": F.col("waiting"),
        "skipped": F.isnull("micros") & ~F.col("waiting"),
        "backdated": F.col("micros") < 0,
    }
    totals = wait_counts.groupBy(*group_keys).agg(
        F.sum(transport_count).alias("hauls"),
        *(
            sum_if(condition, transport_count).alias(name)
            for name, condition in categories.items()
        ),
    )
    medians = exact_median(
        wait_counts.filter("micros >= 0"), group_keys, "micros", "count"
    )
    median_hours = (F.col("median") / HOUR_US).alias("median_hours")
    return totals.join(medians, group_keys, "left").select(
        *totals.columns, median_hours
    )


def transport_stage_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transport wait times by stage, with waiting, skipped and backdated counts."""
    return compute_stage_wait_times(read_table(spark, data_dir, "auction_transports"))


def transport_margin_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transport margin and delivery time by month and distance band."""
    return compute_transport_margins(read_table(spark, data_dir, "auction_transports"))
