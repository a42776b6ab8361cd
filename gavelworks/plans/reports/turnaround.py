"""Title turnaround report: working days from sale to title receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.clock import local_date
from gavelworks.functions.numbers import sum_if
from gavelworks.operators.reuse import materialise
from gavelworks.plans.reports.sales import get_sale_dates
from gavelworks.plans.warehouse.finance_calendar import get_working_days
from gavelworks.sources.tables import read_tables


def compute_title_turnaround(
    auctions: DataFrame, titles: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Summarise working days from sale to the latest non-deleted title receipt, by sale month.

    Sales are pre-aggregated by sale date and receipt date, so the cost of later steps, including
    the exact percentiles, scales with the number of dates rather than the number of sales.
    """
    receipts = (
        titles.filter(~F.col("deleted"))
        .groupBy("auction_id")
        .agg(local_date(F.max("title_received_date")).alias("receipt_date"))
    )
    date_pairs = materialise(
        get_sale_dates(auctions)
        .join(receipts, "auction_id", "left")
        .groupBy("sale_date", "receipt_date")
        .count()
    )
    dates = date_pairs.select(
        F.explode(F.array("sale_date", "receipt_date")).alias("cal_date")
    )
    cumulative_days = _count_cumulative_working_days(dates, calendar)

    sale_count = F.col("count")
    is_measured = F.col("receipt_date") >= F.col("sale_date")
    days = F.when(is_measured, F.col("until_receipt") - F.col("until_sale"))
    percentiles = F.percentile(days, [0.5, 0.9], sale_count)
    categories = {
        "not_received": F.isnull("receipt_date"),
        "received_early": ~is_measured,
        "measured": is_measured,
    }
    return (
        date_pairs.join(
            cumulative_days.toDF("sale_date", "until_sale"), "sale_date", "left"
        )
        .join(
            cumulative_days.toDF("receipt_date", "until_receipt"),
            "receipt_date",
            "left",
        )
        .groupBy(F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.sum(sale_count).alias("sales"),
            *(
                sum_if(condition, sale_count).alias(name)
                for name, condition in categories.items()
            ),
            (F.sum(days * sale_count) / F.sum(F.when(is_measured, sale_count))).alias(
                "mean_days"
            ),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
        )
    )


def _count_cumulative_working_days(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count working days from the calendar's start to each date, even dates it does not list."""
    all_dates = get_working_days(calendar).join(
        dates.dropna().distinct(), "cal_date", "full"
    )
    running_sum = F.sum(F.coalesce("work_day_value", F.lit(0.0))).over(
        Window.orderBy("cal_date")
    )
    return all_dates.select("cal_date", running_sum.alias("work_days"))


def title_turnaround_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many working days sellers take to deliver the title, by sale month."""
    table_names = ("auctions", "vehicle_titles", "finance_calendar")
    return compute_title_turnaround(*read_tables(spark, data_dir, *table_names))
