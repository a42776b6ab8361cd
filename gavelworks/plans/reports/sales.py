"""Monthly and daily unit sales against budget.

Auctions are aggregated to one row per day or month before the join to the calendar, so duplicate
calendar rows cannot inflate the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.clock import local_date
from gavelworks.plans.warehouse.finance_calendar import (
    get_monthly_budgets,
    get_working_days,
)
from gavelworks.sources.tables import read_tables


def get_sale_dates(auctions: DataFrame) -> DataFrame:
    """Return the ``auction_id`` and local ``sale_date`` of each sold auction with an end time."""
    return auctions.filter(F.col("sold") & F.isnotnull("end_time")).select(
        F.col("id").alias("auction_id"), local_date("end_time").alias("sale_date")
    )


def count_daily_units(auctions: DataFrame) -> DataFrame:
    """Count ``sold_units`` for each ``cal_date`` with at least one sale."""
    sales_by_date = get_sale_dates(auctions).groupBy(
        F.col("sale_date").alias("cal_date")
    )
    return sales_by_date.agg(F.count("*").alias("sold_units"))


def compute_monthly_attainment(auctions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute net units and budget attainment for each month with auctions or a budget."""
    monthly_units = (
        auctions.dropna(subset=["end_time"])
        .withColumn("end_date", local_date("end_time"))
        .groupBy(F.year("end_date").alias("yr"), F.month("end_date").alias("mo"))
        .agg(
            F.count("*").alias("listed"),
            F.count_if("sold").alias("sold_units"),
            F.count_if(F.col("sold") & F.col("unwound")).alias("unwound_units"),
        )
        .withColumn("net_units", F.col("sold_units") - F.col("unwound_units"))
    )
    ytd_window = Window.partitionBy("yr").orderBy("mo")
    return (
        monthly_units.join(get_monthly_budgets(calendar), ["yr", "mo"], "full")
        .fillna(0, monthly_units.columns)
        .withColumn("attainment", F.try_divide("net_units", "budget_unit_sales"))
        .withColumn("ytd_net_units", F.sum("net_units").over(ytd_window))
    )


def compute_daily_pacing(auctions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute month-to-date sales and budget, and the projected month total, per calendar date."""
    month_window = Window.partitionBy("yr", "mo")
    calendar_days = get_working_days(calendar).select(
        "cal_date",
        F.col("cumulative_work_days").alias("elapsed_work_days"),
        F.lit(True).alias("in_calendar"),
    )
    elapsed_days = F.col("elapsed_work_days")
    total_days = F.col("month_work_days")
    # Sales on dates missing from the calendar still count towards the month.
    return (
        calendar_days.join(count_daily_units(auctions), "cal_date", "full")
        .fillna(0, ["sold_units"])
        .withColumns({"yr": F.year("cal_date"), "mo": F.month("cal_date")})
        .withColumn(
            "mtd_units", F.sum("sold_units").over(month_window.orderBy("cal_date"))
        )
        .withColumn("month_work_days", F.max(elapsed_days).over(month_window))
        .filter("in_calendar")
        .join(get_monthly_budgets(calendar), ["yr", "mo"], "left")
        .select(
            "cal_date",
            elapsed_days,
            total_days,
            "sold_units",
            "mtd_units",
            F.try_divide(F.col("budget_unit_sales") * elapsed_days, total_days).alias(
                "mtd_budget"
            ),
            F.try_divide(F.col("mtd_units") * total_days, elapsed_days).alias(
                "projected_units"
            ),
        )
    )


def monthly_sales_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's sold, unwound and net units with the sales budget."""
    return compute_monthly_attainment(
        *read_tables(spark, data_dir, "auctions", "finance_calendar")
    )


def daily_sales_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-to-date sales against the budget prorated by working days."""
    return compute_daily_pacing(
        *read_tables(spark, data_dir, "auctions", "finance_calendar")
    )
