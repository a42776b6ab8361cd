"""The manually maintained finance calendar sheets: working days and monthly budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_raw_working_days(calendar: DataFrame) -> DataFrame:
    """Return the raw working-day rows, including duplicates."""
    days = calendar.filter(F.col("sheet") == "days")
    return days.select("cal_date", "work_day_value", "cumulative_work_days")


def get_raw_budgets(calendar: DataFrame) -> DataFrame:
    """Return the raw budget rows, including duplicates."""
    return calendar.filter(F.col("sheet") == "budget").select(
        "yr", "mo", "budget_unit_sales"
    )


def get_working_days(calendar: DataFrame) -> DataFrame:
    """Deduplicate working days by date, taking the maximum of each value."""
    return (
        get_raw_working_days(calendar)
        .dropna(subset=["cal_date"])
        .groupBy("cal_date")
        .agg(
            F.max("work_day_value").alias("work_day_value"),
            F.max("cumulative_work_days").alias("cumulative_work_days"),
        )
    )


def get_monthly_budgets(calendar: DataFrame) -> DataFrame:
    """Deduplicate budgets by month, taking the maximum budget."""
    return (
        get_raw_budgets(calendar)
        .dropna(subset=["yr", "mo"])
        .groupBy("yr", "mo")
        .agg(F.max("budget_unit_sales").alias("budget_unit_sales"))
    )
