"""Forecast a month's daily unit sales from the full sales history before it.

The forecast is a level with a damped trend, multiplied by day-of-week and holiday factors. The
level is estimated from the last four weeks, the trend from the last two quarters and the factors
from the full history. The level, trend and weekday factors use medians, which makes them robust
to outliers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import floor_div, is_true
from gavelworks.operators.reuse import materialise_with_metrics
from gavelworks.plans.reports.sales import count_daily_units
from gavelworks.plans.warehouse.finance_calendar import get_working_days
from gavelworks.sources.tables import read_tables

FORECAST_MONTH = date(2018, 12, 1)

_RECENT_WEEKS = 4
_QUARTER_WEEKS = 13
_TREND_DAMPING = 0.5


def forecast_month(
    auctions: DataFrame, calendar: DataFrame, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return a month's daily actuals, forecast and baseline (the mean of the 28 days before it)."""
    # There is one row per date, so the window partitions in these steps stay small.
    dates = (
        _build_date_spine(auctions, calendar, month)
        .transform(_with_level)
        .transform(_with_seasonal_factors)
    )
    recent_units = F.when(F.col("week") >= -_RECENT_WEEKS, F.col("known_units"))
    return dates.select(
        F.col("cal_date").alias("sale_date"),
        F.col("units").alias("actual_units"),
        F.expr("level * weekday_factor * holiday_factor").alias("forecast_units"),
        _over_all_rows(F.avg(recent_units)).alias("baseline_units"),
    ).filter(F.col("sale_date") >= month)


def _build_date_spine(
    auctions: DataFrame, calendar: DataFrame, month: date
) -> DataFrame:
    """Build one row per date from the first sale through the end of the forecast month.

    ``day`` and ``week`` are offsets from ``month``.
    """
    day_offset = F.datediff("cal_date", F.lit(month))
    units, metrics = materialise_with_metrics(
        count_daily_units(auctions), first=F.min(day_offset)
    )
    first_day = min(metrics["first"] or 0, -7 * _RECENT_WEEKS)
    days = auctions.sparkSession.range(first_day, 31, numPartitions=1).toDF("day")
    return (
        days.withColumn("cal_date", F.date_add(F.lit(month), F.col("day").cast("int")))
        .filter(F.col("cal_date") <= F.last_day(F.lit(month)))
        .join(units, "cal_date", "left")
        .join(get_working_days(calendar), "cal_date", "left")
        .select(
            "cal_date",
            "day",
            floor_div("day", 7).alias("week"),
            F.weekday("cal_date").alias("weekday"),
            F.col("work_day_value").alias("worked"),
            F.coalesce("sold_units", F.lit(0)).alias("units"),
        )
        .withColumn("known_units", F.when(F.col("day") < 0, F.col("units")))
    )


def _with_level(dates: DataFrame) -> DataFrame:
    """Add historical weekly means since the first sale and each date's trend-adjusted ``level``."""
    day, week = F.col("day"), F.col("week")
    first_trading_day = _over_all_rows(F.min(F.when(F.col("known_units") > 0, day)))

    def median_level(week_filter: Column) -> Column:
        return _over_all_rows(F.median(F.when(week_filter, F.col("week_level"))))

    last_quarter = week >= -_QUARTER_WEEKS
    prior_quarter = ~last_quarter & (week >= -2 * _QUARTER_WEEKS)
    daily_growth = (median_level(last_quarter) - median_level(prior_quarter)) / (
        7 * _QUARTER_WEEKS
    )
    days_ahead = day + 7 * _RECENT_WEEKS / 2
    trend = F.coalesce(_TREND_DAMPING * daily_growth * days_ahead, F.lit(0.0))
    return (
        dates.withColumn(
            "traded", F.when(day >= first_trading_day, F.col("known_units"))
        )
        .withColumn("week_level", F.avg("traded").over(Window.partitionBy(week)))
        .withColumn(
            "level",
            F.greatest(median_level(week >= -_RECENT_WEEKS) + trend, F.lit(0.0)),
        )
    )


def _with_seasonal_factors(dates: DataFrame) -> DataFrame:
    """Add multiplicative weekday and holiday factors, based on sales relative to the weekly mean.

    A holiday is a date whose working-day value is below the median for its weekday.
    """
    weekday_window = Window.partitionBy("weekday")
    is_holiday = F.col("holiday")
    ratio = F.try_divide("known_units", "week_level")
    median_ratio = F.median(F.when(~is_holiday, ratio)).over(weekday_window)
    # Holidays are rare, so smooth their mean effect with one pseudo-observation of 1 (no effect).
    effect = F.when(is_holiday, F.try_divide(ratio, "weekday_factor"))
    mean_effect = (_over_all_rows(F.sum(effect)) + 1) / (
        _over_all_rows(F.count(effect)) + 1
    )
    return (
        dates.withColumn(
            "holiday",
            is_true(F.col("worked") < F.median("worked").over(weekday_window)),
        )
        .withColumn("weekday_factor", F.coalesce(median_ratio, F.lit(1.0)))
        .withColumn(
            "holiday_factor", F.coalesce(F.when(is_holiday, mean_effect), F.lit(1.0))
        )
    )


def _over_all_rows(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a month's daily unit sales from earlier sales and the working-day calendar."""
    return forecast_month(*read_tables(spark, data_dir, "auctions", "finance_calendar"))
