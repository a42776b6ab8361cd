"""Buyer payment methods and time to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.numbers import is_true
from gavelworks.plans.reports.sales import get_sale_dates
from gavelworks.sources.tables import read_tables

# Maps each separately reported payment method to its output column name.
METHOD_COLUMNS = {
    "floor_plan": "floor_plan",
    "ach": "ach",
    "check": "by_check",
    "wire": "wire",
}


def compute_payment_method_mix(auctions: DataFrame, payments: DataFrame) -> DataFrame:
    """Count each month's sales by the method of their latest completed payment."""
    payment = F.struct(
        F.col("current_payment_dt_est").alias("time"),
        F.lower(F.trim("current_payment_method")).alias("method"),
    )
    latest_payments = (
        payments.filter(F.col("current_payment_status") == "paid")
        .groupBy("auction_id")
        .agg(F.max(payment).alias("payment"))
    )
    is_paid = F.isnotnull("payment")
    method = F.col("payment.method")
    days_to_pay = F.datediff(F.col("payment.time").cast("date"), "sale_date")
    return (
        get_sale_dates(auctions)
        .join(latest_payments, "auction_id", "left")
        .groupBy(F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sales"),
            F.count_if(~is_paid).alias("unpaid"),
            *(
                F.count_if(method == value).alias(name)
                for value, name in METHOD_COLUMNS.items()
            ),
            F.count_if(is_paid & ~is_true(method.isin(*METHOD_COLUMNS))).alias(
                "other_method"
            ),
            F.avg(days_to_pay).alias("mean_days_to_pay"),
        )
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment methods, average days to pay and unpaid sales per sale month."""
    return compute_payment_method_mix(
        *read_tables(spark, data_dir, "auctions", "auction_payments")
    )
