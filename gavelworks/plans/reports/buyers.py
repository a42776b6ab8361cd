"""Scorecard for buying dealers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import local_date
from gavelworks.functions.numbers import money_sum
from gavelworks.operators.joins import lookup_join
from gavelworks.plans.ledger.current import get_current_versions
from gavelworks.plans.reports.arbitrations import disputes
from gavelworks.sources.tables import read_tables


def summarise_buyer_behaviour(
    auctions: DataFrame, payments: DataFrame, arbitrations: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Summarise payments, disputes and outstanding balance for each buyer of a sold auction."""
    is_paid = F.col("current_payment_status") == "paid"
    purchases = (
        payments.dropna(subset=["auction_id", "b_dealer_id"])
        .groupBy(
            F.col("auction_id").alias("id"), F.col("b_dealer_id").alias("dealer_id")
        )
        .agg(
            F.count_if(is_paid).alias("payments"),
            F.max(F.when(is_paid, F.col("current_payment_dt_est")))
            .cast("date")
            .alias("paid_date"),
        )
    )
    sales = (
        auctions.filter("sold")
        .select("id", "unwound", local_date("end_time").alias("sale_date"))
        .join(disputes(arbitrations), "id", "left")
    )
    buyer_metrics = (
        lookup_join(purchases, sales, ["id"])
        .groupBy("dealer_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col("payments") == 0).alias("unpaid"),
            F.avg(F.datediff("paid_date", "sale_date")).alias("mean_days_to_pay"),
            *(
                F.count_if(name).alias(name)
                for name in ("arbitrated", "upheld", "unwound")
            ),
            money_sum("total_amount").alias("adjustment_total"),
        )
    )
    open_balances = (
        get_current_versions(
            ledger.filter(F.col("entity") == "invoice"), "dealer_id", "balance"
        )
        .filter(F.col("balance") > 0)
        .groupBy("dealer_id")
        .agg(F.sum("balance").alias("open_invoice_balance"))
    )
    return buyer_metrics.join(open_balances, "dealer_id", "left").fillna(
        0, ["open_invoice_balance"]
    )


def buyer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buying dealer on payment, disputes and unpaid invoices."""
    table_names = (
        "auctions",
        "auction_payments",
        "auction_arbitrations",
        "ledger_records",
    )
    return summarise_buyer_behaviour(*read_tables(spark, data_dir, *table_names))
