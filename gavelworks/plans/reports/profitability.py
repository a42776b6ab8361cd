"""The auction house's margin per sale, based on invoices, bills and arbitration costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.numbers import MONEY_SUM_TYPE, money_sum
from gavelworks.plans.ledger.current import get_current_versions
from gavelworks.sources.tables import read_tables


def compute_sale_margins(
    auctions: DataFrame, ledger: DataFrame, arbitrations: DataFrame
) -> DataFrame:
    """Compute the margin of each sold auction, including those that were never invoiced.

    Ledger records and arbitrations are summed per auction in a single aggregation before the join
    to sales. This avoids fan-out and partially aggregates skewed auctions before the shuffle.
    """
    is_invoice = F.col("entity") == "invoice"
    is_bill = F.col("entity") == "bill"
    invoices_and_bills = ledger.filter(is_invoice | is_bill)
    current_records = get_current_versions(
        invoices_and_bills, "auction_id", "total_amt", "balance"
    )
    costs = arbitrations.distinct().select("auction_id", "adj_total_amount")
    totals = (
        current_records.unionByName(costs, allowMissingColumns=True)
        .groupBy("auction_id")
        .agg(
            F.count_if(is_invoice).alias("invoices"),
            money_sum(F.when(is_invoice, F.col("total_amt"))).alias("invoiced"),
            money_sum(F.when(is_invoice, F.col("balance"))).alias("uncollected"),
            money_sum(F.when(is_bill, F.col("total_amt"))).alias("billed"),
            money_sum("adj_total_amount").alias("adjustments"),
        )
    )
    return (
        auctions.filter("sold")
        .select(F.col("id").alias("auction_id"), "dealer_id", "unwound")
        .join(totals, "auction_id", "left")
        .fillna(0, totals.columns[1:])
        .withColumn(
            "margin", F.expr("invoiced - billed - adjustments").cast(MONEY_SUM_TYPE)
        )
    )


def sale_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sale's margin after bills and arbitrations, and which were never invoiced."""
    table_names = ("auctions", "ledger_records", "auction_arbitrations")
    return compute_sale_margins(*read_tables(spark, data_dir, *table_names))
