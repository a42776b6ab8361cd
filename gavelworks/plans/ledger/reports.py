"""Reports on current invoices and bills: line items, balance aging and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import utc_date
from gavelworks.functions.iso_dates import iso_date
from gavelworks.functions.numbers import MONEY_SUM_TYPE, is_true, money_sum, sum_if
from gavelworks.functions.text import clean_text
from gavelworks.plans.ledger.current import RECORD_KEY, get_current_versions
from gavelworks.sources.tables import read_table, read_tables

# The transport price column that each ledger entity is reconciled against.
_TRANSPORT_PRICES = {"invoice": "price_charged_to_customer", "bill": "price_paid"}


def _zero_if_null(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0))


def flatten_lines(records: DataFrame) -> DataFrame:
    """Explode current records into line items; a record with none gets one row at position 0."""
    lines_total = F.aggregate(
        "line_items.amount",
        F.lit(0).cast(MONEY_SUM_TYPE),
        lambda total, amount: (total + _zero_if_null(amount)).cast(MONEY_SUM_TYPE),
    )
    return (
        get_current_versions(records, "total_amt", "line_items")
        .withColumn("lines_total", _zero_if_null(lines_total))
        .select("*", F.posexplode_outer("line_items").alias("index", "line"))
        .select(
            *RECORD_KEY,
            _zero_if_null(F.col("index") + 1).alias("position"),
            clean_text("line.detail.item").alias("item"),
            clean_text("line.description").alias("description"),
            "line.amount",
            "total_amt",
            "lines_total",
            is_true(F.col("total_amt") == F.col("lines_total")).alias("balanced"),
        )
    )


def build_balance_aging(records: DataFrame) -> DataFrame:
    """Bucket each dealer's unpaid balance by days overdue as of the latest fetch date."""
    report_date = records.agg(utc_date(F.max("fetched_at"))).scalar()
    days_overdue = F.col("overdue")
    aging_buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_90": days_overdue.between(31, 90),
        "days_over_90": days_overdue > 90,
        "undated": days_overdue.isNull(),
    }
    return (
        get_current_versions(records, "dealer_id", "balance", "due_date")
        .filter(F.col("balance") > 0)
        .withColumn("overdue", F.datediff(report_date, iso_date("due_date")))
        .groupBy("entity", "dealer_id")
        .agg(
            F.count("*").alias("open_records"),
            money_sum("balance").alias("open_balance"),
            *(
                sum_if(bucket, "balance").alias(name)
                for name, bucket in aging_buckets.items()
            ),
        )
    )


def reconcile_transport(records: DataFrame, transports: DataFrame) -> DataFrame:
    """Compare each auction's invoiced and billed transport amounts with its transport prices."""
    transport_amounts = F.zip_with(
        "line_items.detail.item",
        "line_items.amount",
        lambda item, amount: F.when(item == "transport", amount),
    )
    with_amounts = records.filter(F.col("entity").isin(*_TRANSPORT_PRICES)).withColumn(
        "amounts", F.array_compact(transport_amounts)
    )
    ledger_df = get_current_versions(with_amounts, "auction_id", "amounts").select(
        "auction_id", "entity", F.explode("amounts").alias("ledger_amount")
    )
    price_cols = [
        F.col(price).alias(entity) for entity, price in _TRANSPORT_PRICES.items()
    ]
    ops_df = transports.distinct().unpivot(
        "auction_id", price_cols, "entity", "operations_amount"
    )

    ledger_amount = F.col("ledger_amount")
    ops_amount = F.col("operations_amount")
    match_status = (
        F.when(ledger_amount.isNull(), "not_in_ledger")
        .when(ops_amount.isNull(), "not_in_operations")
        .when(ledger_amount == ops_amount, "match")
        .otherwise("mismatch")
    )
    difference = (_zero_if_null(ledger_amount) - _zero_if_null(ops_amount)).cast(
        MONEY_SUM_TYPE
    )
    return (
        ledger_df.unionByName(ops_df, allowMissingColumns=True)
        .filter(
            F.isnotnull("auction_id")
            & F.coalesce(ledger_amount, ops_amount).isNotNull()
        )
        .groupBy("auction_id", "entity")
        .agg(
            F.sum(ledger_amount).alias("ledger_amount"),
            F.sum(ops_amount).alias("operations_amount"),
        )
        .withColumns({"difference": difference, "verdict": match_status})
    )


def ledger_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten current invoices and bills into lines and check that they add up to each total."""
    return flatten_lines(read_table(spark, data_dir, "ledger_records"))


def ledger_balance_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age each dealer's unpaid invoices and bills by days overdue."""
    return build_balance_aging(read_table(spark, data_dir, "ledger_records"))


def ledger_transport_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger's transport lines with the prices in the operational data."""
    records, transports = read_tables(
        spark, data_dir, "ledger_records", "auction_transports"
    )
    return reconcile_transport(records, transports)
