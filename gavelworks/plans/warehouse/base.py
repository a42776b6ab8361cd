"""The wide base table: auctions left-joined to seven other sources."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import LOCAL_ZONE, local_date, local_time
from gavelworks.operators.joins import crowded_keys, join_children
from gavelworks.plans.warehouse.finance_calendar import (
    get_raw_budgets,
    get_raw_working_days,
)
from gavelworks.plans.warehouse.resolutions import resolutions_denorm
from gavelworks.plans.warehouse.titles import (
    TITLE_TABLES,
    TITLES_VIEW,
    get_attachment_answers,
    build_titles,
)
from gavelworks.sources.tables import read_tables

BASE_VIEW = "base_denorm"

# Output columns. Downstream consumers depend on this order.
BASE_COLUMNS = """
    auction_id s_dealer_id b_dealer_id auction_year auction_month auction_week auction_end_dt_est
    sold unwound status vin green_light auction_start_dt_est seller_dealership_name
    auction_status_updated_time work_day_value cumulative_work_days max_seller_payment_dt_est
    max_title_sent_dt_est max_title_recd_dt_est title_attached title_problem_ever title_state
    seller_payment_date current_payment_dt_est current_payment_status current_payment_method
    arbitration_id adj_check_amount adj_credit_amount adj_bought_amount any_valid perc_valid
    any_avoidable perc_avoidable is_open adj_total_amount avoidable_adj_amount arb_open_dt_est
    arb_close_dt_est any_goodwill goodwill_amount purchased_adj_amount unwound_dt_est relist_dt_est
    unwound_notes requested_dt_est assigned_dt_est delivered_dt_est price_charged_to_customer
    price_paid picked_up_dt_est created_dt_est posted_dt_est distance budget_unit_sales
""".split()


def auction_month(zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Return column expressions for the local year and month in which an auction ends."""
    end_date = local_date("end_time", zone)
    return {"auction_year": F.year(end_date), "auction_month": F.month(end_date)}


def build_base(
    auctions: DataFrame,
    calendar: DataFrame,
    titles: DataFrame,
    resolutions: DataFrame,
    payments: DataFrame,
    arbitrations: DataFrame,
    transports: DataFrame,
    zone: str = LOCAL_ZONE,
    crowded: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Left-join every auction, sold or not, to the sources, with one row per match combination.

    ``titles`` and ``resolutions`` are the denormalised views. Duplicate join keys in any source
    fan out the auction's rows; :mod:`gavelworks.plans.monitoring.keys` reports them in advance.
    ``crowded`` lists the skewed auction ids in titles, payments, arbitrations and transports.
    If omitted, they are detected by counting keys, which evaluates the titles view an extra time.
    """
    spine = auctions.withColumnsRenamed(
        {"id": "auction_id", "dealer_id": "s_dealer_id"}
    )
    joined = join_children(
        spine.join(resolutions, "auction_id", "left"),
        "auction_id",
        titles,
        payments,
        arbitrations,
        transports,
        crowded=crowded,
    )
    time_columns = {
        **auction_month(zone),
        "auction_week": F.weekofyear(local_date("end_time", zone)),
        "auction_start_dt_est": local_time("start_time", zone),
        "auction_end_dt_est": local_time("end_time", zone),
        "cal_date": local_date("end_time", zone),
    }
    budgets = get_raw_budgets(calendar).withColumnsRenamed(
        {"yr": "auction_year", "mo": "auction_month"}
    )
    # Spark auto-broadcasts the two calendar lookups based on their size.
    return (
        joined.withColumns(time_columns)
        .join(get_raw_working_days(calendar), "cal_date", "left")
        .join(budgets, ["auction_year", "auction_month"], "left")
        .select(*BASE_COLUMNS)
    )


def load_base_sources(spark: SparkSession, data_dir: str) -> dict[str, Any]:
    """Load the arguments for :func:`build_base` and register the titles and resolutions views.

    A single pass over four key columns detects skewed keys for both the titles and base joins.
    """
    auctions, titles, notes, answers = read_tables(spark, data_dir, *TITLE_TABLES)
    calendar, payments, arbitrations, transports = read_tables(
        spark,
        data_dir,
        "finance_calendar",
        "auction_payments",
        "auction_arbitrations",
        "auction_transports",
    )
    child_tables = [get_attachment_answers(answers), payments, arbitrations, transports]
    skewed_keys = crowded_keys(child_tables, "auction_id")
    titles_view = build_titles(auctions, titles, notes, answers, crowded=skewed_keys[0])
    titles_view.createOrReplaceTempView(TITLES_VIEW)
    return {
        "crowded": skewed_keys,
        "auctions": auctions,
        "calendar": calendar,
        "titles": spark.table(TITLES_VIEW),
        "resolutions": resolutions_denorm(spark, data_dir),
        "payments": payments,
        "arbitrations": arbitrations,
        "transports": transports,
    }


def base_denorm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 56-column base table, built on the titles and resolutions views."""
    build_base(**load_base_sources(spark, data_dir)).createOrReplaceTempView(BASE_VIEW)
    return spark.table(BASE_VIEW)
