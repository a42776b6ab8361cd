"""Schemas and readers for the auction house's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "auctions": """
        id bigint, vin string, dealer_id bigint, seller_dealership_name string,
        start_time timestamp, end_time timestamp, sold boolean, unwound boolean,
        green_light boolean, status string, auction_status_updated_time timestamp,
        arbitration_id bigint""",
    "auction_status": """
        id bigint, auction_id bigint, status_name string, notes string, status_time timestamp""",
    "vehicle_titles": """
        id bigint, auction_id bigint, title_state string, deleted boolean, unwound boolean,
        seller_payment_date timestamp, title_sent_date timestamp, title_received_date timestamp""",
    "title_notes": "id bigint, title_id bigint, note_text string",
    "condition_answers": "id bigint, auction_id bigint, question_id bigint, yes_no boolean",
    "auction_payments": """
        auction_id bigint, b_dealer_id bigint, current_payment_dt_est timestamp_ntz,
        current_payment_status string, current_payment_method string""",
    "auction_arbitrations": """
        auction_id bigint, adj_check_amount decimal(12,2), adj_credit_amount decimal(12,2),
        adj_bought_amount decimal(12,2), any_valid boolean, perc_valid double,
        any_avoidable boolean, perc_avoidable double, is_open boolean,
        adj_total_amount decimal(12,2), avoidable_adj_amount decimal(12,2),
        arb_open_dt_est timestamp_ntz, arb_close_dt_est timestamp_ntz, any_goodwill boolean,
        goodwill_amount decimal(12,2), purchased_adj_amount decimal(12,2)""",
    "auction_transports": """
        auction_id bigint, created_dt_est timestamp_ntz, requested_dt_est timestamp_ntz,
        posted_dt_est timestamp_ntz, assigned_dt_est timestamp_ntz, picked_up_dt_est timestamp_ntz,
        delivered_dt_est timestamp_ntz, distance double, price_charged_to_customer decimal(12,2),
        price_paid decimal(12,2)""",
    "finance_calendar": """
        sheet string, cal_date date, work_day_value double, cumulative_work_days double,
        yr int, mo int, budget_unit_sales bigint""",
    "app_events": """
        insert_id string, distinct_id string, event_name string, event_time_ms bigint,
        processed_ms bigint, auction_id bigint, properties string""",
    "people_profiles": """
        distinct_id string, time_ms bigint, last_seen_ms bigint, properties string,
        labels array<string>""",
    "ledger_records": """
        record_id bigint, entity string, sync_token int, fetched_at timestamp, auction_id bigint,
        dealer_id bigint, txn_date string, due_date string, last_updated string,
        total_amt decimal(12,2), balance decimal(12,2), private_note string,
        contact struct<name: string, address: struct<street: string, city: string>>,
        line_items array<struct<line_num: int, description: string, amount: decimal(12,2),
                                detail: struct<item: string, taxable: boolean>>>,
        tags array<string>, extra string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
