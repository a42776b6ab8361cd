"""Test the sales, cost and ledger reports against hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import utc

DECEMBER = date(2018, 12, 1)


def sale(number, end="2018-12-03 17:00", **columns):
    return {"id": number, "sold": True, "end_time": end and utc(end), **columns}


def day(number, **columns):
    return {"sheet": "days", "cal_date": date(2018, 12, number), **columns}


def budget(month, units):
    return {"sheet": "budget", "yr": 2018, "mo": month, "budget_unit_sales": units}


def at(number, hour=0):
    """Return a naive datetime for the given day and hour in December 2018."""
    return datetime(2018, 12, number, hour)


def to_decimals(**amounts):
    return {name: Decimal(amount) for name, amount in amounts.items()}


def payment(auction_id, buyer_id=None, paid_at=None, method=None, status="paid"):
    return {
        "auction_id": auction_id,
        "b_dealer_id": buyer_id,
        "current_payment_dt_est": paid_at,
        "current_payment_method": method,
        "current_payment_status": status,
    }


def record(number, version=0, entity="invoice", fetched="2018-12-10", **columns):
    key = {"entity": entity, "record_id": number, "sync_token": version}
    return {**key, "fetched_at": utc(fetched), **columns}


def line(item, amount):
    return {"detail": {"item": item}, **to_decimals(amount=amount)}


def test_monthly_sales_use_local_month_and_max_budget(job_rows):
    auctions = [
        sale(1, "2018-12-01 04:59"),
        sale(2),
        sale(3, unwound=True),
        sale(4, sold=None),
    ]
    assert job_rows(
        "monthly_sales_vs_budget",
        auctions=[*auctions, sale(5, None)],
        finance_calendar=[budget(10, 0), budget(12, 2), budget(12, 4)],
    ) == [
        (2018, 10, 0, 0, 0, 0, 0, None, 0),
        (2018, 11, 1, 1, 0, 1, None, None, 1),
        (2018, 12, 3, 2, 1, 1, 4, 0.25, 2),
    ]


def test_pacing_includes_sales_on_dates_missing_from_calendar(job_rows):
    calendar_rows = [
        day(n, cumulative_work_days=days)
        for n, days in [(1, 0), (4, 1), (4, 2), (7, 5)]
    ]
    assert job_rows(
        "daily_sales_pacing",
        auctions=[sale(1), sale(2), sale(3, "2018-12-05 04:00")],
        finance_calendar=[*calendar_rows, budget(12, 20)],
    ) == [
        (date(2018, 12, 1), 0, 5, 0, 0, 0, None),
        (date(2018, 12, 4), 2, 5, 1, 3, 8, 7.5),
        (date(2018, 12, 7), 5, 5, 0, 3, 20, 3),
    ]


def test_seller_scorecard_counts_duplicate_rows_once(job_rows):
    assert job_rows(
        "seller_scorecard",
        auctions=[
            sale(1, dealer_id=7, seller_dealership_name="Old", unwound=True),
            sale(2, dealer_id=7, seller_dealership_name="New"),
            *(
                sale(auction_id, dealer_id=7, sold=False, unwound=True)
                for auction_id in (3, 4)
            ),
            sale(5, dealer_id=8, sold=False),
        ],
        vehicle_titles=[
            {
                "id": title_id,
                "auction_id": auction_id,
                "title_state": "problem",
                "deleted": False,
            }
            for title_id, auction_id in enumerate([1, 1, 3])
        ],
        auction_payments=[
            payment(1, 20),
            payment(2, 20),
            payment(2, 21),
            payment(3, 22),
        ],
        auction_arbitrations=[
            {"auction_id": 1, **to_decimals(adj_total_amount=n)} for n in (9, 9, -2)
        ],
    ) == [(7, "New", 4, 2, 0.5, 1, 1, 2, 7, 1), (8, None, 1, 0, 0, 0, 0, 0, 0, 2)]


def test_title_turnaround_sums_work_days_after_sale(job_rows):
    received_times = {
        1: "2018-12-03 20:00",
        2: "2018-12-07 01:00",
        3: "2018-12-02 12:00",
    }
    assert job_rows(
        "title_turnaround_work_days",
        auctions=map(sale, range(1, 5)),
        vehicle_titles=[
            {
                "id": auction_id,
                "auction_id": auction_id,
                "deleted": False,
                "title_received_date": utc(ts),
            }
            for auction_id, ts in received_times.items()
        ],
        finance_calendar=[
            day(n, work_day_value=v) for n, v in [(3, 1), (4, 1), (6, 0.5), (7, 1)]
        ],
    ) == [(DECEMBER, 4, 1, 1, 2, 0.75, 0.75, pytest.approx(1.35))]


def test_backlog_age_tracks_oldest_open_item(job_rows):
    intervals = [
        (at(1), at(3)),
        (at(1), at(3)),
        (at(2), None),
        (at(4), at(4, 9)),
        (at(3), at(2)),
    ]
    title = {
        "title_received_date": utc("2018-12-02 04:00"),
        "title_sent_date": utc("2018-12-02 05:00"),
    }
    assert job_rows(
        "open_work_daily",
        auction_arbitrations=[
            {"arb_open_dt_est": start, "arb_close_dt_est": end}
            for start, end in intervals
        ],
        vehicle_titles=[
            {"id": 1, "deleted": False, **title},
            {"id": 2, "deleted": True, **title},
        ],
        auction_transports=[{"delivered_dt_est": at(9)}],
    ) == [
        ("arbitration", date(2018, 12, 1), 1, 0, 1, 0),
        ("arbitration", date(2018, 12, 2), 1, 0, 2, 1),
        ("arbitration", date(2018, 12, 3), 0, 1, 1, 1),
        ("arbitration", date(2018, 12, 4), 1, 1, 1, 2),
        ("title", date(2018, 12, 1), 1, 0, 1, 0),
        ("title", date(2018, 12, 2), 0, 1, 0, None),
    ]


def test_arbitration_costs_roll_up_to_every_subtotal(job_rows):
    valid_claim = {
        "auction_id": 1,
        "any_valid": True,
        **to_decimals(adj_total_amount=10, goodwill_amount=4),
    }
    open_claim = {"auction_id": 1, "is_open": True, **to_decimals(adj_total_amount=-3)}
    green_metrics = (2, 1, 1, 1, 0.5, 7, 0, 4)
    unknown_metrics = (2, 0, 0, 0, 0, 0, 0, 0)
    assert job_rows(
        "arbitration_cost_rollup",
        auctions=[
            sale(1, green_light=True),
            sale(2, green_light=True),
            sale(3, None),
            sale(4, None),
        ],
        auction_arbitrations=[valid_claim, valid_claim, open_claim],
    ) == [
        ("2018-12", "all", *green_metrics),
        ("2018-12", "green", *green_metrics),
        ("all", "all", 4, 1, 1, 1, 0.25, 7, 0, 4),
        ("all", "green", *green_metrics),
        ("all", "unknown", *unknown_metrics),
        ("unknown", "all", *unknown_metrics),
        ("unknown", "unknown", *unknown_metrics),
    ]


def test_margins_include_only_priced_transports(job_rows):
    def make_transport(distance, requested_at=None, **prices):
        timestamps = {"requested_dt_est": requested_at, "delivered_dt_est": at(5, 12)}
        return {"distance": distance, **timestamps, **to_decimals(**prices)}

    transports = [
        *[make_transport(100, at(5, 10), price_charged_to_customer=50, price_paid=30)]
        * 2,
        make_transport(499.9, at(6), price_charged_to_customer=10, price_paid=15),
        make_transport(200, at(5, 7), price_paid=99),
        make_transport(0),
    ]
    assert job_rows("transport_margin_by_distance", auction_transports=transports) == [
        (DECEMBER, "medium", 3, 2, 60, 45, 15, 1, 3.5),
        (DECEMBER, "unknown", 1, 0, 0, 0, 0, 0, None),
    ]


def test_counts_waiting_skipped_and_backdated_transports_by_stage(job_rows):
    def make_transport(*hours):
        stages = (
            "created",
            "requested",
            "posted",
            "assigned",
            "picked_up",
            "delivered",
        )
        return {
            f"{stage}_dt_est": hour and at(1, hour)
            for stage, hour in zip(stages, hours)
        }

    transports = [
        *[make_transport(1, 2, 4, 7, 11, 16)] * 2,
        make_transport(1, 5, None, 9, 8),
        make_transport(1),
    ]
    assert job_rows("transport_stage_waits", auction_transports=transports) == [
        (DECEMBER, "assigned", 1, 0, 0, 0, 3),
        (DECEMBER, "delivered", 2, 1, 0, 0, 5),
        (DECEMBER, "picked_up", 2, 0, 0, 1, 4),
        (DECEMBER, "posted", 2, 0, 1, 0, 2),
        (DECEMBER, "requested", 3, 1, 0, 0, 2.5),
    ]


def test_transport_costs_are_predicted_by_linear_regression(job_rows):
    samples = [(10, 0), (10, 40), (10, 40), (20, 30), (-1, 500)]
    transports = [
        {"distance": miles, **to_decimals(price_paid=price)} for miles, price in samples
    ]
    rows = job_rows(
        "transport_cost_model", auction_transports=[*transports, {"distance": 40}]
    )
    assert [row[3:6] for row in rows] == [
        pytest.approx((10, 1, n)) for n in (20, 20, 30, 50)
    ]
    assert [overpaid for *_, overpaid in rows] == [False, True, False, None]


def test_payment_mix_uses_latest_successful_payment_per_sale(job_rows):
    payments = [
        payment(1, None, at(4), "wire"),
        payment(1, None, at(7), " ACH "),
        payment(1, None, at(9), "check", "failed"),
        payment(2, None, at(2), "check"),
        payment(3),
    ]
    rows = job_rows(
        "payment_method_mix", auctions=map(sale, range(1, 5)), auction_payments=payments
    )
    assert rows == [(DECEMBER, 4, 1, 0, 1, 1, 0, 1, 1.5)]


def test_listing_history_groups_by_normalized_vin(job_rows):
    auctions = [
        sale(9, "2018-12-01 03:00", vin=" v1", dealer_id=7, sold=False),
        sale(2, vin="V1", dealer_id=7, sold=None, unwound=True),
        sale(3, vin="v1 ", dealer_id=8, unwound=True),
        sale(1, "2018-12-09", vin="V1"),
        sale(4, vin="000"),
        sale(5, vin="V2", sold=False),
    ]
    assert job_rows("vehicle_listing_history", auctions=auctions) == [
        ("V1", [9, 2, 3, 1], 4, 2, 2, 1, 3, 3),
        ("V2", [5], 1, 0, 0, 0, None, None),
    ]


def test_buyer_scorecard_counts_each_purchase_once(job_rows):
    assert job_rows(
        "buyer_scorecard",
        auctions=[sale(1, unwound=True), sale(2), sale(3, sold=False)],
        auction_payments=[
            payment(1, 20, at(4)),
            payment(1, 20, at(8)),
            payment(2, 20, at(5), status="failed"),
            payment(3, 21),
        ],
        auction_arbitrations=[
            {"auction_id": 1, "any_valid": True, **to_decimals(adj_total_amount=6)}
        ]
        * 2,
        ledger_records=[
            record(1, n, dealer_id=20, **to_decimals(balance=90 - 50 * n))
            for n in (0, 1)
        ],
    ) == [(20, 2, 1, 5.0, 1, 1, 1, 6, 40)]


def test_seller_usual_name_is_most_frequent_with_ties_broken_by_recency(job_rows):
    names = ["Acme  Cars", "ACME", " Acme Cars", "ACME", "Acme", " ", None]
    auctions = [
        sale(n, dealer_id=7, seller_dealership_name=name)
        for n, name in enumerate(names)
    ]
    assert job_rows("seller_usual_names", auctions=auctions) == [(7, "ACME", 3, 5, 0.4)]


def test_sale_profitability_uses_latest_ledger_versions(job_rows):
    ledger = [
        record(1, auction_id=2, **to_decimals(total_amt=999)),
        record(1, 1, auction_id=1, **to_decimals(total_amt=100, balance=30)),
        record(2, auction_id=1, **to_decimals(total_amt=-10)),
        *(
            record(record_id, entity="bill", auction_id=1, **to_decimals(total_amt=20))
            for record_id in (1, 2)
        ),
        record(3, auction_id=3, **to_decimals(total_amt=5)),
    ]
    assert job_rows(
        "sale_profitability",
        auctions=[sale(1, dealer_id=7, unwound=True), sale(2), sale(3, sold=False)],
        ledger_records=ledger,
        auction_arbitrations=[
            {"auction_id": 1, **to_decimals(adj_total_amount=n)} for n in (4, 4, 1)
        ],
    ) == [(1, 7, True, 2, 90, 30, 40, 5, 45), (2, None, None, 0, 0, 0, 0, 0, 0)]


def test_line_items_use_highest_record_version(job_rows):
    ledger = [
        record(1, 1, line_items=[line("fée\n", 7), None], **to_decimals(total_amt=7)),
        record(1, 0, fetched="2018-12-11", line_items=[line("stale", 1)]),
        record(2, line_items=[]),
    ]
    assert job_rows("ledger_line_items", ledger_records=ledger) == [
        ("invoice", 1, 1, "f e ", None, 7, 7, 7, True),
        ("invoice", 1, 2, None, None, None, 7, 7, True),
        ("invoice", 2, 0, None, None, None, None, 0, False),
    ]


def test_balance_aging_uses_due_date_without_timezone_conversion(job_rows):
    due_dates = [
        "2018-12-10",
        "2018-12-09T23:00-05:00",
        "20181110",
        "2018-11-09",
        "2018-09-11",
        "2018-09-10",
        "?",
    ]
    ledger = [
        record(n, due_date=due_date, **to_decimals(balance=2**n))
        for n, due_date in enumerate(due_dates)
    ]
    rows = job_rows(
        "ledger_balance_aging",
        ledger_records=[*ledger, record(9, **to_decimals(balance=0))],
    )
    assert rows == [("invoice", None, 7, 127, 1, 2 + 4, 8 + 16, 32, 64)]


def test_reconciles_ledger_transport_lines_with_transports(job_rows):
    assert job_rows(
        "ledger_transport_reconcile",
        ledger_records=[
            record(
                1,
                auction_id=1,
                line_items=[line("transport", 20)] * 2 + [line("storage", 9)],
            ),
            record(1, entity="bill", auction_id=1, line_items=[line("transport", 35)]),
            record(2, auction_id=2, line_items=[line("transport", 5)]),
        ],
        auction_transports=[
            *[
                {
                    "auction_id": 1,
                    **to_decimals(price_charged_to_customer=40, price_paid=30),
                }
            ]
            * 2,
            {"auction_id": 2, **to_decimals(price_paid=8)},
        ],
    ) == [
        (1, "bill", 35, 30, 5, "mismatch"),
        (1, "invoice", 40, 40, 0, "match"),
        (2, "bill", None, 8, -8, "not_in_ledger"),
        (2, "invoice", 5, None, 5, "not_in_operations"),
    ]


def test_field_edits_are_ordered_by_version_not_fetch_time(job_rows):
    ledger = [
        record(1, 0, fetched="2018-12-20", dealer_id=7, **to_decimals(balance=9)),
        *[record(1, 2, dealer_id=7, due_date="2018-12-24", **to_decimals(balance=0))]
        * 2,
        record(1, 5, entity="bill", dealer_id=8),
    ]
    assert job_rows("ledger_field_edits", ledger_records=ledger) == [
        ("invoice", 1, 2, "balance", "9.00", "0.00"),
        ("invoice", 1, 2, "due_date", None, "2018-12-24"),
    ]


def test_legacy_timestamp_error_is_twice_the_utc_offset(job_rows):
    timestamps = [
        "2018-12-10T12:00-05:00",
        "2018-12-10T03:00-05",
        "2018-11-30T22:00-0500",
        "2018",
        "?",
    ]
    ledger = [
        record(record_id, last_updated=ts) for record_id, ts in enumerate(timestamps)
    ]
    assert job_rows("ledger_legacy_time_errors", ledger_records=ledger) == [
        ("invoice", -600, 3, 2, 1),
        ("invoice", 0, 1, 0, 0),
    ]
