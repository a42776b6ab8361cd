"""Small input tables sampled from edge-case values for the jobs' rules.

Every nullable column includes nulls, one hot key accounts for a third of each table, and timestamps
fall on DST transitions, month ends and window boundaries. All text, including the corrupted values,
is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any
from zoneinfo import ZoneInfo

from tests.support import Record, ms, utc

FIVE_DAYS_MS = 432_000_000

NAIVE_DATETIMES = [
    None,
    *map(
        datetime.fromisoformat,
        [
            "2018-03-11 07:00:00",
            "2018-09-30 23:59:59",
            "2018-11-01 03:59:59.999999",
            "2018-11-01 04:00:00",
            "2018-11-04 05:50:00",
            "2018-11-04 06:10:00",
            "2018-11-04 06:10:00.5",
            "2018-11-07 12:00:00",
            "2018-11-30 23:59:59.999999",
            "2018-12-01 00:00:00",
            "2018-12-01 05:00:00",
            "2019-01-01 04:30:00",
            "2019-01-02 12:00:00",
        ],
    ),
]
INSTANTS = [dt and utc(dt.isoformat()) for dt in NAIVE_DATETIMES]
FLAGS = [True, True, False, False, None]
MONEY = [
    None,
    *map(Decimal, ["0.00", "0.01", "-25.50", "100.00", "100.00", "9999999999.99"]),
]
DEALERS = [4308, 4308, 4308, 1, 1, 2, 3, 4, None]

TEXTS = [
    None,
    "",
    " padded ",
    "plain words",
    "éè\r\nB‘",
    "a\ré\nb\n\n",
    "🚗🔧 é",
    'tab\t "quote" back\\slash / \\u00E9',
    "bell\x07 escape\x1b form\x0c delete\x7f nul\x00",
    "line separator\x85",
    "[brackets]",
    "long é " * 3000,
]

INVALID_JSON = [
    None,
    "",
    " ",
    "[]",
    "7",
    "null",
    '"text"',
    '{"device":"web',
    '{"device":"a"} x',
]

# Candidate values for each payload field, including some of the wrong type.
EVENT_FIELD_VALUES = {
    "device": ["web", "web", "phone", "", None, 7],
    "app_version": ["3.1.0", "é\n", 3.1, None],
    "amount": [100, 250.5, -1, "9000", 1e21, None],
    "proxy": [True, False, False, 1],
    "status": [500, 500, 500, 500.0, "500", 502, 2**63],
    "previous_id": ["kiosk", "ann", "c1", "c2", "c3", "", 5],
    "Device": ["web"],
    "a.b": [{"status": 500}, [1, None]],
}
PROFILE_FIELD_VALUES = {
    "plan": ["pro", "pro", "Pro", "basic", None, 7, "7", "null"],
    "region": ["north", "north", "north ", "süd", ["north"]],
    "prefs": [
        {"a": 1, "b": [1, 2]},
        {"b": [1, 2], "a": 1},
        {"a": 1, "b": [2, 1]},
        True,
        "true",
    ],
    'note, "odd" {name}': ["a , b", 1.5],
}

DATE_STRINGS = [
    None,
    "2018-09-01",
    "2018-09-02",
    "2018-10-31",
    "20181101",
    "2018-11-30T23:00:00-05:00",
    "2018-12-01 10:00:00.1234567+0530",
    "20181210T100000Z",
    "2018-12-10T10-08",
    "2018",
    "2018-12",
]
INVALID_DATES = [
    "",
    "n/a",
    "2018-02-30",
    " 2018-12-10",
    "2018-12-10T24:00",
    "12/10/2018",
    "201812",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate rows for every input table."""
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_operational_records(rng),
        **_generate_feeds(rng),
        "ledger_records": _generate_ledger(rng),
    }


class _RandomDataGenerator(Random):
    def row(self, **candidates: list) -> dict[str, Any]:
        return {column: self.choice(values) for column, values in candidates.items()}

    def numbered(self, count: int, **candidates: list) -> list[Record]:
        """Generate rows with unique, sparse ids in random order."""
        ids = self.sample(_ids(count), count)
        return [{"id": row_id, **self.row(**candidates)} for row_id in ids]

    def repeating(self, count: int, **candidates: list) -> list[Record]:
        return self.with_repeats([self.row(**candidates) for _ in range(count)])

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        return rows + self.choices(rows, k=len(rows) // 4)

    def payload(self, field_values: dict[str, list]) -> str | None:
        if self.random() < 0.12:
            return self.choice(INVALID_JSON)
        field_names = self.sample(
            sorted(field_values), self.randint(0, len(field_values))
        )
        return json.dumps(
            {name: self.choice(field_values[name]) for name in field_names},
            **self.row(
                ensure_ascii=[True, False],
                indent=[None, None, 1],
                separators=[None, (",", ":")],
            ),
        )


def _ids(count: int) -> list[int]:
    return [i * 300_001 for i in range(count)]


def _make_foreign_keys(count: int) -> list[int | None]:
    """Return foreign keys to ``count`` rows: a third are one hot key, some are null or orphaned."""
    return [*_ids(count), *[_ids(count)[1]] * (count // 2), None, None, -7]


def _generate_operational_records(rng: _RandomDataGenerator) -> dict[str, list[Record]]:
    skewed_auction_ids = _make_foreign_keys(60)
    uniform_auction_ids = [*_ids(60), None, -7]
    prefix = "Status changed to:"
    return {
        "auctions": rng.numbered(
            60,
            vin=["V1", "V1", "V1", "V1", "v1", " V1 ", "V2", "", "", "000", None],
            dealer_id=DEALERS,
            seller_dealership_name=["Acme", "ACME ", "", None],
            start_time=INSTANTS,
            end_time=INSTANTS,
            sold=[True, True, *FLAGS],
            unwound=FLAGS,
            green_light=FLAGS,
            status=["sold", None],
            auction_status_updated_time=INSTANTS,
            arbitration_id=[None, None, 9],
        ),
        "auction_status": rng.numbered(
            200,
            auction_id=skewed_auction_ids,
            status_name=[
                "sold",
                "unwound",
                "buyer_unwound",
                "Unwound",
                "unwound ",
                "",
                None,
            ],
            notes=TEXTS,
            status_time=INSTANTS,
        ),
        "vehicle_titles": rng.numbered(
            120,
            auction_id=skewed_auction_ids,
            title_state=[
                "sent",
                "sent",
                "waiting",
                "complete",
                "hr48",
                "Problem",
                "bp ",
                None,
            ],
            deleted=[False, *FLAGS],
            unwound=FLAGS,
            seller_payment_date=INSTANTS,
            title_sent_date=INSTANTS,
            title_received_date=INSTANTS,
        ),
        "title_notes": rng.numbered(
            150,
            title_id=_make_foreign_keys(120),
            note_text=[
                *TEXTS,
                f"{prefix} Problem",
                f"{prefix}🚗48 Hour Notice",
                f"{prefix} Returned to Seller Unwound",
                f"{prefix}Problem",
                f"{prefix} Problem ",
                f"{prefix.lower()} Problem",
            ],
        ),
        "condition_answers": rng.numbered(
            100,
            auction_id=skewed_auction_ids,
            question_id=[78, 78, 12, None],
            yes_no=FLAGS,
        ),
        "auction_payments": rng.repeating(
            70,
            auction_id=uniform_auction_ids,
            b_dealer_id=DEALERS,
            current_payment_dt_est=NAIVE_DATETIMES,
            current_payment_status=["paid", "paid", "paid", "Paid", None],
            current_payment_method=[
                " ACH ",
                "check",
                "wire",
                "floor_plan",
                "\twire",
                "",
                None,
            ],
        ),
        "auction_arbitrations": rng.repeating(
            30,
            auction_id=uniform_auction_ids,
            any_valid=FLAGS,
            is_open=FLAGS,
            perc_valid=[0.0, 0.5, None],
            adj_total_amount=MONEY,
            avoidable_adj_amount=MONEY,
            goodwill_amount=MONEY,
            arb_open_dt_est=NAIVE_DATETIMES,
            arb_close_dt_est=NAIVE_DATETIMES,
        ),
        "auction_transports": rng.repeating(
            60,
            auction_id=uniform_auction_ids,
            created_dt_est=NAIVE_DATETIMES,
            requested_dt_est=NAIVE_DATETIMES,
            posted_dt_est=NAIVE_DATETIMES,
            assigned_dt_est=NAIVE_DATETIMES,
            picked_up_dt_est=NAIVE_DATETIMES,
            delivered_dt_est=NAIVE_DATETIMES,
            distance=[None, -1.0, 0.0, 99.9, 100.0, 499.9, 500.0],
            price_charged_to_customer=MONEY,
            price_paid=MONEY,
        ),
        "finance_calendar": rng.repeating(
            60,
            sheet=["days", "days", "days", "budget", "notes"],
            cal_date=[
                None,
                *(date(2018, 10, 30) + timedelta(days) for days in range(36)),
            ],
            work_day_value=[1.0, 0.5, 0.0, None],
            cumulative_work_days=[0.0, 1.0, 7.5, None],
            yr=[2018, 2018, 2019, None],
            mo=[1, 11, 12, None],
            budget_unit_sales=[0, 10, 25, None],
        ),
    }


def _generate_feeds(rng: _RandomDataGenerator) -> dict[str, list[Record]]:
    distinct_ids = [
        "kiosk",
        "kiosk",
        "kiosk",
        "kiosk",
        "ann",
        "Ann",
        "c1",
        "zoë",
        "🚗",
        "￮",
        "",
    ]
    base_times = [
        *map(ms, ["2018-11-04 05:30", "2018-11-15", "2018-12-01", "2018-12-10"])
    ]
    offsets = [
        -120_000,
        -1,
        0,
        0,
        1,
        119_999,
        120_000,
        299_999,
        300_000,
        600_001,
        1_800_000,
    ]
    delays = [0, 0, 0, 0, -1, 120_000, 120_001, 3_600_000, 86_400_000, 86_400_001]
    delays += [FIVE_DAYS_MS, FIVE_DAYS_MS + 1, -FIVE_DAYS_MS, -FIVE_DAYS_MS - 1]

    def make_event() -> Record:
        processed_ms = rng.choice(base_times) + rng.choice(offsets)
        return rng.row(
            insert_id=[None, "", *"abcdefgh"],
            distinct_id=[*distinct_ids, None],
            event_name=[
                *["view_auction", "place_bid", "http_error"] * 4,
                *["checkout", "identify"] * 2,
                *["watch", "Place_Bid", None],
            ],
            event_time_ms=[_to_wall_clock_ms(processed_ms - rng.choice(delays))] * 18
            + [0, None],
            processed_ms=[processed_ms],
            auction_id=_make_foreign_keys(3),
            properties=[rng.payload(EVENT_FIELD_VALUES)],
        )

    events = [make_event() for _ in range(700)]
    resent_events = [
        {
            **event,
            "processed_ms": event["processed_ms"]
            + rng.choice([1, 120_000, 2 * FIVE_DAYS_MS]),
        }
        for event in rng.sample(events, 60)
    ]
    update_times = [
        base_time + offset for base_time in base_times for offset in offsets
    ]
    update_times += [None, ms("2018-11-04 01:30"), ms("2018-03-11 02:30")]
    profiles = [
        rng.row(
            distinct_id=distinct_ids,
            time_ms=update_times,
            last_seen_ms=[0, *update_times],
            properties=[rng.payload(PROFILE_FIELD_VALUES)],
            labels=[None, [], ["vip", None], ["é\n"]],
        )
        for _ in range(200)
    ]
    return {
        "app_events": rng.with_repeats(events + resent_events),
        "people_profiles": rng.with_repeats(profiles),
    }


def _to_wall_clock_ms(epoch_ms: int) -> int:
    utc_time = utc("1970-01-01") + timedelta(milliseconds=epoch_ms)
    return ms(
        utc_time.astimezone(ZoneInfo("America/New_York"))
        .replace(tzinfo=None)
        .isoformat()
    )


def _generate_ledger(rng: _RandomDataGenerator) -> list[Record]:
    def make_line_item() -> Record | None:
        detail = rng.row(item=["transport", "transport", "fée\n", None], taxable=FLAGS)
        line_item = rng.row(
            line_num=[1, None],
            description=TEXTS,
            amount=MONEY,
            detail=[detail, detail, None],
        )
        return rng.choice([line_item] * 9 + [None])

    def make_record() -> dict[str, Any]:
        address = rng.row(street=TEXTS, city=TEXTS)
        dates = DATE_STRINGS * 5 + INVALID_DATES
        return rng.row(
            entity=["invoice", "invoice", "bill"],
            record_id=[key for key in _make_foreign_keys(30) if key is not None],
            sync_token=[0, 1, 2, 10],
            fetched_at=[
                *map(utc, ["2018-10-31 23:59:59", "2018-11-01", "2018-12-01 02:00"])
            ],
            auction_id=_make_foreign_keys(12),
            dealer_id=DEALERS,
            txn_date=dates,
            due_date=dates,
            last_updated=dates,
            total_amt=MONEY,
            balance=MONEY,
            private_note=TEXTS,
            contact=[
                None,
                *[rng.row(name=TEXTS, address=[address, address, None])] * 4,
            ],
            line_items=[
                None,
                [],
                [make_line_item()],
                [make_line_item(), make_line_item(), make_line_item()],
            ],
            tags=[None, [], rng.choices(TEXTS, k=3)],
            extra=[
                rng.payload(
                    {"text": TEXTS, "list": [TEXTS[:6]], **PROFILE_FIELD_VALUES}
                )
            ],
        )

    # Rows that share this composite key are always exact duplicates.
    key_cols = ("entity", "record_id", "sync_token", "fetched_at")
    versions = {
        tuple(map(row.get, key_cols)): row
        for row in (make_record() for _ in range(140))
    }
    return rng.with_repeats(list(versions.values()))
