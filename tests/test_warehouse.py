"""Tests for warehouse view logic on handwritten rows and for materialised view refreshes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gavelworks.catalog import discover_jobs
from gavelworks.functions.clock import DAY_MS
from gavelworks.plain_sql import load_sql
from gavelworks.plans.exports.feeds import EVENTS, TimeRange
from gavelworks.plans.exports.steps import FeedExporter
from gavelworks.plans.monitoring.keys import DuplicateKeyError, denorm_fanout_check
from gavelworks.plans.warehouse.base import base_denorm, load_base_sources
from gavelworks.plans.warehouse.database import Database
from gavelworks.plans.warehouse.preview import bounded_column_scan
from gavelworks.plans.warehouse.refresh import MaterialisedBase, MaterialisedTitles
from gavelworks.plans.warehouse.relists import (
    resolve_chain_outcomes,
    find_first_relists,
)
from gavelworks.plans.warehouse.resolutions import build_resolutions
from gavelworks.plans.warehouse.titles import TitleRules, build_titles
from gavelworks.sources.tables import SCHEMAS, read_table
from tests.support import assert_matches_sql, read_input_records, rows, table, utc


def title(title_id, auction_id, **columns):
    return {
        "id": title_id,
        "auction_id": auction_id,
        "deleted": False,
        "unwound": False,
        **columns,
    }


@pytest.fixture
def title_tables(spark):
    def make_title_tables(*titles, notes=(), answers=()):
        return (
            table(
                spark, "auctions", *({"id": auction_id} for auction_id in range(1, 6))
            ),
            table(spark, "vehicle_titles", *titles),
            table(spark, "title_notes", *notes),
            table(spark, "condition_answers", *answers),
        )

    return make_title_tables


def test_title_dates_are_compared_in_local_time_during_dst_overlap(title_tables):
    sources = title_tables(
        title(1, 1, title_sent_date=utc("2018-11-04 05:50")),
        title(2, 1, title_sent_date=utc("2018-11-04 06:10")),
    )
    titles_df = build_titles(*sources)
    assert rows(titles_df, "max_title_sent_dt_est") == [(datetime(2018, 11, 4, 1, 50),)]


def test_title_state_excludes_unwound_and_problem_flag_includes_deleted(title_tables):
    sources = title_tables(
        title(3, 1, title_state="sent"),
        title(5, 1, title_state="complete", unwound=True),
        title(6, 1, title_state="hr48", deleted=True),
        title(7, 2, title_state="sent", unwound=None),
        title(8, 3, title_state="problem", deleted=None),
    )
    titles_df = build_titles(*sources)
    assert rows(titles_df, "auction_id", "title_state", "title_problem_ever") == [
        (1, "sent", 1),
        (2, None, 0),
    ]


def test_build_titles_applies_custom_rules_and_returns_one_row_per_answer(title_tables):
    rules = TitleRules(
        attached_question=5, status_note_prefix="Now:", problem_labels=("Lost",)
    )
    answer = {"auction_id": 1, "question_id": 5}
    sources = title_tables(
        title(1, 1),
        notes=[{"id": 1, "title_id": 1, "note_text": "Now: Lost"}],
        answers=[{"id": 1, "yes_no": True, **answer}, {"id": 2, **answer}],
    )
    titles_df = build_titles(*sources, rules)
    assert rows(titles_df, "title_attached", "title_problem_ever") == [(0, 1), (1, 1)]


def test_relist_before_unwind_appears_in_resolutions_but_not_first_relists(spark):
    house_listing = {"dealer_id": 7, "vin": "V"}
    auctions_df = table(
        spark,
        "auctions",
        {"id": 1, "end_time": utc("2018-01-01 12:00"), **house_listing},
        {"id": 2, "end_time": utc("2018-03-01"), **house_listing},
        {"id": 3, "end_time": utc("2018-03-01"), **house_listing},
    )
    statuses_df = table(
        spark,
        "auction_status",
        {
            "id": 1,
            "auction_id": 2,
            "status_name": "unwound",
            "status_time": utc("2018-02-01"),
        },
        {
            "id": 2,
            "auction_id": 2,
            "status_name": "unwound",
            "status_time": utc("2017-01-01"),
        },
    )
    assert rows(
        build_resolutions(auctions_df, statuses_df, 7),
        "unwound_dt_est",
        "relist_dt_est",
    ) == [(datetime(2018, 1, 31, 19), datetime(2018, 1, 1, 7))]
    assert rows(
        find_first_relists(auctions_df, statuses_df, 7),
        "auction_id",
        "relist_auction_id",
    ) == [(2, 3)]


def test_relist_chain_has_no_length_limit(spark):
    start = utc("2018-01-01")
    chain = (
        {
            "id": n,
            "vin": "",
            "dealer_id": 4308,
            "end_time": start + timedelta(minutes=7 * n),
        }
        | {"unwound": n < 500, "sold": True}
        for n in range(510)
    )
    assert rows(resolve_chain_outcomes(table(spark, "auctions", *chain))) == [
        (n, 500, 500 - n, "resold", 420 * (500 - n)) for n in range(500)
    ]


def test_views_are_registered_by_name(spark, awkward):
    base_df = base_denorm(spark, awkward)
    assert len(base_df.columns) == 56
    assert spark.sql("SELECT count(*) FROM base_denorm").first()[0] == base_df.count()
    assert not spark.sql(
        "FROM titles_denorm JOIN resolutions_denorm USING (auction_id)"
    ).isEmpty()


def test_other_sessions_read_current_tables_and_views_by_name(spark, awkward, tmp_path):
    database = Database(spark, "house", str(tmp_path))
    for name in SCHEMAS:
        database.append(name, read_table(spark, awkward, name))
    for _ in range(2):
        database.publish_views()
    database.replace("auctions", read_table(spark, awkward, "auctions"))

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    for view in ("titles_denorm", "resolutions_denorm", "base_denorm"):
        assert (
            other_session.table(f"house.{view}").dtypes
            == discover_jobs()[view](spark, awkward).dtypes
        )
        assert_matches_sql(
            other_session.table(f"house.{view}"), load_sql(view), awkward
        )


def test_registered_feed_reflects_new_loads_and_excludes_replaced_rows(spark, tmp_path):
    events_df = table(
        spark, "app_events", {"processed_ms": 1}, {"processed_ms": DAY_MS}
    )
    exporter = FeedExporter(
        EVENTS, events_df, f"{tmp_path}/staging", f"{tmp_path}/events"
    )
    exporter.run(TimeRange(None, 0))
    Database(spark, "feeds", f"{tmp_path}/feeds").register("events", exporter.table)
    assert spark.newSession().table("feeds.events").isEmpty()
    for time_range in (TimeRange(0, DAY_MS), TimeRange()):
        exporter.run(time_range)
    actual = rows(
        spark.newSession().table("feeds.events"), "export_date", "processed_ms"
    )
    assert actual == [(date(1970, 1, 1), 1), (date(1970, 1, 2), DAY_MS)]


def test_strict_fanout_check_reports_relations_with_duplicate_keys(
    spark, awkward, empty
):
    with pytest.raises(DuplicateKeyError, match="keys repeat in payments"):
        denorm_fanout_check(spark, awkward, strict=True)
    assert denorm_fanout_check(spark, empty, strict=True).isEmpty()


def test_preview_returns_at_most_100_numbered_source_rows(spark, data_dir):
    listings = read_input_records(data_dir, "auctions")
    auctions = {(row["id"], row["vin"], row["dealer_id"]) for row in listings}
    preview_rows = rows(bounded_column_scan(spark, data_dir))
    assert [row[0] for row in preview_rows] == list(
        range(1, min(len(auctions), 100) + 1)
    )
    assert len({row[1:] for row in preview_rows} & auctions) == len(preview_rows)


def test_refresh_handles_updated_deleted_and_reassigned_titles(
    spark, title_tables, tmp_path
):
    old_sources = title_tables(title(1, 1), title(2, 2), title(3, 3), title(4, 4))
    new_sources = title_tables(
        title(1, 1), title(2, 2, title_state="sent"), title(4, 5)
    )
    materialised = MaterialisedTitles(spark, str(tmp_path))
    materialised.build(*old_sources)
    for _ in range(2):
        assert materialised.refresh(*new_sources, earlier_titles=old_sources[1]) == 4
        assert rows(
            materialised.table.read(), "auction_id", "title_state", "refreshed"
        ) == [
            (1, None, False),
            (2, "sent", True),
            (5, None, True),
        ]


def test_late_payments_rewrite_only_affected_month_partitions(spark, awkward, tmp_path):
    sources = load_base_sources(spark, awkward)
    payments_df = sources["payments"]
    is_undated_or_march = F.isnull("end_time") | (F.col("end_time") < utc("2018-04-01"))
    late_ids_df = (
        sources["auctions"]
        .filter(is_undated_or_march)
        .select(F.col("id").alias("auction_id"))
    )
    materialised = MaterialisedBase(spark, str(tmp_path))
    materialised.build(
        {
            **sources,
            "payments": payments_df.join(late_ids_df, "auction_id", "left_anti"),
        }
    )
    files_before = materialised.table.files()

    months_df = materialised.refresh(
        sources, payments_df.join(late_ids_df, "auction_id")
    )
    assert rows(months_df) == [(None, None), (2018, 3)]
    assert (
        len(set(files_before) - set(materialised.table.files()))
        == 2
        < len(files_before)
    )
    assert_matches_sql(materialised.table.read(), load_sql("base_denorm"), awkward)
