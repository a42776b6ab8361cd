"""Tests for physical query plans: scans, shuffles and skew handling."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from gavelworks.catalog import discover_jobs
from gavelworks.functions.clock import SLICE_MS
from gavelworks.operators import joins
from gavelworks.operators.asof import asof_join_backward
from gavelworks.operators.joins import join_children, lookup_join
from gavelworks.operators.ordered import with_neighbours, with_running_total
from gavelworks.operators.thinning import deduplicate_within_batches
from gavelworks.plans.exports.feeds import EVENTS, TimeRange
from gavelworks.plans.ledger.normalise import DECLARED_TYPES, normalise_records
from gavelworks.plans.ledger.tables import EntityTables
from gavelworks.plans.monitoring.volume import slice_counts
from gavelworks.plans.warehouse import base
from gavelworks.sources.tables import read_table
from gavelworks.streaming.static import StaticLookup
from tests.support import largest_task_share, ms

JOBS = discover_jobs()


@pytest.fixture
def crowded(spark, at_scale):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(60_000, numPartitions=12).select(
        key.alias("key"),
        F.col("id").alias("time"),
        F.md5(F.col("id").cast("string")).alias("text"),
    )


def plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_time_range_filter_is_pushed_down(spark, sample):
    lines_df = EVENTS.lines(
        read_table(spark, sample, "app_events"), TimeRange(120_000, 240_000)
    )
    assert (
        "GreaterThanOrEqual(processed_ms,120000), LessThan(processed_ms,240000)"
        in plan(lines_df)
    )


def test_titles_denorm_scans_each_table_once_and_pushes_down_filters(spark, sample):
    plan_text = plan(JOBS["titles_denorm"](spark, sample))
    assert plan_text.count("ReadSchema") == 4
    assert "EqualTo(question_id,78)" in plan_text
    assert "StringStartsWith(note_text,Status changed to:)" in plan_text


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("bounded_column_scan", {"id", "vin", "dealer_id"}),
        ("slice_counts_with_zeros", {"processed_ms", "time_ms"}),
        ("event_lateness_profile", {"event_time_ms", "processed_ms"}),
        ("weekly_retention", {"distinct_id", "event_time_ms"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample, name, columns):
    schemas = re.findall(r"ReadSchema: (.*)", plan(JOBS[name](spark, sample)))
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


def test_base_denorm_shuffles_driving_table_once_for_all_auction_joins(
    spark, sample, at_scale
):
    plan_text = plan(JOBS["base_denorm"](spark, sample))
    shuffle_keys = re.findall(
        r"Input .*green_light.*\nArguments: hashpartitioning\((\w+)", plan_text
    )
    assert shuffle_keys.count("auction_id") == 1
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|Window", plan_text)


def test_base_denorm_detects_hot_keys_once_without_computing_views(
    spark, sample, monkeypatch
):
    counted_dfs = []
    monkeypatch.setattr(joins, "crowded_keys", pytest.fail)
    monkeypatch.setattr(
        base, "crowded_keys", lambda dfs, _: counted_dfs.extend(dfs) or [[]] * 4
    )
    assert (
        plan(JOBS["base_denorm"](spark, sample)).count(
            "struct<title_id:bigint,note_text"
        )
        == 1
    )
    assert [plan(df).count("ReadSchema") for df in counted_dfs] == [1, 1, 1, 1]


def test_each_ledger_date_is_parsed_once(spark, sample):
    plan_text = plan(
        normalise_records(read_table(spark, sample, "ledger_records"), DECLARED_TYPES)
    )
    assert plan_text.count("(?<colon>") == len(DECLARED_TYPES)


def test_daily_append_pushes_down_fetched_at_filter(spark, sample, monkeypatch):
    batches, original_append = [], EntityTables.append
    monkeypatch.setattr(
        EntityTables,
        "append",
        lambda self, batch: batches.append(batch)
        or original_append(self, batch.limit(0)),
    )
    JOBS["ledger_daily_append"](spark, sample)
    assert "LessThan(fetched_at" in plan(batches[0])
    assert "GreaterThanOrEqual(fetched_at" in plan(batches[-1])


def test_engagement_does_not_shuffle_payload(spark, sample, at_scale):
    shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)", plan(JOBS["auction_engagement"](spark, sample))
    )
    assert shuffle_inputs
    assert "properties" not in "".join(shuffle_inputs)


def test_static_lookup_is_built_once_per_version_and_pushes_down_key_filters(
    spark, tmp_path
):
    spark.range(10).write.parquet(f"{tmp_path}/ids")
    lookup = StaticLookup(lambda: spark.read.parquet(f"{tmp_path}/ids"), "id")
    first_df, second_df = (
        lookup.joined_to(spark.range(*bounds)) for bounds in [(3, 5), (9, 900)]
    )
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())
    assert "In(id, [3,4])" in plan(first_df)
    assert "GreaterThanOrEqual(id,9), LessThanOrEqual(id,899)" in plan(second_df)
    assert second_df.count() == 1

    spark.range(10, 20).write.mode("append").parquet(f"{tmp_path}/ids")
    assert lookup.joined_to(spark.range(9, 900)).count() == 11


def test_vehicle_history_counts_sellers_without_collecting_them(spark, sample):
    plan_text = plan(JOBS["vehicle_listing_history"](spark, sample))
    collect_list_args = set(re.findall(r"collect_list\(([^)]*)", plan_text))
    assert collect_list_args and not any(
        "dealer_id" in argument for argument in collect_list_args
    )
    assert "collect_set" not in plan_text
    assert re.search(r"hashpartitioning\([^)]*dealer_id", plan_text)


def test_lookup_join_mitigates_skew_with_aggregated_lookup(crowded):
    totals_df = crowded.groupBy("key").count()
    assert largest_task_share(crowded.join(totals_df, "key")) > 0.33
    assert largest_task_share(lookup_join(crowded, totals_df, ["key"])) < 0.15


def test_join_children_mitigates_skew(spark, crowded):
    parents_df = spark.range(5000).toDF("key")
    assert largest_task_share(parents_df.join(crowded, "key", "left")) > 0.33
    assert (
        largest_task_share(join_children(parents_df, "key", crowded, crowded_rows=1000))
        < 0.15
    )


def test_window_operators_mitigate_skew(crowded):
    assert (
        largest_task_share(with_neighbours(crowded, ["key"], ["time"], 500, ["time"]))
        < 0.15
    )
    numbered_df = with_running_total(crowded, ["key"], "time", 500, F.lit(1), "number")
    assert largest_task_share(numbered_df) < 0.15


def test_asof_join_mitigates_skew_when_rows_share_key_and_time(crowded):
    candidates_df = crowded.select("key", "time", F.col("text").alias("match"))
    joined_df = asof_join_backward(
        crowded, F.lit(30_000), candidates_df, ["key"], 500, crowded_rows=1000
    )
    assert largest_task_share(joined_df) < 0.15


def test_batch_deduplication_keeps_all_keys_and_limits_duplicates(crowded):
    counts_df = deduplicate_within_batches(crowded, ["key"]).groupBy("key").count()
    assert counts_df.agg(F.count("*"), F.max("count")).first() == (5000, 12)


def test_gap_filling_from_epoch_zero_avoids_skew(spark, at_scale):
    now = ms("2018-12-10")
    records_df = spark.createDataFrame(
        [("people", 0), ("people", now)], "feed string, time_ms bigint"
    )
    partition_sizes_df = (
        slice_counts(records_df).groupBy(F.spark_partition_id()).count()
    )
    total_slices, max_partition_size = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_slices == now // SLICE_MS + 1
    assert max_partition_size < 0.15 * total_slices
