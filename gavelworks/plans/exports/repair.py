"""Reconcile a feed's table with its source and reload slices whose row counts differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelworks.functions.clock import SLICE_MS, slice_start
from gavelworks.operators.joins import broadcast_if_small
from gavelworks.operators.reuse import materialise_with_metrics
from gavelworks.plans.exports.feeds import ALL_TIME, Feed, TimeRange, day_partition_dirs
from gavelworks.sources.stored import StoredTable

_COUNT_MISMATCH = "source_rows != table_rows"


def compare_slices(feed: Feed, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the ``source_rows`` and ``table_rows`` counts for each slice in either input."""
    source_counts_df = _count_rows_per_slice(feed, source_df, "source_rows")
    return _join_slice_counts(
        source_counts_df, _count_rows_per_slice(feed, target_df, "table_rows")
    )


def repair_slices(
    feed: Feed,
    source_df: DataFrame,
    table: StoredTable,
    time_range: TimeRange = ALL_TIME,
) -> DataFrame:
    """Reload missing or duplicated slices, verify the row counts and return the repaired slices.

    Only files that contain a mismatched slice are rewritten.
    """
    time_range.require_whole_slices()
    source_df = source_df.filter(time_range.holds(feed.clock))

    def read_target() -> DataFrame:
        return table.read(day_partition_dirs(table, time_range)).filter(
            time_range.holds(feed.clock)
        )

    mismatch_count = F.count_if(F.expr(_COUNT_MISMATCH))
    before_df, before_metrics = materialise_with_metrics(
        compare_slices(feed, source_df, read_target()), slices=mismatch_count
    )
    after_df = before_df
    if before_metrics["slices"]:
        mismatched_df = before_df.filter(_COUNT_MISMATCH).select("slice_start_ms")
        _reload_slices(
            feed,
            source_df,
            table,
            broadcast_if_small(mismatched_df, before_metrics["slices"]),
        )
        counts_df = _join_slice_counts(
            before_df.drop("table_rows"),
            _count_rows_per_slice(feed, read_target(), "table_rows"),
        )
        after_df, after_metrics = materialise_with_metrics(
            counts_df, slices=mismatch_count
        )
        if after_metrics["slices"]:
            raise RuntimeError(
                f"{after_metrics['slices']} slices of {table.path} differ after the repair"
            )

    has_missing_rows = F.col("table_rows") < F.col("source_rows")
    repaired_df = after_df.select(
        "slice_start_ms", F.col("table_rows").alias("rows_after")
    )
    return (
        before_df.filter(_COUNT_MISMATCH)
        .join(repaired_df, "slice_start_ms")
        .select(
            "slice_start_ms",
            F.when(has_missing_rows, "missed").otherwise("duplicated").alias("fault"),
            F.col("table_rows").alias("rows_before"),
            "rows_after",
        )
    )


def _reload_slices(
    feed: Feed, source_df: DataFrame, table: StoredTable, slices_df: DataFrame
) -> None:
    def filter_to_slices(df: DataFrame) -> DataFrame:
        return df.join(slices_df, "slice_start_ms", "left_semi")

    min_start_ms, max_start_ms = slices_df.agg(
        F.min("slice_start_ms"), F.max("slice_start_ms")
    ).first()
    stale_files = table.files_holding(
        filter_to_slices,
        day_partition_dirs(table, TimeRange(min_start_ms, max_start_ms + SLICE_MS)),
    )
    drafts = [table.draft(feed.table_rows(filter_to_slices(feed.lines(source_df))))]
    if stale_files:
        unaffected_df = table.read(stale_files).join(
            slices_df, "slice_start_ms", "left_anti"
        )
        drafts.append(table.draft(unaffected_df, arranged=True))
    table.publish(drafts, stale_files)


def _count_rows_per_slice(feed: Feed, df: DataFrame, count_col: str) -> DataFrame:
    timestamped_df = df.filter(F.isnotnull(feed.clock))
    return timestamped_df.groupBy(slice_start(feed.clock).alias("slice_start_ms")).agg(
        F.count("*").alias(count_col)
    )


def _join_slice_counts(
    source_counts_df: DataFrame, target_counts_df: DataFrame
) -> DataFrame:
    return source_counts_df.join(target_counts_df, "slice_start_ms", "full").fillna(0)
