"""Incremental refresh of the materialised titles view and base table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.operators.joins import broadcast_if_small, lookup_join
from gavelworks.operators.reuse import materialise_with_metrics
from gavelworks.operators.upsert import UpsertTable
from gavelworks.plans.warehouse.base import auction_month, build_base
from gavelworks.plans.warehouse.titles import build_titles
from gavelworks.sources.stored import StoredTable

_PARTITION_COLUMNS = ("auction_year", "auction_month")
_AUCTION_KEYED_SOURCES = (
    "titles",
    "resolutions",
    "payments",
    "arbitrations",
    "transports",
)


def find_changed_auctions(earlier_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Return auction ids with a title added, removed, reassigned or updated between snapshots."""
    before = earlier_titles.select("id", F.struct(*titles.columns).alias("before"))
    after = titles.select("id", F.struct(*titles.columns).alias("after"))
    return (
        before.join(after, "id", "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            F.explode(F.array("before.auction_id", "after.auction_id")).alias(
                "auction_id"
            )
        )
        .dropna()
        .distinct()
    )


class MaterialisedTitles:
    """The materialised titles view. ``refreshed`` flags rows recomputed since the last build."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, "auction_id")

    def build(
        self,
        auctions: DataFrame,
        titles: DataFrame,
        notes: DataFrame,
        answers: DataFrame,
    ) -> None:
        """Compute the full view and overwrite the table."""
        view = build_titles(auctions, titles, notes, answers)
        self.table.replace_all(view.withColumn("refreshed", F.lit(False)))

    def refresh(
        self,
        auctions: DataFrame,
        titles: DataFrame,
        notes: DataFrame,
        answers: DataFrame,
        earlier_titles: DataFrame,
    ) -> int:
        """Recompute auctions whose titles differ from ``earlier_titles`` and return their count."""
        changed, metrics = materialise_with_metrics(
            find_changed_auctions(earlier_titles, titles), auctions=F.count("*")
        )
        if metrics["auctions"]:
            keys = broadcast_if_small(changed, metrics["auctions"])
            titles, answers = (
                lookup_join(df, keys, ["auction_id"], "left_semi")
                for df in (titles, answers)
            )
            updates = build_titles(auctions, titles, notes, answers)
            self.table.replace_keys(keys, updates.withColumn("refreshed", F.lit(True)))
        return metrics["auctions"]


class MaterialisedBase:
    """The base table, partitioned by auction month. ``sources`` are ``build_base``'s arguments."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, _PARTITION_COLUMNS)

    def build(self, sources: Mapping[str, Any]) -> None:
        """Compute the full table and overwrite all partitions."""
        self.table.replace(self.table.files(), build_base(**sources))

    def refresh(self, sources: Mapping[str, Any], late_rows: DataFrame) -> DataFrame:
        """Rebuild the partitions of the auctions in ``late_rows`` and return the affected months.

        ``sources`` must include the late-arriving rows. Other partitions are left untouched.
        """
        # A struct join key is null-safe, so auctions with a null end time still match.
        month = F.struct(
            *(column.alias(name) for name, column in auction_month().items())
        )
        auctions = sources["auctions"].withColumn("month", month)
        late_ids = late_rows.groupBy(F.col("auction_id").alias("id")).agg(
            F.lit(True).alias("late")
        )
        affected_months, metrics = materialise_with_metrics(
            auctions.join(late_ids, "id", "left")
            .groupBy("month")
            .agg(
                F.max("late").alias("late"),
                F.min("id").alias("low"),
                F.max("id").alias("high"),
            )
            .filter("late"),
            months=F.count("*"),
            low=F.min("low"),
            high=F.max("high"),
        )
        if metrics["months"]:
            # Ids increase over time, so a range filter lets scans skip most unaffected months.
            in_id_range = F.col("auction_id").between(metrics["low"], metrics["high"])
            filtered = {
                **sources,
                **{
                    name: sources[name].filter(in_id_range)
                    for name in _AUCTION_KEYED_SOURCES
                },
            }
            month_keys = broadcast_if_small(affected_months, metrics["months"])
            filtered["auctions"] = auctions.join(month_keys, "month", "left_semi").drop(
                "month"
            )
            inventory = self.table.inventory().withColumn(
                "month", F.struct(*_PARTITION_COLUMNS)
            )
            stale_files = self.table.files_named(
                inventory.join(month_keys, "month", "left_semi")
            )
            self.table.replace(stale_files, build_base(**filtered))
        return affected_months.select("month.*")

    def month_summary(self, rewritten_months: DataFrame) -> DataFrame:
        """Return row and auction counts per month, flagging those in ``rewritten_months``."""
        counts = (
            self.table.read()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("base_rows"),
                F.count_distinct("auction_id").alias("auctions"),
                F.count_if(F.col("current_payment_status") == "paid").alias(
                    "rows_paid"
                ),
                F.count_if(F.col("title_problem_ever") == 1).alias(
                    "rows_title_problem"
                ),
                F.count("unwound_dt_est").alias("rows_resolved"),
            )
        )
        month_keys = rewritten_months.select(
            F.struct(*_PARTITION_COLUMNS).alias("mark")
        )
        return counts.join(
            month_keys, F.struct(*_PARTITION_COLUMNS) == F.col("mark"), "left"
        ).select(
            *_PARTITION_COLUMNS,
            F.isnotnull("mark").alias("rewritten"),
            *counts.columns[len(_PARTITION_COLUMNS) :],
        )
