"""Streaming upserts from change streams whose records may arrive in any order.

Each batch is reduced to one row per key and appended; the same reduction is applied on read
(merge-on-read). The table is the only state, so keys never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gavelworks.operators.extremes import first_per_key, last_per_key
from gavelworks.operators.reuse import cached
from gavelworks.operators.upsert import AggregateTable, UpsertTable
from gavelworks.plans.warehouse.resolutions import (
    get_first_unwinds,
    select_resolution_columns,
    with_relist,
)
from gavelworks.plans.warehouse.titles import problem_notes
from gavelworks.sources.files import new_job_folder
from gavelworks.sources.tables import read_table, read_tables
from gavelworks.streaming.job import StreamJob, merge_once
from gavelworks.streaming.replay import replay
from gavelworks.streaming.static import StaticLookup


class CurrentProfiles(StreamJob):
    """Maintains ``people``: the latest profile per person, never overwritten by an older one."""

    source_table = "people_profiles"

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.people = AggregateTable(
            spark, f"{home}/people", "distinct_id", _get_latest_profiles
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        changes_df = df.dropna(subset=["time_ms"]).withColumn(
            "first_time_ms", F.col("time_ms")
        )
        return {"people": changes_df.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self.people.read()

    def _merge(self, changes_df: DataFrame, batch_id: int) -> None:
        self.people.merge(changes_df)


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    order_cols = ["time_ms", "last_seen_ms", "properties"]
    return last_per_key(
        profiles, ["distinct_id"], order_cols, first_time_ms=F.min("first_time_ms")
    )


class LiveResolutions(StreamJob):
    """Maintains ``resolutions`` from the status log. Auctions are read from ``data_dir``."""

    source_table = "auction_status"

    def __init__(self, spark: SparkSession, home: str, data_dir: str) -> None:
        super().__init__(spark, home)

        def build_relist_lookup() -> DataFrame:
            auctions_df = read_table(spark, data_dir, "auctions")
            return with_relist(
                auctions_df.select(F.col("id").alias("auction_id"), "vin"), auctions_df
            )

        self.relists = StaticLookup(build_relist_lookup, "auction_id")
        self.resolutions = AggregateTable(
            spark, f"{home}/resolutions", "auction_id", _get_first_resolutions
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"resolutions": df.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self.resolutions.read().drop("status_id")

    def _merge(self, statuses_df: DataFrame, batch_id: int) -> None:
        with cached(get_first_unwinds(statuses_df)) as unwinds_df:
            self.resolutions.merge(
                select_resolution_columns(self.relists.joined_to(unwinds_df))
            )


def _get_first_resolutions(resolutions: DataFrame) -> DataFrame:
    return first_per_key(resolutions, ["auction_id"], ["status_id"])


class TitleWatchList(StreamJob):
    """Maintains ``watch_list``: auctions with a note that reports a title problem.

    ``titles`` stores the same aggregates per title, so a title reported again in a later batch
    is not double-counted. Titles and auctions are read from ``data_dir``.
    """

    source_table = "title_notes"

    def __init__(self, spark: SparkSession, home: str, data_dir: str) -> None:
        super().__init__(spark, home)

        def build_owner_lookup() -> DataFrame:
            titles_df, auctions_df = read_tables(
                spark, data_dir, "vehicle_titles", "auctions"
            )
            sellers_df = auctions_df.select(
                F.col("id").alias("auction_id"), "dealer_id"
            )
            return sellers_df.join(
                titles_df.selectExpr("id AS title_id", "auction_id"), "auction_id"
            )

        self.owners = StaticLookup(build_owner_lookup, "title_id")
        self.titles = AggregateTable(
            spark, f"{home}/titles", "auction_id", _merge_counts_by_title
        )
        self.watch_list = UpsertTable(spark, f"{home}/watch_list", "auction_id")

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "watch_list": problem_notes(df).writeStream.foreachBatch(
                self._flag_auctions
            )
        }

    def result(self) -> DataFrame:
        return self.watch_list.read().drop("last_note_id")

    def _flag_auctions(self, problem_notes_df: DataFrame, batch_id: int) -> None:
        partial_counts_df = problem_notes_df.select(
            "title_id",
            F.lit(1).alias("problem_notes"),
            F.col("note_id").alias("first_note_id"),
            F.col("note_id").alias("last_note_id"),
            F.col("label").alias("latest_label"),
        )
        with (
            cached(
                _merge_problem_counts(partial_counts_df, "title_id")
            ) as title_counts_df,
            cached(self.owners.joined_to(title_counts_df)) as updates_df,
        ):
            merge_once(self.titles, updates_df, batch_id)
            affected_df = self.titles.read_matching(
                updates_df.select("auction_id").distinct()
            )
            flagged_df = _merge_problem_counts(affected_df, "auction_id", "dealer_id")
            self.watch_list.merge(
                flagged_df.withColumnRenamed("tallies", "problem_titles")
            )


def _merge_counts_by_title(tallies: DataFrame) -> DataFrame:
    return _merge_problem_counts(tallies, "auction_id", "dealer_id", "title_id").drop(
        "tallies"
    )


def _merge_problem_counts(tallies: DataFrame, *keys: str) -> DataFrame:
    return tallies.groupBy(*keys).agg(
        F.sum("problem_notes").alias("problem_notes"),
        F.count("*").alias("tallies"),
        F.min("first_note_id").alias("first_note_id"),
        F.max("last_note_id").alias("last_note_id"),
        F.max_by("latest_label", "last_note_id").alias("latest_label"),
    )


def people_current_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each person's latest profile from the stream of profile changes."""
    job = CurrentProfiles(spark, new_job_folder(spark, "people_current_upsert_stream"))
    return replay(job, data_dir, people_profiles="time_ms")


def resolutions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the resolutions table from the stream of auction status changes."""
    job = LiveResolutions(spark, new_job_folder(spark, "resolutions_stream"), data_dir)
    return replay(job, data_dir, auction_status="id")


def title_problem_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watch list of auctions with title problems from the stream of title notes."""
    job = TitleWatchList(spark, new_job_folder(spark, "title_problem_stream"), data_dir)
    return replay(job, data_dir, title_notes="id")
