"""Slowly changing dimension (SCD Type 2) history of each person's plan and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import HOUR_MS
from gavelworks.functions.json_values import parse_object
from gavelworks.operators.ordered import with_neighbours, with_running_total
from gavelworks.operators.reuse import materialise
from gavelworks.operators.upsert import AggregateTable, UpsertTable
from gavelworks.plans.people.snapshots import (
    TRACKED_PROPERTIES,
    get_valid_snapshots,
    snapshots,
    extract_tracked_properties,
)

_PERSON_KEY = ["distinct_id"]


def build_version_history(changes: DataFrame) -> DataFrame:
    """Collapse a person's consecutive snapshots with the same plan and region into one version."""
    states = changes.withColumn("document", parse_object("properties")).select(
        *_PERSON_KEY, "time_ms", *extract_tracked_properties("document")
    )
    version_starts = materialise(
        with_neighbours(states, _PERSON_KEY, ["time_ms"], HOUR_MS, TRACKED_PROPERTIES)
        .filter(~F.col("previous").eqNullSafe(F.struct(*TRACKED_PROPERTIES)))
        .select(*states.columns)
    )
    versions = with_running_total(
        version_starts, _PERSON_KEY, "time_ms", HOUR_MS, F.lit(1), "version_no"
    )
    return with_neighbours(
        versions, _PERSON_KEY, ["time_ms"], HOUR_MS, ["time_ms"]
    ).select(
        *_PERSON_KEY,
        F.col("version_no").cast("int"),
        *TRACKED_PROPERTIES,
        F.col("time_ms").alias("valid_from_ms"),
        F.col("next.time_ms").alias("valid_to_ms"),
        F.isnull("next").alias("is_current"),
    )


class ProfileHistory:
    """Maintains the ``versions`` table and the ``snapshots`` it is derived from.

    Snapshots must be stored too: one that changed nothing on arrival can start a new version
    when a late-arriving change is inserted before it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.snapshots = AggregateTable(
            spark, f"{folder}/snapshots", "distinct_id", snapshots
        )
        self.versions = UpsertTable(spark, f"{folder}/versions", "distinct_id")

    def merge(self, batch: DataFrame) -> None:
        """Merge profile changes, however late, and rebuild the versions of the affected people.

        To recover from an interrupted merge, merge the same batch again.
        """
        changes = materialise(get_valid_snapshots(batch))
        affected_ids = changes.select(*_PERSON_KEY).distinct()
        self.snapshots.merge(changes)
        self.versions.merge(
            build_version_history(self.snapshots.read_matching(affected_ids))
        )
