"""Change log of the properties added, removed or changed in each profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import HOUR_MS
from gavelworks.functions.json_values import canonicalise_members
from gavelworks.operators.ordered import with_neighbours
from gavelworks.plans.people.snapshots import get_valid_snapshots
from gavelworks.sources.tables import read_table


def get_property_changes(profiles: DataFrame) -> DataFrame:
    """Diff each snapshot against the person's previous one, with one row per changed JSON member."""
    properties = canonicalise_members("properties")
    parsed = get_valid_snapshots(profiles).select(
        "distinct_id", "time_ms", properties.alias("values")
    )
    with_previous = with_neighbours(
        parsed, ["distinct_id"], ["time_ms"], HOUR_MS, ["time_ms", "values"]
    )
    changes = F.map_zip_with(
        "previous.values",
        "values",
        lambda _, old_value, new_value: F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .when(old_value != new_value, "changed"),
    )
    return with_previous.select(
        "distinct_id",
        "time_ms",
        F.explode(changes).alias("member", "change"),
        F.col("previous.time_ms").alias("previous_time_ms"),
    ).filter(F.isnotnull("change"))


def people_property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a property change log from the appended profile snapshots."""
    return get_property_changes(read_table(spark, data_dir, "people_profiles"))
