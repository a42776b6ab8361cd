"""Profile snapshots: each person's properties as of each profile change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelworks.functions.json_values import as_string, member, parse_object

TRACKED_PROPERTIES = ("plan", "region")


def snapshots(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by person and timestamp, keeping the greatest ``properties`` string."""
    timestamped = profiles.dropna(subset=["time_ms"])
    return timestamped.groupBy("distinct_id", "time_ms").agg(
        F.max("properties").alias("properties")
    )


def get_valid_snapshots(profiles: DataFrame) -> DataFrame:
    """Apply :func:`snapshots` to the rows whose properties are a valid JSON object."""
    return snapshots(profiles.filter(parse_object("properties").isNotNull()))


def extract_tracked_properties(document_col: str) -> list[Column]:
    """Extract the plan and region from a parsed profile. Non-string values become null."""
    return [
        as_string(member(document_col, name)).alias(name) for name in TRACKED_PROPERTIES
    ]
