"""Identity resolution across user, device and cookie ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions import evaluate_once
from gavelworks.functions.json_values import as_string, member, parse_object
from gavelworks.functions.text import non_empty
from gavelworks.operators.components import connected_components
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise
from gavelworks.sources.tables import read_table


def identity_links(events: DataFrame) -> DataFrame:
    """Extract the id pairs (``a``, ``b``) that identify events link to the same person."""
    previous_id = as_string(member(parse_object("properties"), "previous_id"))
    return (
        events.filter((F.col("event_name") == "identify") & non_empty("distinct_id"))
        .select(F.col("distinct_id").alias("a"), evaluate_once(previous_id).alias("b"))
        .filter(non_empty("b"))
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Map each id to a ``person_id``: the smallest id in its connected component."""
    event_counts = (
        events.filter(non_empty("distinct_id")).groupBy("distinct_id").count()
    )
    components = connected_components(identity_links(events)).withColumnRenamed(
        "node", "distinct_id"
    )
    ids = materialise(
        event_counts.join(components, "distinct_id", "full").select(
            "distinct_id",
            F.coalesce("component", "distinct_id").alias("component"),
            F.coalesce("count", F.lit(0)).alias("events"),
        )
    )
    person_totals = ids.groupBy("component").agg(
        F.min("distinct_id").alias("person_id"),
        F.count("*").alias("ids_in_person"),
        F.sum("events").alias("person_events"),
    )
    return lookup_join(ids, person_totals, ["component"]).drop("component", "events")


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ids in the event feed to persons using identify events."""
    return resolve_identities(read_table(spark, data_dir, "app_events"))
