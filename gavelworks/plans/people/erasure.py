"""Right-to-be-forgotten erasure for the exported event and people tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelworks.functions.text import non_empty
from gavelworks.operators.components import connected_components
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise, materialise_with_metrics
from gavelworks.plans.events.identity import identity_links
from gavelworks.plans.exports.feeds import EVENTS, PEOPLE
from gavelworks.sources.stored import StoredTable


def find_linked_ids(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested ``distinct_id`` values and all IDs linked to them by identify events."""
    requested_ids = requests.filter(non_empty("distinct_id")).select("distinct_id")
    id_components = connected_components(identity_links(events)).withColumnRenamed(
        "node", "distinct_id"
    )
    affected_components = (
        id_components.join(requested_ids, "distinct_id", "left_semi")
        .select("component")
        .distinct()
    )
    linked_ids = lookup_join(
        id_components, affected_components, ["component"], "left_semi"
    )
    return linked_ids.select("distinct_id").union(requested_ids).distinct()


def erase_people(
    events: StoredTable, people: StoredTable, requests: DataFrame
) -> DataFrame:
    """Delete all rows for the requested people and return before/after counts per feed and date.

    Only files containing matching rows are rewritten. Events are erased last because they hold
    the identity links, which a retry needs to find all IDs again. Superseded files are no longer
    read, but erasure is not complete until the table's unused folders have been expired.
    """
    ids_to_erase = materialise(find_linked_ids(events.read(), requests))
    people_report = _erase_rows(people, ids_to_erase).select(
        F.lit(PEOPLE.name).alias("feed"), "*"
    )
    events_report = _erase_rows(events, ids_to_erase).select(
        F.lit(EVENTS.name).alias("feed"), "*"
    )
    return events_report.unionByName(people_report)


def _erase_rows(table: StoredTable, ids_to_erase: DataFrame) -> DataFrame:
    erasure_lookup = ids_to_erase.withColumn("erased_id", F.col("distinct_id"))

    def count_rows_by_file() -> DataFrame:
        """Count rows per file and ID to erase, grouping all other IDs under a null ``erased_id``."""
        df = table.read().select(
            "export_date", "distinct_id", F.col("_metadata.file_path")
        )
        flagged = lookup_join(df, erasure_lookup, ["distinct_id"], "left")
        return flagged.groupBy(
            "export_date", F.col("file_path").alias("file"), "erased_id"
        ).count()

    counts_before = counts_after = materialise(count_rows_by_file())
    if affected_files := table.files_named(
        counts_before.filter(F.isnotnull("erased_id"))
    ):
        retained_rows = lookup_join(
            table.read(affected_files), ids_to_erase, ["distinct_id"], "left_anti"
        )
        table.replace(affected_files, retained_rows)
        counts_after, metrics = materialise_with_metrics(
            count_rows_by_file(), ids=F.count("erased_id")
        )
        if metrics["ids"]:
            raise RuntimeError(f"{table.path} still holds rows of erased ids")

    counts = counts_before.withColumnRenamed("count", "before").unionByName(
        counts_after.withColumnRenamed("count", "after"), allowMissingColumns=True
    )
    return counts.groupBy("export_date").agg(
        F.sum("before").alias("rows_before"),
        F.zeroifnull(F.sum("after")).alias("rows_after"),
        F.count_distinct("erased_id").alias("ids_erased"),
    )
