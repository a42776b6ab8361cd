"""Small-file compaction for feed tables that are appended to every two minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import floor_div
from gavelworks.operators.joins import broadcast_if_small
from gavelworks.operators.reuse import materialise_with_metrics
from gavelworks.sources.stored import StoredTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_days(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact date partitions with too many files and return ``files_before`` for every date.

    Other partitions are not read. Files are bin-packed in write order with one task per bin, so a
    large partition is rewritten in parallel. The new files are committed only after their row
    counts are validated, so a run that fails earlier leaves the table unchanged. A stream can keep
    appending concurrently.
    """
    inventory, metrics = materialise_with_metrics(
        _bin_pack_files(table.inventory(), target_bytes), surplus=F.count_if("rewrite")
    )
    if metrics["surplus"]:
        _rewrite(table, inventory.filter("rewrite"), metrics["surplus"])
    return inventory.groupBy("export_date").agg(F.count("*").alias("files_before"))


def compact_event_table(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an event table and return statistics for each date partition."""
    stats_before = compact_days(table, target_bytes)
    stats_after = (
        _with_file_path(table.read())
        .groupBy("export_date", "file", "slice_start_ms")
        .agg(
            F.count("*").alias("records"), F.sum(F.length("properties")).alias("chars")
        )
        .groupBy("export_date")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("slice_start_ms").alias("slices"),
            F.coalesce(F.sum("chars"), F.lit(0)).alias("payload_chars"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return stats_after.join(stats_before, "export_date").select(
        "export_date",
        "records",
        "slices",
        "payload_chars",
        "files_before",
        "files_after",
    )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file", F.col("_metadata.file_path"))


def _bin_pack_files(data_files: DataFrame, target_bytes: int) -> DataFrame:
    """Assign each file a bin (``pack``) within its partition and flag partitions to ``rewrite``."""
    date_window = Window.partitionBy("export_date")
    byte_offset = F.sum("bytes").over(
        date_window.orderBy("written_at", "file")
    ) - F.col("bytes")
    target_count = F.ceil(F.sum("bytes").over(date_window) / target_bytes)
    return data_files.withColumns(
        {
            "pack": floor_div(byte_offset, target_bytes),
            "rewrite": F.count("*").over(date_window) > target_count,
        }
    )


def _rewrite(table: StoredTable, old_files: DataFrame, file_count: int) -> None:
    # This unpartitioned window stays small because it has only one row per output file.
    task_id = F.row_number().over(Window.orderBy("export_date", "pack")) - 1
    bins, metrics = materialise_with_metrics(
        old_files.select("export_date", "pack").distinct().withColumn("task", task_id),
        tasks=F.count("*"),
    )
    file_to_task = old_files.join(bins, ["export_date", "pack"]).select("file", "task")
    replaced_files = table.files_named(old_files)
    source_df = table.read(replaced_files)
    repartitioned_df = (
        _with_file_path(source_df)
        .join(broadcast_if_small(file_to_task, file_count), "file")
        .repartitionById(metrics["tasks"], "task")
    )
    staged = table.draft(repartitioned_df.drop("file", "task"), arranged=True)

    row_counts = [
        df.groupBy("export_date").count()
        for df in (source_df, table.read_draft(staged))
    ]
    if mismatch := row_counts[0].exceptAll(row_counts[1]).first():
        raise RuntimeError(
            f"the compacted rows of {mismatch.export_date} do not add up"
        )
    table.publish([staged], replaced_files)
