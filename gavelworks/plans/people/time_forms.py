"""Representations of profile timestamps between export and warehouse load.

The export slices by UTC but formats timestamps as local wall-clock time, so the loaded instant is
four or five hours later than the one used for slicing. This job reports that offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import (
    MINUTE_MS,
    utc_text,
    wall_clock_instant,
    wall_clock_kind,
    zoned_text,
)
from gavelworks.functions.numbers import floor_div
from gavelworks.sources.tables import read_table


def compare_time_formats(profiles: DataFrame) -> DataFrame:
    """Return each distinct profile timestamp as a UTC string, zoned string and loaded instant."""
    timestamps = profiles.select(
        F.explode(F.array("time_ms", "last_seen_ms")).alias("epoch_ms")
    )
    loaded_at = wall_clock_instant("epoch_ms")
    shift_minutes = floor_div(F.unix_millis(loaded_at) - F.col("epoch_ms"), MINUTE_MS)
    return (
        timestamps.dropna()
        .groupBy("epoch_ms")
        .agg(F.count("*").alias("occurrences"))
        .withColumns(
            {
                "utc_text": utc_text("epoch_ms"),
                "zoned_text": zoned_text("epoch_ms"),
                "loaded_at": loaded_at,
                "shift_minutes": shift_minutes.cast("int"),
                "wall_clock": wall_clock_kind("epoch_ms"),
            }
        )
    )


def people_time_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the export's UTC and local interpretations of profile timestamps differ."""
    return compare_time_formats(read_table(spark, data_dir, "people_profiles"))
