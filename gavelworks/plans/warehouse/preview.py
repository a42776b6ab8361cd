"""Lightweight previews of large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.sources.tables import read_table

PREVIEW_ROWS = 100


def preview(
    df: DataFrame, columns: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, numbered from 1, reading only ``columns``."""
    limited = df.select(*columns).limit(limit)
    return limited.select(
        F.row_number().over(Window.orderBy(F.lit(0))).alias("row_no"), "*"
    )


def bounded_column_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = "auctions",
    columns: Sequence[str] = ("id", "vin", "dealer_id"),
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Fetch the selected columns for at most ``limit`` rows, as a lookup or preview."""
    return preview(read_table(spark, data_dir, table), columns, limit)
