"""Free-text notes, sanitised for line-delimited ASCII loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.text import LINE_BREAK, NON_ASCII_RUN, clean_text
from gavelworks.operators.joins import union_all
from gavelworks.sources.tables import read_table

NOTE_COLUMNS = {"title_notes": "note_text", "auction_status": "notes"}


def clean_notes(df: DataFrame, note_column: str, source: str) -> DataFrame:
    """Clean non-null notes without truncating, and count the non-ASCII runs and line breaks."""
    return df.filter(F.isnotnull(note_column)).select(
        F.lit(source).alias("source"),
        "id",
        clean_text(note_column).alias("clean_text"),
        F.regexp_count(note_column, F.lit(NON_ASCII_RUN)).alias("non_ascii_runs"),
        F.regexp_count(note_column, F.lit(LINE_BREAK)).alias("line_breaks"),
    )


def note_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the title and status notes and report replacement counts."""
    return union_all(
        clean_notes(read_table(spark, data_dir, table), note_column, table)
        for table, note_column in NOTE_COLUMNS.items()
    )
