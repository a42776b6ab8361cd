"""Cleaning of free text for line-based ASCII loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavelworks.functions import ColumnOrName, as_column

# Patterns replaced with a space during cleaning: runs of non-ASCII characters and line breaks.
NON_ASCII_RUN = r"[^\x00-\x7F]+"
LINE_BREAK = r"\r\n|\r|\n"
UNSAFE_TEXT = f"{NON_ASCII_RUN}|{LINE_BREAK}"


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether a string contains only single-byte (ASCII) characters."""
    return F.octet_length(text) == F.length(text)


def clean_text(text: ColumnOrName) -> Column:
    """Replace each non-ASCII run and each line break with one space, in a single pass."""
    text = as_column(text)
    # These byte-level checks let most strings skip the regex.
    needs_cleaning = ~is_ascii(text) | text.contains("\n") | text.contains("\r")
    return F.when(needs_cleaning, F.regexp_replace(text, UNSAFE_TEXT, " ")).otherwise(
        text
    )


def non_empty(text: ColumnOrName) -> Column:
    """Return a filter predicate that excludes null and empty strings."""
    return as_column(text) != ""
