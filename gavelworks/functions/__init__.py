"""Column expressions for timestamps, dates, text, JSON and record normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown inlines projected expressions into the filter, but Spark does not push
    the filter below a generator.
    """
    return F.explode(F.array(value))
