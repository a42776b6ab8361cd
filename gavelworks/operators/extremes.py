"""Select the first or last row per key.

These operators use aggregates rather than windows or self-joins. Partial aggregation runs before
the shuffle, so even a skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first full row per key, ordered by ``order_by`` with nulls first.

    Named ``aggregates`` are computed over all rows of the key, and add or replace columns by name.
    """
    return _one_per_key(df, keys, order_by, F.min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.max_by, aggregates)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    aggregated = df.groupBy(*keys).agg(
        select_row(F.struct(*value_cols), F.struct(*order_by)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*keys, "_row.*", *aggregates)
