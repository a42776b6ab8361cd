"""Vector sizing for feature hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS_PER_TERM = 32
_NARROWEST, _WIDEST = 1 << 14, 1 << 19


def hashed_width(terms: DataFrame, column: str) -> int:
    """Choose a vector size that keeps hash collisions rare among a column's distinct terms.

    Every term maps to a bucket regardless of vocabulary size, while model size stays bounded.
    """
    (distinct_count,) = terms.agg(F.approx_count_distinct(column)).first()
    return min(
        max(1 << (_SLOTS_PER_TERM * distinct_count).bit_length(), _NARROWEST), _WIDEST
    )
