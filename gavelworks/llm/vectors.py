"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def quantise(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component; null if the vector fails :func:`is_finite`."""
    floored = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    return F.when(is_finite(vector), floored)
