"""Integer arithmetic, monetary sums and boolean flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavelworks.functions import ColumnOrName, as_column

MONEY_SUM_TYPE = "decimal(22,2)"


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round a value down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide by ``divisor``, with exact results for all 64-bit integers."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the monetary amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM_TYPE)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum the values in a group where the condition is true; non-matching rows count as 0."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(as_column(condition), F.lit(False))


def flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return is_true(condition).cast("int")
