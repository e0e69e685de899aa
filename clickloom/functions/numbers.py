"""Ratios and conditional sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def rounded_share(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``numerator / denominator`` rounded half up, or 0 if the denominator is 0 or either input is null."""
    return coalesce(F.round(try_divide(numerator, denominator), scale), lit(0.0))


def total(value: Column, condition: Column | None = None) -> Column:
    """Sum a value over the rows matching an optional condition. Return 0 instead of null if there is nothing to sum."""
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )
