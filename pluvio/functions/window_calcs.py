"""The mean of a channel's window held as an array column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _mean(a: Column) -> Column:
    """The mean; that of equal values is the value itself, free of rounding."""
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    same = total.isNotNull() & (F.array_min(a) == F.array_max(a))
    return F.when(same, F.array_min(a)).otherwise(total / F.size(a).cast("double"))
