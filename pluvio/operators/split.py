"""Chronological train/test split and the next-hour target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.schema import KEY, RAIN, SPLIT, TARGET, TS


def chronological_split(df: DataFrame, test_size: float = 0.2, keys: list[str] = [KEY], ts: str = TS) -> DataFrame:
    """Add `split`: the newest ceil(n * test_size) rows of each series are 'test'.

    The product is taken in doubles, so 36,776 rows give 7,356 test rows.
    """
    w_all = Window.partitionBy(*keys)
    w_asc = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(w_all)
    n_test = F.ceil(n.cast("double") * F.lit(float(test_size)))
    rn = F.row_number().over(w_asc)
    return df.withColumn(SPLIT, F.when(rn > n - n_test, F.lit("test")).otherwise(F.lit("train")))


def next_step_target(
    df: DataFrame,
    label: str = RAIN,
    target: str = TARGET,
    keys: list[str] = [KEY, SPLIT],
    ts: str = TS,
) -> DataFrame:
    """`target` = the next row's `label` in the same series; each series' last row is dropped."""
    w = Window.partitionBy(*keys).orderBy(ts)
    return df.withColumn(target, F.lead(F.col(label), 1).over(w)).where(F.col(target).isNotNull())
