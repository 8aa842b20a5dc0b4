"""Fitted column transforms: z-scores, median and finite imputation, constant filter.

Each transform is fitted on train rows into a small statistics table and applied with
a join. The statistics tables have one row per group and column, so adaptive execution
broadcasts them once their measured size is small, and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.schema import KEY, SPLIT


def _long(df: DataFrame, keys: list[str], columns: list[str], name: str = "channel", value: str = "x") -> DataFrame:
    return df.unpivot(keys, columns, name, value)


def fit_zscore(train: DataFrame, columns: list[str], keys: list[str] = [KEY]) -> DataFrame:
    """Per group and column: train_rows, mean, population std and scale (std, or 1 when 0)."""
    rows = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("train_rows"))
    stats = (
        _long(train.select(*keys, *columns), keys, columns)
        .groupBy(*keys, "channel")
        .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    )
    return stats.join(rows, keys).select(
        *keys,
        "channel",
        "train_rows",
        "mean",
        "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def apply_zscore(df: DataFrame, stats: DataFrame, columns: list[str], keys: list[str] = [KEY]) -> DataFrame:
    """(x - mean) / scale for each column, with the statistics of the row's group."""
    wide = stats.groupBy(*keys).agg(
        *[F.first(F.when(F.col("channel") == c, F.struct("mean", "scale")), ignorenulls=True).alias(f"_z_{c}") for c in columns]
    )
    joined = df.join(wide, keys, "left")
    return joined.select(
        *[
            ((F.col(c) - F.col(f"_z_{c}.mean")) / F.col(f"_z_{c}.scale")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def medians(long_df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Exact median of the non-null values of each of a few hundred groups of any size.

    Approximate quantiles enclose it; only values between them are then sorted and counted, so
    no task holds all values of a group.
    """
    values = long_df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    near = values.groupBy(*keys).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", [0.495, 0.505], 1000).alias("_q"))
    # Lower values count as one, which comes first.
    inner = F.when(F.col("_v") >= F.col("_q")[0], F.col("_v")).alias("_v")
    counts = values.join(F.broadcast(near), keys).where(F.col("_v") <= F.col("_q")[1]).groupBy(*keys, "_n", inner).agg(F.count(F.lit(1)).alias("_c"))
    up_to = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.select("*", F.sum("_c").over(up_to).alias("_to"))
    low = F.min(F.when(F.col("_to") >= F.floor((F.col("_n") + 1) / 2), F.col("_v")))
    high = F.min(F.when(F.col("_to") >= F.floor(F.col("_n") / 2) + 1, F.col("_v")))
    return placed.groupBy(*keys).agg(((low + high) / 2).alias("med"))


def fit_median(long_train: DataFrame, feature: str = "feature", value: str = "value") -> DataFrame:
    """Exact median per feature of its non-null values (mean of the middle two when even)."""
    return medians(long_train, [feature], value)


def impute_median(long_df: DataFrame, medians: DataFrame, feature: str = "feature", value: str = "value") -> DataFrame:
    """Replace NULL values with the fitted median; features without a median are left out."""
    # A row for each feature is small however long the table is, which so needs no shuffle.
    return long_df.join(F.broadcast(medians), feature, "inner").select(
        *[F.coalesce(F.col(value), F.col("med")).alias(value) if c == value else F.col(c) for c in long_df.columns]
    )


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def fit_finite(long_df: DataFrame, group: list[str] = [SPLIT], feature: str = "feature", value: str = "value") -> DataFrame:
    """Minimum, maximum and median of the finite values of each group and feature."""
    finite, keys = long_df.where(_finite(F.col(value))), [*group, feature]
    ends = finite.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return ends.join(F.broadcast(medians(finite, keys, value)), keys).withColumnRenamed("med", "_med")


def finite_impute(long_df: DataFrame, group: list[str] = [SPLIT], feature: str = "feature", value: str = "value") -> DataFrame:
    """Per group and feature: +inf to the finite max, -inf to the finite min, NULL/NaN to the
    finite median; 0 everywhere when the group has no finite value for the feature."""
    v = F.col(value)
    joined = long_df.join(F.broadcast(fit_finite(long_df, group, feature, value)), [*group, feature], "left")
    filled = (
        F.when(F.col("_med").isNull(), F.lit(0.0))
        .when(_finite(v), v)
        .when(v == F.lit(float("inf")), F.col("_hi"))
        .when(v == F.lit(float("-inf")), F.col("_lo"))
        .otherwise(F.col("_med"))
    )
    return joined.select(*[filled.alias(value) if c == value else F.col(c) for c in long_df.columns])


def constant_filter(long_train: DataFrame, feature: str = "feature", value: str = "value") -> DataFrame:
    """Per feature: min, max and kept = min < max over the train rows."""
    return (
        long_train.groupBy(feature)
        .agg(F.min(value).alias("min"), F.max(value).alias("max"))
        .select(feature, "min", "max", F.coalesce(F.col("min") < F.col("max"), F.lit(False)).alias("kept"))
    )
