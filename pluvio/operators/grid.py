"""Regular hourly grid per series, and gap filling along it.

The grid of a series runs from its first timestamp to its last in steps of one hour,
anchored at the first timestamp (which may be off the hour). Rows that are not on the
grid vanish; grid hours without a row get NULL channels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.schema import CHANNELS, KEY, TS


def hourly_grid(
    readings: DataFrame,
    channels: list[str] = CHANNELS,
    keys: list[str] = [KEY],
    ts: str = TS,
) -> DataFrame:
    """One row per series and grid hour with `observed` and the channel values.

    Each row on the grid is followed by the hours missing after it, so the readings are read
    once, and steps that work series by series find the rows where they are.
    """
    series = Window.partitionBy(*keys)
    spans = readings.select(*keys, ts, *channels, F.min(ts).over(series).alias("_t0"), F.max(ts).over(series).alias("_t1"))
    hours = F.timestamp_diff("HOUR", F.col("_t0"), F.col(ts))
    on_grid = spans.where(F.timestamp_add("HOUR", hours, F.col("_t0")) == F.col(ts))
    following = F.timestamp_add("HOUR", F.lit(-1), F.lead(ts).over(series.orderBy(ts)))
    # Copies of an hour have no hours between them; only the last one goes on to the next hour.
    until = F.greatest(F.coalesce(following, F.col("_t1")), F.col(ts))
    filled = on_grid.withColumn("_until", until).select(
        *keys, F.explode(F.sequence(F.col(ts), F.col("_until"), F.expr("INTERVAL 1 HOUR"))).alias("_hour"), ts, *channels
    )
    observed = F.col("_hour") == F.col(ts)
    return filled.select(*keys, F.col("_hour").alias(ts), observed.alias("observed"), *[F.when(observed, F.col(c)).alias(c) for c in channels])


def _seconds_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b).cast("double")


def interpolate_time(
    df: DataFrame,
    channels: list[str] = CHANNELS,
    keys: list[str] = [KEY],
    ts: str = TS,
    complete_only: bool = False,
) -> DataFrame:
    """Fill NULLs linearly in time between the nearest values before and after.

    Gaps of any length are filled; NULLs after the last value take that value; NULLs
    before the first value stay NULL. The next value is found with a descending window
    (a frame ending at the partition end would rescan the rest of the series per row).

    With `complete_only`, rows where some channel is still NULL after filling (that is,
    rows before a channel's first value) are dropped. The test is made on the window
    outputs, not on the filled expressions, which keeps the plan small.
    """
    asc = Window.partitionBy(*keys).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(c).alias("v"))) for c in channels}
    stage = df.select(
        "*",
        *[F.last(known[c], ignorenulls=True).over(asc).alias(f"_p_{c}") for c in channels],
    ).select(
        "*",
        *[F.last(known[c], ignorenulls=True).over(desc).alias(f"_n_{c}") for c in channels],
    )
    out = []
    for c in channels:
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        filled = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p.isNull(), F.lit(None).cast("double"))
            .when(n.isNull(), p["v"])
            .otherwise(
                p["v"] + (n["v"] - p["v"]) * _seconds_between(p["t"], F.col(ts)) / _seconds_between(p["t"], n["t"])
            )
        )
        out.append(filled.alias(c))
    if complete_only:
        stage = stage.where(F.greatest(*[F.col(f"_p_{c}").isNull() for c in channels]) == F.lit(False))
    others = [c for c in df.columns if c not in channels]
    return stage.select(*others, *out).select(*df.columns)


def outages(grid: DataFrame, channels: list[str], key: str = KEY, ts: str = TS) -> DataFrame:
    """Longest runs of hours in which a channel is null, with the values just before and after.

    A value is null where the run touches that end of the series. `grid` has a row for every
    hour.
    """
    hours = Window.partitionBy(key, "channel").orderBy(ts)
    long = grid.select(key, ts, *channels).unpivot([key, ts], channels, "channel", "value")
    around = long.select(
        key,
        ts,
        "channel",
        "value",
        # The same number for all nulls between two values.
        F.count("value").over(hours).alias("_run"),
        F.lag("value").over(hours).alias("_before"),
        F.lead("value").over(hours).alias("_after"),
    )
    return (
        around.where(F.col("value").isNull())
        .groupBy(key, "channel", "_run")
        .agg(
            F.min(ts).alias("first_hour"),
            F.max(ts).alias("last_hour"),
            F.count(F.lit(1)).alias("hours"),
            F.max("_before").alias("value_before"),
            F.max("_after").alias("value_after"),
        )
        .drop("_run")
    )
