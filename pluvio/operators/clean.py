"""Series cleaning steps: newest fraction, gap-free series with a rain flag, station filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.schema import CHANNELS, KEY, RAIN, TS


def latest_fraction(df: DataFrame, fraction: float, keys: list[str] = [KEY], ts: str = TS) -> DataFrame:
    """Keep each series' newest floor(n * fraction) rows, the product taken in doubles.

    Rows are first counted by day. Only those of the days that hold the newest ones are then
    brought together and put in order. `df` is read twice.
    """
    if fraction >= 1:
        return df
    days = df.groupBy(*keys, F.to_date(ts).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    series = Window.partitionBy(*keys)
    later = F.sum("_n").over(series.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1))
    keep = F.floor(F.sum("_n").over(series).cast("double") * F.lit(float(fraction)))
    counted = days.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_day", F.coalesce(later, F.lit(0)).alias("_later"), keep.alias("_keep"))
    newest = counted.where(F.col("_later") < F.col("_keep")).groupBy(*[f"_of_{k}" for k in keys]).agg(F.min("_day").alias("_from"), F.max("_keep").alias("_keep"))
    same = F.to_date(ts) >= F.col("_from")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    recent = df.join(F.broadcast(newest), same)
    place = F.row_number().over(series.orderBy(F.col(ts).desc()))
    return recent.withColumn("_rn", place).where(F.col("_rn") <= F.col("_keep")).select(*df.columns)


def rain_flag(column: str = "Precipitation", threshold: float = 0.0):
    """1 when the value exceeds the threshold, else 0 (NULL counts as 0)."""
    return F.coalesce(F.col(column) > F.lit(threshold), F.lit(False)).cast("int")


def drop_incomplete(df: DataFrame, channels: list[str]) -> DataFrame:
    """Remove rows holding a NULL in any of `channels`."""
    return df.na.drop(how="any", subset=channels)


def drop_last_row(df: DataFrame, keys: list[str] = [KEY], ts: str = TS) -> DataFrame:
    """Remove the final row of each series."""
    last = F.max(ts).over(Window.partitionBy(*keys))
    return df.withColumn("_last", last).where(F.col(ts) < F.col("_last")).drop("_last")


def finish_series(complete: DataFrame, keys: list[str] = [KEY], ts: str = TS) -> DataFrame:
    """Same-hour rain flag and last-row removal of a gap-filled series without NULL rows."""
    flagged = complete.withColumn(RAIN, rain_flag("Precipitation"))
    return drop_last_row(flagged, keys, ts)


def filter_stations(df: DataFrame, codes: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose series key is in the one-column table `codes` (a semi-join)."""
    return df.join(codes.select(key).distinct(), key, "left_semi")
