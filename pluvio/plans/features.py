"""Feature jobs over the next-hour-target rows.

A series is one station and split in time order, so features never look across the
train/test boundary. Each job builds its features wide over one window specification
and returns them long: one row per input row and feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions import frames
from pluvio.operators import features as fx
from pluvio.operators.series import series_window
from pluvio.plans.common import read_table
from pluvio.plans.preprocess import clean_hourly_series, next_hour_target
from pluvio.schema import CORE_CHANNELS, KEY, LAG_SETTINGS_SCHEMA, SPLIT, TARGET, TS
from pluvio.session import stored

IDS = [KEY, TS, SPLIT]
SERIES = [KEY, SPLIT]
# Upper bound on configured lag entries accepted into one plan (9 channels x 500 lags).
MAX_LAG_ENTRIES = 4500


def _w() -> Window:
    return series_window(SERIES, TS)


def _long(wide: DataFrame, ids: list[str] = IDS) -> DataFrame:
    return fx.to_long(wide, ids, [c for c in wide.columns if c not in ids])


def require_channels(df: DataFrame, channels: list[str] = CORE_CHANNELS, ts: str = TS) -> None:
    """Raise when a channel or the time column is missing or the time column is not a timestamp."""
    missing = [c for c in channels if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks channels {missing}")
    if ts not in df.columns or df.schema[ts].dataType.typeName() not in ("timestamp", "timestamp_ntz"):
        raise ValueError(f"input has no time order column {ts!r}")


def reject_nulls(df: DataFrame, channels: list[str] = CORE_CHANNELS, ts: str = TS) -> DataFrame:
    """Fail the job on the first row holding a NULL channel (checked inside the plan)."""
    bad = F.lit(False)
    for c in channels:
        bad = bad | F.col(c).isNull()
    return df.withColumn(ts, F.when(bad, F.raise_error(F.lit("feature input holds NULL channel values"))).otherwise(F.col(ts)))


def change_features(spark: SparkSession, base: str) -> DataFrame:
    """First differences of each channel within its series."""
    df = next_hour_target(spark, base)
    return _long(df.select(*IDS, *fx.change_features(CORE_CHANNELS, _w())))


def diff_products(spark: SparkSession, base: str) -> DataFrame:
    """Products of the first differences of every pair of channels."""
    df = next_hour_target(spark, base)
    diffs = df.select(*IDS, *fx.change_features(CORE_CHANNELS, _w()))
    return _long(diffs.select(*IDS, *fx.diff_products(CORE_CHANNELS)))


def cyclic_time_features(spark: SparkSession, base: str) -> DataFrame:
    """Sine and cosine of hour of day, month and day of year."""
    df = next_hour_target(spark, base)
    return df.select(*IDS, *fx.cyclic_time(TS), *fx.cyclic_time_v2(TS))


def ewma_features(spark: SparkSession, base: str) -> DataFrame:
    """Exponentially weighted mean (span 24) of all earlier rows of each channel."""
    df = next_hour_target(spark, base)
    ewma = fx.with_ewma(df.select(*IDS, *CORE_CHANNELS), CORE_CHANNELS, SERIES, TS)
    return _long(ewma.select(*IDS, *[f"{c}_ewma" for c in CORE_CHANNELS]))


def with_moments(df: DataFrame, channels: list[str] = CORE_CHANNELS) -> DataFrame:
    """Add the moments over the previous 3, 6 and 12 rows."""
    return fx.with_frames(df, channels, SERIES, TS, max(fx.MOMENTS_BY_HOURS), [frames.moments(fx.MOMENTS_BY_HOURS)])


def with_bank(df: DataFrame, channels: list[str] = CORE_CHANNELS) -> DataFrame:
    """Add the rolling bank over the look-backs of the weather-memory set."""
    return fx.with_frames(df, channels, SERIES, TS, max(fx.V2_WINDOWS), [frames.bank(fx.V2_WINDOWS)])


def long_moments(df: DataFrame) -> DataFrame:
    return _long(with_moments(df.select(*IDS, *CORE_CHANNELS)).drop(*CORE_CHANNELS))


def long_bank(df: DataFrame) -> DataFrame:
    return _long(with_bank(df.select(*IDS, *CORE_CHANNELS)).drop(*CORE_CHANNELS))


def rolling_moments(spark: SparkSession, base: str) -> DataFrame:
    """Rolling mean, std, skewness and kurtosis over the previous 3, 6 and 12 rows."""
    return long_moments(next_hour_target(spark, base))


def rolling_range_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Range and interquartile range over the previous 24 rows."""
    df = next_hour_target(spark, base)
    return _long(df.select(*IDS, *fx.range_iqr(CORE_CHANNELS, _w())))


def rolling_zscore_slope(spark: SparkSession, base: str) -> DataFrame:
    """Previous value's z-score against the previous day, and the 24-row slope."""
    df = next_hour_target(spark, base)
    return _long(df.select(*IDS, *fx.zscore_slope(CORE_CHANNELS, _w())))


def streak_features(spark: SparkSession, base: str) -> DataFrame:
    """Wet and dry run lengths and recent wet shares from the previous hours."""
    df = next_hour_target(spark, base)
    staged = fx.with_streak_state(df, "Precipitation", _w())
    return staged.select(*IDS, *fx.streak_features(_w()))


def channel_pair_product(spark: SparkSession, base: str, a: str = "Humidity", b: str = "Temperature") -> DataFrame:
    """Product of two channels per row; empty when either is not a channel."""
    df = next_hour_target(spark, base)
    if a not in CORE_CHANNELS or b not in CORE_CHANNELS:
        return _long(df.select(*IDS, F.lit(None).cast("double").alias(f"{a}_x_{b}")).limit(0))
    return _long(df.select(*IDS, fx.pair_product(a, b)))


def trailing_smoother(spark: SparkSession, base: str) -> DataFrame:
    """Twelve-row trailing mean and std, current row included, over each station's clean series."""
    df = clean_hourly_series(spark, base)
    ids = [KEY, TS]
    w = series_window([KEY], TS)
    return _long(df.select(*ids, *fx.trailing_smoother(CORE_CHANNELS, w)), ids)


# ---- lag configuration ---------------------------------------------------------------


def valid_lag_entries(settings: DataFrame, channels: list[str] = CORE_CHANNELS) -> DataFrame:
    """Distinct (feature, lag) entries naming a channel exactly with a lag of at least 1."""
    return (
        settings.where(F.col("feature").isin(list(channels)) & F.col("lag").isNotNull() & (F.col("lag") >= 1))
        .select("feature", F.col("lag").cast("int").alias("lag"))
        .distinct()
    )


def collect_lag_entries(entries: DataFrame) -> list[tuple[str, int]]:
    """The validated lag entries as a sorted list; the output schema depends on them.

    The table is bounded (one row per channel and lag); its size is checked before it
    is brought to the driver.
    """
    bounded = entries.limit(MAX_LAG_ENTRIES + 1).collect()
    if len(bounded) > MAX_LAG_ENTRIES:
        raise ValueError(f"more than {MAX_LAG_ENTRIES} lag entries configured")
    return sorted((r["feature"], int(r["lag"])) for r in bounded)


def lag_settings_check(spark: SparkSession, base: str) -> DataFrame:
    """Each entry of the hand-written lag configuration with the reason it is used or skipped."""
    s = read_table(spark, base, "lag_settings", LAG_SETTINGS_SCHEMA)
    order = Window.orderBy(
        F.col("feature").asc_nulls_first(), F.col("lag").asc_nulls_first(), F.col("corr").asc_nulls_first()
    )
    numbered = s.select("feature", "lag", "corr", F.row_number().over(order).cast("int").alias("entry"))
    known = F.col("feature").isin(list(CORE_CHANNELS))
    base_status = (
        F.when(~known | F.col("feature").isNull(), F.lit("unknown_feature"))
        .when(F.col("lag").isNull(), F.lit("malformed"))
        .when(F.col("lag") < 1, F.lit("non_positive_lag"))
    )
    first_valid = F.row_number().over(Window.partitionBy("feature", "lag").orderBy("entry"))
    status = F.coalesce(base_status, F.when(first_valid == 1, F.lit("used")).otherwise(F.lit("repeat")))
    out = numbered.select("*", status.alias("status"))
    return out.select(
        "entry",
        "feature",
        "lag",
        "corr",
        "status",
        F.when(F.col("status") == "used", F.concat(F.col("feature"), F.lit("_lag_"), F.col("lag").cast("string"))).alias(
            "feature_name"
        ),
    )


def configured_lags(spark: SparkSession, base: str) -> DataFrame:
    """Lag features from the hand-written lag configuration; invalid entries are skipped."""
    df = next_hour_target(spark, base)
    settings = read_table(spark, base, "lag_settings", LAG_SETTINGS_SCHEMA)
    entries = collect_lag_entries(valid_lag_entries(settings))
    return _long(df.select(*IDS, *fx.lag_features(entries, _w())))


# ---- cross-correlation lags ----------------------------------------------------------


def ccf_scan(train: DataFrame, channels: list[str], target: str = TARGET, max_lag: int = 24,
             keys: list[str] = SERIES, ts: str = TS) -> DataFrame:
    """corr(k) = sum over t of (x[t+k] - mx)(y[t] - my) / (N sx sy), k = 0..max_lag.

    Means and population deviations are over all N pooled rows; pairs stay within one
    series. One window stage produces every lead and one aggregation every sum, using
    sum((a - mx)(y - my)) = sum(a y) - my sum(a) - mx sum(y) + n mx my.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    y = F.col(target).cast("double")
    leads = [F.lead(c, k).over(w).alias(f"_a_{i}_{k}") for i, c in enumerate(channels) for k in range(max_lag + 1)]
    wide = train.select(y.alias("_y"), *[F.col(c).alias(f"_x_{i}") for i, c in enumerate(channels)], *leads)
    aggs = [F.count(F.lit(1)).alias("_N"), F.avg("_y").alias("_my"), F.stddev_pop("_y").alias("_sy")]
    for i in range(len(channels)):
        aggs += [F.avg(f"_x_{i}").alias(f"_mx_{i}"), F.stddev_pop(f"_x_{i}").alias(f"_sx_{i}")]
        for k in range(max_lag + 1):
            a = F.col(f"_a_{i}_{k}")
            has = a.isNotNull()
            aggs += [
                F.count(a).alias(f"_n_{i}_{k}"),
                F.sum(a).alias(f"_sa_{i}_{k}"),
                F.sum(a * F.col("_y")).alias(f"_say_{i}_{k}"),
                F.sum(F.when(has, F.col("_y"))).alias(f"_sy_{i}_{k}"),
            ]
    sums = wide.agg(*aggs)
    rows = []
    for i, c in enumerate(channels):
        for k in range(max_lag + 1):
            mx, my = F.col(f"_mx_{i}"), F.col("_my")
            num = (
                F.coalesce(F.col(f"_say_{i}_{k}"), F.lit(0.0))
                - my * F.coalesce(F.col(f"_sa_{i}_{k}"), F.lit(0.0))
                - mx * F.coalesce(F.col(f"_sy_{i}_{k}"), F.lit(0.0))
                + F.col(f"_n_{i}_{k}") * mx * my
            )
            den = F.col("_N") * F.col(f"_sx_{i}") * F.col("_sy")
            corr = F.when((den.isNull()) | (den == 0), F.lit(0.0)).otherwise(num / den)
            rows.append(F.struct(F.lit(c).alias("feature"), F.lit(k).alias("lag"), corr.alias("corr")))
    return sums.select(F.inline(F.array(*rows)))


def ccf_lag_scan(spark: SparkSession, base: str) -> DataFrame:
    """Cross-correlation of each channel with the next-hour target at lags 0..24 on train rows."""
    df = next_hour_target(spark, base).where(F.col(SPLIT) == "train")
    return ccf_scan(df, CORE_CHANNELS)


def top_lags(scan: DataFrame, k: int = 3) -> DataFrame:
    """Per feature the k rows of largest |corr|, ties to the larger lag; rank 1..k."""
    w = Window.partitionBy("feature").orderBy(F.abs("corr").desc(), F.col("lag").desc())
    ranked = scan.select("*", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select("feature", "rank", "lag", "corr")


def top_ccf_lags(spark: SparkSession, base: str) -> DataFrame:
    """The three strongest cross-correlation lags per channel."""
    return top_lags(ccf_lag_scan(spark, base))


# ---- whole feature sets --------------------------------------------------------------


def custom_columns(df: DataFrame, lag_entries: list[tuple[str, int]], channels: list[str] = CORE_CHANNELS) -> DataFrame:
    """The hand-made feature set wide, with nulls where a series has too few earlier rows; carries `target`."""
    require_channels(df, channels)
    df = reject_nulls(df, channels)
    w = _w()
    ids = [*IDS, TARGET]
    staged = fx.with_ewma(fx.with_streak_state(df, "Precipitation", w), channels, SERIES, TS)
    first = staged.select(
        *ids,
        *[F.col(c) for c in channels],
        *fx.change_features(channels, w),
        *[F.col(f"{c}_ewma") for c in channels],
        *fx.streak_features(w),
        *fx.cyclic_time(TS),
        *fx.lag_features(lag_entries, w),
    )
    day = frames.day_spread()
    whole = fx.with_frames(first, channels, SERIES, TS, 25, [frames.moments(fx.MOMENTS_BY_HOURS), day])
    return whole.select("*", *fx.diff_products(channels))


def custom_wide(df: DataFrame, lag_entries: list[tuple[str, int]], channels: list[str] = CORE_CHANNELS) -> DataFrame:
    """The hand-made feature set wide, warm-up rows removed; carries `target`."""
    wide = custom_columns(df, lag_entries, channels)
    return fx.complete_rows(wide, [c for c in wide.columns if c not in (*IDS, TARGET)])


def fitted_ccf_lags(targets: DataFrame) -> list[tuple[str, int]]:
    """Lag entries chosen on train rows: the top three cross-correlation lags of at least 1."""
    train = targets.where(F.col(SPLIT) == "train")
    chosen = top_lags(ccf_scan(train, CORE_CHANNELS)).where(F.col("lag") >= 1).select("feature", "lag")
    return collect_lag_entries(chosen)


def custom_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The complete hand-made feature set with fitted lags, long, warm-up rows removed."""
    targets = stored(next_hour_target(spark, base), "targets")
    wide = custom_wide(targets, fitted_ccf_lags(targets))
    return _long(wide, [*IDS, TARGET])


def memory_wide(df: DataFrame, channels: list[str] = CORE_CHANNELS) -> DataFrame:
    """The weather-memory feature set wide (408 features), warm-up rows removed; carries `target`."""
    require_channels(df, channels)
    w = _w()
    ids = [*IDS, TARGET]
    staged = fx.with_streak_state(df, "Precipitation", w)
    first = staged.select(
        *ids,
        *[F.col(c) for c in channels],
        *fx.fixed_lags_deltas(channels, w),
        *fx.rain_memory("Precipitation", w),
        *fx.physics_features(w),
        *fx.cyclic_time_v2(TS),
    )
    second = with_bank(first.select("*", fx.rain_balance()), channels)
    features = [c for c in second.columns if c not in ids]
    return fx.complete_rows(second, features)


def long_memory(df: DataFrame) -> DataFrame:
    return _long(memory_wide(df), [*IDS, TARGET])


def weather_memory_features(spark: SparkSession, base: str) -> DataFrame:
    """The complete weather-memory feature set, long, warm-up rows removed."""
    return long_memory(next_hour_target(spark, base))


def fixed_lags_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Fixed lags (1..48 rows) and 1, 3, 6-row changes of every channel."""
    df = next_hour_target(spark, base)
    return _long(df.select(*IDS, *fx.fixed_lags_deltas(CORE_CHANNELS, _w())))


def rolling_bank_v2(spark: SparkSession, base: str) -> DataFrame:
    """Rolling mean, std, min, max, range over five look-backs and distance from the mean."""
    return long_bank(next_hour_target(spark, base))


def rain_memory_v2(spark: SparkSession, base: str) -> DataFrame:
    """Rain state, streaks, recent sums, maxima and wet shares."""
    df = next_hour_target(spark, base)
    staged = fx.with_streak_state(df, "Precipitation", _w())
    first = staged.select(*IDS, *fx.rain_memory("Precipitation", _w()))
    return _long(first.select("*", fx.rain_balance()))


def physics_features_v2(spark: SparkSession, base: str) -> DataFrame:
    """Dew-point spread, humidity interactions, pressure tendencies and wind features."""
    df = next_hour_target(spark, base)
    return _long(df.select(*IDS, *fx.physics_features(_w())))


def write_feature_table(long_df: DataFrame, out_path: str) -> None:
    """Write a long feature table partitioned by split; a rerun overwrites it."""
    long_df.write.mode("overwrite").partitionBy(SPLIT).parquet(out_path)
