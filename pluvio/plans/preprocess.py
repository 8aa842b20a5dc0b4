"""Preprocessing jobs: raw extract to gap-free, split, scaled hourly series.

Every function takes the Spark session and the folder holding the input tables and
returns a DataFrame. Rows that several later steps read are stored once, so the raw
extract is read and cleaned a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.metrics import confusion_counts, confusion_metrics, curves_from_counts, score_counts
from pluvio.operators import clean as clean_ops
from pluvio.operators import grid as grid_ops
from pluvio.operators import scaling, split
from pluvio.schema import CHANNELS, CORE_CHANNELS, KEY, PROCESSED_SCHEMA, RAIN, SCALED_CHANNELS, SPLIT, TARGET, TS
from pluvio.plans.common import read_table
from pluvio.schema import RAW_READINGS_SCHEMA
from pluvio.session import stored
from pluvio.sources import readings as readings_src


def ingest_hourly_readings(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows: clean names, -9999 nulled, Datetime built, repeats merged, conflicts held back."""
    return readings_src.ingest_readings(read_table(spark, base, "hourly_readings", RAW_READINGS_SCHEMA))


def hourly_grid(spark: SparkSession, base: str) -> DataFrame:
    """Each station on a regular hourly grid anchored at its first observation."""
    return grid_ops.hourly_grid(ingest_hourly_readings(spark, base))


def time_interpolation(spark: SparkSession, base: str) -> DataFrame:
    """Gridded channels with gaps filled linearly in time."""
    return grid_ops.interpolate_time(hourly_grid(spark, base))


def clean_series(curated: DataFrame, keys: list[str] = [KEY]) -> DataFrame:
    """Grid, interpolate, drop incomplete rows, flag rain and drop the last row of each series."""
    complete = grid_ops.interpolate_time(grid_ops.hourly_grid(curated, keys=keys), keys=keys, complete_only=True)
    return clean_ops.finish_series(complete.drop("observed"), keys)


def clean_hourly_series(spark: SparkSession, base: str) -> DataFrame:
    """Each station's whole history as a gap-free hourly series with a same-hour rain flag."""
    return clean_series(ingest_hourly_readings(spark, base))


def load_station_latest(spark: SparkSession, base: str, fraction: float = 0.2, stations: list[str] | None = None) -> DataFrame:
    """Each selected station's newest `fraction` of observed rows."""
    curated = ingest_hourly_readings(spark, base)
    if stations is not None:
        curated = curated.where(F.col(KEY).isin(list(stations)))
    return clean_ops.latest_fraction(stored(curated, "curated"), fraction)


def chronological_split(spark: SparkSession, base: str, test_size: float = 0.2) -> DataFrame:
    """Station, hour and split of the whole cleaned history."""
    return split.chronological_split(clean_hourly_series(spark, base), test_size).select(KEY, TS, SPLIT)


def split_unscaled(curated: DataFrame, fraction: float = 0.2, test_size: float = 0.2) -> DataFrame:
    """Newest rows, cleaned, reduced to the nine channels and split, before scaling."""
    if fraction < 1:
        # Stored, as rows are counted before the newest ones are taken.
        curated = stored(curated, "curated")
    cleaned = clean_series(clean_ops.latest_fraction(curated, fraction))
    reduced = cleaned.select(KEY, TS, *CORE_CHANNELS, RAIN)
    return split.chronological_split(reduced, test_size)


def zscore_stats(unscaled: DataFrame) -> DataFrame:
    train = unscaled.where(F.col(SPLIT) == "train")
    return scaling.fit_zscore(train, SCALED_CHANNELS)


def zscore_scaling(spark: SparkSession, base: str, fraction: float = 0.2, test_size: float = 0.2) -> DataFrame:
    """Per-station train statistics of the eight scaled channels."""
    return zscore_stats(split_unscaled(ingest_hourly_readings(spark, base), fraction, test_size))


def preprocess(curated: DataFrame, fraction: float = 0.2, test_size: float = 0.2, stations: list[str] | None = None) -> DataFrame:
    """The whole preprocessing of curated rows into scaled train and test series."""
    if stations is not None:
        curated = curated.where(F.col(KEY).isin(list(stations)))
    # Stored, as rows are read to fit their scale and again to apply it.
    unscaled = stored(split_unscaled(curated, fraction, test_size), "unscaled")
    scaled = scaling.apply_zscore(unscaled, zscore_stats(unscaled), SCALED_CHANNELS)
    return scaled.select(*PROCESSED_SCHEMA.fieldNames())


def preprocess_station_splits(spark: SparkSession, base: str, fraction: float = 0.2, test_size: float = 0.2) -> DataFrame:
    """Newest rows per station, gridded, interpolated, flagged, split and z-scored on train."""
    return preprocess(ingest_hourly_readings(spark, base), fraction, test_size)


def write_splits(df: DataFrame, out_path: str) -> None:
    """Write the processed table partitioned by split; a rerun overwrites it."""
    df.write.mode("overwrite").partitionBy(SPLIT).parquet(out_path)


def extent(df: DataFrame) -> DataFrame:
    """Rows and first and last hour per station and split, plus split 'all'."""
    per_split = df.groupBy(KEY, SPLIT).agg(
        F.count(F.lit(1)).alias("rows"), F.min(TS).alias("first_hour"), F.max(TS).alias("last_hour")
    )
    overall = per_split.groupBy(KEY).agg(
        F.lit("all").alias(SPLIT),
        F.sum("rows").alias("rows"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
    )
    return per_split.unionByName(overall)


def series_extent(spark: SparkSession, base: str) -> DataFrame:
    """Rows and time span per station and split of the preprocessed series."""
    return extent(preprocess_station_splits(spark, base))


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rainy and dry hours per station and split, with their share."""
    df = preprocess_station_splits(spark, base)
    per = df.groupBy(KEY, SPLIT, RAIN).agg(F.count(F.lit(1)).alias("rows"))
    both = per.unionByName(per.groupBy(KEY, RAIN).agg(F.lit("all").alias(SPLIT), F.sum("rows").alias("rows")))
    from pyspark.sql import Window

    total = F.sum("rows").over(Window.partitionBy(KEY, SPLIT))
    return both.select(KEY, SPLIT, RAIN, "rows", (F.col("rows") / total).alias("share"))


def with_target(processed: DataFrame) -> DataFrame:
    """Next hour's rain flag as `target` within each station and split."""
    return split.next_step_target(processed, RAIN, TARGET, [KEY, SPLIT], TS)


def next_hour_target(spark: SparkSession, base: str) -> DataFrame:
    """Preprocessed rows with the next hour's rain flag; the last row of each series dropped."""
    return with_target(preprocess_station_splits(spark, base))


def _with_all(per_station: DataFrame, pooled: DataFrame) -> DataFrame:
    return per_station.unionByName(pooled.withColumn(KEY, F.lit("ALL")))


def persistence_metrics(targets: DataFrame) -> DataFrame:
    """'Raining now' as the forecast of next-hour rain, scored per station and pooled."""
    test = targets.where(F.col(SPLIT) == "test")
    counts = test.groupBy(KEY).agg(*confusion_counts(TARGET, RAIN))
    pooled = counts.agg(*[F.sum(c).alias(c) for c in ("n", "tp", "fp", "tn", "fn")])
    both = _with_all(counts, pooled)
    return both.select(KEY, "n", "tp", "fp", "tn", "fn", *confusion_metrics())


def persistence_baseline_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per station, how well 'it is raining now' predicts rain in the next hour on test rows."""
    return persistence_metrics(next_hour_target(spark, base))


def humidity_curves(targets: DataFrame, score: str = "Humidity") -> DataFrame:
    """ROC-AUC and average precision of `score` for the next-hour target, per station and pooled."""
    test = targets.where(F.col(SPLIT) == "test")
    counts = score_counts(test, [KEY], TARGET, score)
    pooled = counts.groupBy(score).agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    return curves_from_counts(_with_all(counts, pooled), [KEY], score)


def curve_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Current humidity as a score for next-hour rain: ROC-AUC and average precision."""
    return humidity_curves(next_hour_target(spark, base))


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the written train and test table with its declared schema.

    A missing split part or a missing column is an error, not an empty result.
    """
    import os

    for part in ("train", "test"):
        part_path = f"{path.rstrip('/')}/{SPLIT}={part}"
        if "://" not in path and not os.path.isdir(part_path):
            raise FileNotFoundError(f"processed table has no {part} part at {part_path}")
    data_schema = PROCESSED_SCHEMA
    df = spark.read.schema(data_schema).option("basePath", path).parquet(
        f"{path.rstrip('/')}/{SPLIT}=train", f"{path.rstrip('/')}/{SPLIT}=test"
    )
    for part in ("train", "test"):
        file_columns = set(spark.read.parquet(f"{path.rstrip('/')}/{SPLIT}={part}").columns)
        missing = [c for c in data_schema.fieldNames() if c not in file_columns and c != SPLIT]
        if missing:
            raise ValueError(f"the {part} part of the processed table lacks columns {missing}")
    return df.select(*data_schema.fieldNames())


def load_processed_splits(spark: SparkSession, base: str) -> DataFrame:
    """Preprocess, write the split table to the shared checkpoint folder, and read it back."""
    from pluvio.session import scratch_dir

    out = scratch_dir(spark, "processed")
    write_splits(preprocess_station_splits(spark, base), out)
    return read_processed(spark, out)


CLEAN_COLUMNS = [KEY, TS, *CHANNELS, RAIN]
