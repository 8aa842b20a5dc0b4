"""Profiling jobs: per-station summaries, missing values, histograms, correlations, densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import profile as prof
from pluvio.operators.grid import outages
from pluvio.plans.preprocess import clean_hourly_series, clean_series, hourly_grid, ingest_hourly_readings
from pluvio.schema import CHANNELS, CORE_CHANNELS, KEY, RAIN
from pluvio.session import stored

G = [KEY]


def by_station(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows, brought together by station, so that a task holds the quantiles of few stations."""
    return ingest_hourly_readings(spark, base).repartition(KEY)


def stored_series(spark: SparkSession, base: str) -> DataFrame:
    """The clean series, stored for jobs that look at each value twice, and brought together by station."""
    return stored(clean_series(stored(ingest_hourly_readings(spark, base), "curated")), "clean-series").repartition(KEY)


def approx_channel_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 5th, 25th, 50th, 75th and 95th percentiles of every channel per station."""
    long = prof.to_long(by_station(spark, base), G, CHANNELS)
    return prof.approx_quantiles(long, G)


def channel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every channel per station."""
    long = prof.to_long(by_station(spark, base), G, CHANNELS)
    return prof.summary(long, G)


def missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per station and channel on the hourly grid."""
    long = prof.to_long(hourly_grid(spark, base), G, CHANNELS)
    return prof.missing(long, G)


def channel_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histogram of each channel per station over the clean series."""
    long = prof.to_long(stored_series(spark, base), G, CHANNELS)
    return prof.histogram(long, G)


def box_stats_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of each channel for rainy and dry hours per station."""
    long = prof.to_long(stored_series(spark, base), [KEY, RAIN], CHANNELS)
    out = prof.box_stats(long, [KEY, RAIN])
    return out.select(KEY, "channel", RAIN, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def target_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each channel with the same-hour rain flag per station, ranked."""
    return prof.correlation_with(clean_hourly_series(spark, base), G, CHANNELS, RAIN)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every channel pair per station."""
    return prof.correlation_pairs(by_station(spark, base), G, CHANNELS)


def collinear_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Channel pairs with |r| above 0.9 per station."""
    return prof.collinear(correlation_matrix(spark, base), G)


def class_density(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density curves of the nine channels for rainy and dry hours per station."""
    long = prof.to_long(clean_hourly_series(spark, base), [KEY, RAIN], CORE_CHANNELS)
    out = prof.class_density(long, [KEY, RAIN])
    return out.select(KEY, "channel", RAIN, "point", "x", "density")


def sensor_outages(spark: SparkSession, base: str) -> DataFrame:
    """Every gap of every sensor on the hourly grid, with its length and the values around it."""
    return outages(hourly_grid(spark, base), CHANNELS)
