"""Window-bank jobs: 12-hour sliding windows and calculator families over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import windows as win
from pluvio.operators.significance import significant_features
from pluvio.plans.preprocess import preprocess_station_splits
from pluvio.schema import CORE_CHANNELS, KEY, RAIN, SPLIT, TS
from pluvio.session import stored

WINDOW_IDS = [KEY, "window_start"]


def windows_of(processed: DataFrame, size: int = 12) -> DataFrame:
    return win.sliding_windows(processed, CORE_CHANNELS, RAIN, [KEY, SPLIT], TS, size)


def sliding_windows(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping 12-hour windows per station and split, labelled by the following hour."""
    w = windows_of(preprocess_station_splits(spark, base))
    return w.select(KEY, SPLIT, "window_start", "label_time", "label", *CORE_CHANNELS)


def _family(spark: SparkSession, base: str, family: str) -> DataFrame:
    w = windows_of(preprocess_station_splits(spark, base))
    return win.window_features(w, WINDOW_IDS, CORE_CHANNELS, family)


def window_order_stats(spark: SparkSession, base: str) -> DataFrame:
    """Moments and order statistics of each channel per window."""
    return _family(spark, base, "order")


def window_change_stats(spark: SparkSession, base: str) -> DataFrame:
    """Change statistics of each channel per window."""
    return _family(spark, base, "change")


def window_count_stats(spark: SparkSession, base: str) -> DataFrame:
    """Counts, runs, crossings and peaks of each channel per window."""
    return _family(spark, base, "count")


def window_location_stats(spark: SparkSession, base: str) -> DataFrame:
    """Positions of extremes and of half the absolute mass per window."""
    return _family(spark, base, "location")


def window_repeat_stats(spark: SparkSession, base: str) -> DataFrame:
    """Repeated values of each channel per window."""
    return _family(spark, base, "repeat")


def window_serial_stats(spark: SparkSession, base: str) -> DataFrame:
    """Autocorrelation, partial autocorrelation, nonlinearity and trends per window."""
    return _family(spark, base, "serial")


def window_spectrum_stats(spark: SparkSession, base: str) -> DataFrame:
    """Fourier and wavelet coefficients and spectral densities per window."""
    return _family(spark, base, "spectrum")


def window_entropy_stats(spark: SparkSession, base: str) -> DataFrame:
    """Entropies of values and orders, and compression complexity per window."""
    return _family(spark, base, "entropy")


def window_model_fits(spark: SparkSession, base: str) -> DataFrame:
    """Autoregression, unit-root statistics and drift fits per window."""
    return _family(spark, base, "fits")


def window_quantile_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles, changes between quantiles, energy by segment and symmetry per window."""
    return _family(spark, base, "quantile")


def statistical_bank_features(spark: SparkSession, base: str) -> DataFrame:
    """The statistical-domain bank of each channel per window."""
    return _family(spark, base, "statistical")


def temporal_bank_features(spark: SparkSession, base: str) -> DataFrame:
    """The temporal-domain bank of each channel per window."""
    return _family(spark, base, "temporal")


COMPREHENSIVE = ["order", "change", "count", "location", "repeat", "serial", "spectrum", "entropy", "fits", "quantile"]


def _comprehensive(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """All comprehensive features of every window, stored, with missing and infinite values as 0."""
    windows = windows_of(preprocess_station_splits(spark, base))
    vectors, names = win.window_vectors(windows, [KEY, SPLIT, "window_start", "label"], CORE_CHANNELS, COMPREHENSIVE)
    return stored(vectors, "window-vectors"), names


def significance_filter(spark: SparkSession, base: str) -> DataFrame:
    """Which window features are related to the label on train windows (false discoveries at most 5 %)."""
    vectors, names = _comprehensive(spark, base)
    return significant_features(vectors.where(F.col(SPLIT) == "train"), names, "label", "values")


def comprehensive_bank_features(spark: SparkSession, base: str) -> DataFrame:
    """The significant features of every window, in one array whose metadata names them in order."""
    vectors, names = _comprehensive(spark, base)
    tests = significant_features(vectors.where(F.col(SPLIT) == "train"), names, "label", "values")
    places = sorted(r["place"] for r in tests.where("kept").select("place").collect())
    named = F.col("values").alias("values", metadata={"names": [names[p] for p in places]})
    return win.with_places(vectors, "values", places).select(KEY, SPLIT, "window_start", "label", named)
