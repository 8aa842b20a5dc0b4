"""Jobs over the history of comparison runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import results as res
from pluvio.plans.common import read_table
from pluvio.schema import RESULT_HISTORY_SCHEMA


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "result_history", RESULT_HISTORY_SCHEMA)


def complete_result_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every feature set of a run with every model, 0 for missing metrics."""
    return res.complete_grid(_history(spark, base))


def best_model_by_metric(spark: SparkSession, base: str) -> DataFrame:
    """The best model for each metric within each run and feature set."""
    return res.best_by_metric(_history(spark, base))


def timing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fit-and-score times per feature set with the slowest model."""
    return res.timing(_history(spark, base))
