"""Leaderboard tables of past comparison runs: completion, best models, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.schema import RESULT_METRICS

def complete_grid(results: DataFrame) -> DataFrame:
    """Every (run, feature set present in the run) gets every model; missing metrics are 0."""
    rows = results.dropDuplicates()
    names = rows.select(F.collect_set("model"))
    metrics = [*RESULT_METRICS, "time_s"]
    runs = rows.groupBy("run_id").agg(F.min("run_at").alias("run_at"), F.min("station_code").alias("station_code"))
    sets = rows.select("run_id", "feature_set").distinct()
    grid = sets.select("run_id", "feature_set", F.explode(names.scalar()).alias("model"))
    filled = grid.join(rows.select("run_id", "feature_set", "model", *metrics), ["run_id", "feature_set", "model"], "left")
    return filled.join(runs, "run_id").select(
        "run_id", "run_at", "station_code", "feature_set", "model",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in metrics],
    )


def best_by_metric(results: DataFrame) -> DataFrame:
    """Per run, feature set and metric: the best model (highest; lowest for time_s), ties by name."""
    rows = results.dropDuplicates()
    long = rows.unpivot(["run_id", "feature_set", "model"], [*RESULT_METRICS, "time_s"], "metric", "value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    key = F.when(F.col("metric") == "time_s", F.col("value")).otherwise(-F.col("value"))
    best = long.groupBy("run_id", "feature_set", "metric").agg(F.min(F.struct(key.alias("k"), F.col("model"), F.col("value"))).alias("_b"))
    return best.select("run_id", "feature_set", "metric", F.col("_b.model").alias("model"), F.col("_b.value").alias("value"))


def timing(results: DataFrame) -> DataFrame:
    """Per feature set: rows, total, mean and max seconds, and the slowest model."""
    rows = results.dropDuplicates()
    return rows.groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("time_s").alias("total_seconds"),
        F.avg("time_s").alias("mean_seconds"),
        F.max("time_s").alias("max_seconds"),
        F.min(F.struct((-F.col("time_s")).alias("k"), F.col("model"))).alias("_s"),
    ).select("feature_set", "rows", "total_seconds", "mean_seconds", "max_seconds", F.col("_s.model").alias("slowest_model"))
