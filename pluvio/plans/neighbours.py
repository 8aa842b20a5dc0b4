"""Nearest train hours of every test hour, pooled over all stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.neighbours import nearest_neighbours as knn_search
from pluvio.plans.preprocess import next_hour_target
from pluvio.schema import CORE_CHANNELS, KEY, SPLIT, TARGET, TS
from pluvio.session import stored

NEIGHBOURS = 5


def _search(targets: DataFrame, k: int, query_payload: list[str]) -> DataFrame:
    test = targets.where(F.col(SPLIT) == "test")
    train = targets.where(F.col(SPLIT) == "train")
    return knn_search(
        test, train, [KEY, TS], [KEY, TS], CORE_CHANNELS, k=k, payload=[TARGET], query_payload=query_payload
    )


def neighbour_table(targets: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each test row, its `k` nearest train rows on the nine channels, with their targets."""
    return _search(targets, k, []).select(
        KEY, TS, "rank", F.col(f"nb_{KEY}").alias("nb_station_code"), F.col(f"nb_{TS}").alias("nb_Datetime"),
        "distance", F.col(f"nb_{TARGET}").cast("int").alias("nb_target"),
    )


def neighbour_vote(targets: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Rain predicted by the share of rainy hours among each test row's `k` nearest train hours.

    The vote is a partial aggregate over the neighbour rows, which are already
    partitioned by the test row's keys, so it adds no shuffle.
    """
    found = _search(targets, k, [TARGET])
    votes = found.groupBy(KEY, TS, TARGET).agg(F.avg(F.col(f"nb_{TARGET}").cast("double")).alias("score"))
    return votes.select(
        KEY, TS, F.col(TARGET).cast("int").alias("label"),
        (F.col("score") > 0.5).cast("int").alias("prediction"), "score",
    )


def nearest_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Five nearest train hours of every test hour across all stations (Euclidean, nine channels)."""
    return neighbour_table(stored(next_hour_target(spark, base), "targets"))


def knn_rain(spark: SparkSession, base: str) -> DataFrame:
    """Next-hour rain by a vote of the five nearest train hours of each test hour."""
    return neighbour_vote(stored(next_hour_target(spark, base), "targets"))
