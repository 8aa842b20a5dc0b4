"""Forecasts from a stored model, backtests without a look ahead, and the complete result grid. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pluvio.operators.results import complete_grid
from pluvio.schema import  RESULT_HISTORY_SCHEMA


def _periods(seed, n=300, last_shift=0.0):
    rng = random.Random(seed)
    rows = []
    for period in range(4):
        for _ in range(n):
            x = rng.random()
            label = int(x + 0.3 * rng.random() > 0.8)
            rows.append((period, x + (last_shift if period == 3 else 0), rng.random(), 0 if period == 0 else label, int(rng.random() > 0.5)))
    return rows


def test_result_grid_takes_any_number_of_models(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(run, at, "A", "Custom", f"M{m}", *([0.5] * 8), 1.0) for run in (1, 2) for m in range(run - 1, 1500, run)]
    table = spark.createDataFrame(rows, RESULT_HISTORY_SCHEMA)
    got = complete_grid(table).groupBy("run_id").agg(F.count("*").alias("n"), F.count_if(F.col("mcc") == 0).alias("zeros")).collect()
    assert {tuple(r) for r in got} == {(1, 1500, 0), (2, 1500, 750)}
