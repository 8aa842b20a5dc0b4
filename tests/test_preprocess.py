"""Preprocessing jobs against their reference SQL and against small hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, duck
from pluvio.operators import clean, grid, split
from pluvio.plans import preprocess as P
from pluvio.plans.sql import reference_sql

QUERIES = [
    ("ingest_hourly_readings", ["station_code", "Datetime"]),
    ("hourly_grid", ["station_code", "Datetime"]),
    ("time_interpolation", ["station_code", "Datetime"]),
    ("clean_hourly_series", ["station_code", "Datetime"]),
    ("load_station_latest", ["station_code", "Datetime"]),
    ("chronological_split", ["station_code", "Datetime"]),
    ("zscore_scaling", ["station_code", "channel"]),
    ("preprocess_station_splits", ["station_code", "Datetime"]),
    ("next_hour_target", ["station_code", "Datetime"]),
    ("persistence_baseline_metrics", ["station_code"]),
    ("curve_metrics", ["station_code"]),
    ("series_extent", ["station_code", "split"]),
    ("class_counts", ["station_code", "split", "Rain"]),
]


@pytest.mark.parametrize("name,keys", QUERIES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, keys):
    base = request.getfixturevalue(which)
    got = getattr(P, name)(spark, base).toPandas()
    expected = duck(base, reference_sql(name))
    assert_frames_match(got, expected, keys)


def _ts(h, m=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)


def test_interpolation_example(spark):
    rows = [("A", _ts(i), v) for i, v in enumerate([None, 1.0, None, None, 4.0, None])]
    df = spark.createDataFrame(rows, "station_code string, Datetime timestamp_ntz, x double")
    out = grid.interpolate_time(df, ["x"]).orderBy("Datetime").toPandas()["x"].tolist()
    assert out[0] != out[0] or out[0] is None
    assert out[1:] == [1.0, 2.0, 3.0, 4.0, 4.0]


def test_off_grid_rows_vanish(spark):
    rows = [("A", _ts(0, 10), 1.0), ("A", _ts(1), 2.0), ("A", _ts(2, 10), 3.0)]
    df = spark.createDataFrame(rows, "station_code string, Datetime timestamp_ntz, x double")
    out = grid.hourly_grid(df, ["x"]).orderBy("Datetime").toPandas()
    assert out["Datetime"].tolist() == [_ts(0, 10), _ts(1, 10), _ts(2, 10)]
    assert out["observed"].tolist() == [True, False, True]
    assert out["x"].iloc[1] != out["x"].iloc[1]


def test_latest_fraction_in_doubles(spark):
    df = spark.range(100).select(F.lit("A").alias("station_code"), F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("Datetime"))
    assert clean.latest_fraction(df, 0.29).count() == 28


def test_split_rounds_test_up(spark):
    df = spark.range(36776).select(F.lit("A").alias("station_code"), F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("Datetime"))
    counts = {r["split"]: r["count"] for r in split.chronological_split(df, 0.2).groupBy("split").count().collect()}
    assert counts == {"train": 29420, "test": 7356}


def test_target_never_crosses_split(spark):
    rows = [("A", _ts(i), "train" if i < 3 else "test", i % 2) for i in range(6)]
    df = spark.createDataFrame(rows, "station_code string, Datetime timestamp_ntz, split string, Rain int")
    out = split.next_step_target(df).orderBy("Datetime").toPandas()
    assert out["Datetime"].tolist() == [_ts(0), _ts(1), _ts(3), _ts(4)]
    assert out["target"].tolist() == [1, 0, 0, 1]
