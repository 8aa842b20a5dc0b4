"""Balancing, window banks, significance tests, the leaderboard and dirty extracts, against plain computations.

All rows are made up for the tests.
"""

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest
from pluvio.operators.grid import outages
from pluvio.plans.ingest import series_changes
from pluvio.schema import CHANNELS, RAW_READINGS_SCHEMA
from pluvio.sources.csv_extract import parse_lines


@pytest.fixture(scope="module")
def classes(spark):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(800, 3)), rng.random(800) < 0.15
    x[y] += 1
    rows = [(*map(float, r), int(label)) for r, label in zip(x, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, target int"), x, y


WINDOWS = np.vstack([np.random.default_rng(1).normal(size=(5, 12)), np.full((1, 12), 2.5), np.zeros((1, 12)), np.arange(12.0)[None] % 3])


def test_outages(spark):
    start = dt.datetime(2024, 1, 1)
    values = [None, 1.0, None, None, 4.0, 5.0, None]
    rows = [("s", start + dt.timedelta(hours=k), v, None) for k, v in enumerate(values)]
    grid = spark.createDataFrame(rows, "station_code string, Datetime timestamp_ntz, P double, Q double")
    found = {(r["channel"], r["first_hour"].hour): (r["last_hour"].hour, r["hours"], r["value_before"], r["value_after"]) for r in outages(grid, ["P", "Q"]).collect()}
    assert found == {("P", 0): (0, 1, None, 1.0), ("P", 2): (3, 2, 1.0, 4.0), ("P", 6): (6, 1, 5.0, None), ("Q", 0): (6, 7, None, None)}


def test_series_changes(spark):
    hours = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    schema = "station_code string, Datetime timestamp_ntz, Rain int, " + ", ".join(f"{c} double" for c in CHANNELS)

    def series(rows):
        return spark.createDataFrame([("s", hours[h], int(v > 0), *[v] * len(CHANNELS)) for h, v in rows], schema)

    found = series_changes(series([(0, 1.0), (1, 0.0), (2, 2.0)]), series([(1, 3.0), (2, 2.0 + 1e-12), (3, 0.0)])).collect()
    found = {r["Datetime"].hour: (r["change"], len(r["changed_channels"]), r["rain_before"], r["rain_after"]) for r in found}
    assert found == {0: ("removed", 0, 1, None), 1: ("changed", 17, 0, 1), 3: ("added", 0, None, 0)}


def test_dirty_extract_lines(spark):
    names = RAW_READINGS_SCHEMA.fieldNames()
    good = {"record_index": "7", "obs_date": "2024-05-01", "obs_time": "13:00", "station_code": "S1", "station": '"A, ""B"""'}

    def line(**changed):
        return ",".join((good | changed).get(n, "-9999") for n in names)

    header = ",".join(names)
    files = {
        "a": [header, line(), line() + "\r", "", header, line()[:40], line(umidade_relativa_ar_horaria_pct='"12,5"'), line(record_index="x"), line(station='"open')],
        "b": [line(), line()],
    }
    rows = [(f, k + 1, text) for f, lines in files.items() for k, text in enumerate(lines)]
    parsed, bad = parse_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert sorted((r["file_name"], r["line_no"], r["station_code"], r["Pressure"]) for r in parsed.collect()) == [("a", 2, "S1", None), ("a", 3, "S1", None)]
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert reasons == {
        ("a", 6): "field_count", ("a", 7): "measure_not_decimal", ("a", 8): "record_index", ("a", 9): "field_count",
        ("b", 1): "no_header", ("b", 2): "no_header",
    }
