"""Exact medians of large groups, and rows that differ only in where their nulls are."""

import numpy as np
import pandas as pd

from pluvio.operators import scaling
from pluvio.schema import RAW_READINGS_SCHEMA
from pluvio.sources import readings


def test_medians_are_exact_without_a_group_in_one_task(spark):
    rng = np.random.default_rng(5)
    groups = {"even": rng.normal(size=40_000), "odd": rng.normal(size=30_001), "one": [3.0], "two": [1.0, 2.0],
              "four": [1.0, 2.0, 4.0, 8.0], "tied": [0.0] * 900 + [1.0] * 900, "few": [5.0, -1.0, 7.0]}
    pdf = pd.concat([pd.DataFrame({"feature": k, "value": v}) for k, v in groups.items()])
    found = scaling.fit_median(spark.createDataFrame(pdf).repartition(6))
    assert {r["feature"]: r["med"] for r in found.collect()} == {k: np.median(v) for k, v in groups.items()}
    # values, unlike counts, never gather by group
    assert "median(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_versions_that_swap_a_null_are_a_conflict_and_copies_are_not(spark):
    # made up for the test: one hour with copies, one with two versions of the same record
    def row(hour, number, pressure, dew):
        known = {"record_index": number, "obs_date": "2024-01-01", "obs_time": hour, "station_code": "A",
                 "pressao_atm_estacao_horaria_mb": pressure, "temperatura_ponto_orvalho_c": dew}
        return tuple(known.get(f) for f in RAW_READINGS_SCHEMA.fieldNames())

    rows = [row("01:00", 1, 5.0, None), row("01:00", 1, 5.0, None), row("02:00", 2, 5.0, None), row("02:00", 2, None, 5.0)]
    raw = spark.createDataFrame(rows, RAW_READINGS_SCHEMA)
    curated = readings.ingest_readings(raw)
    assert [(r["record_index"], r["Pressure"], r["Dew_Point"]) for r in curated.collect()] == [(1, 5.0, None)]
    assert readings.quarantine_readings(raw).count() == 2
    # rows are told apart by numbers, so groups are hashed and never sorted
    assert "SortAggregate" not in curated._jdf.queryExecution().executedPlan().toString()
