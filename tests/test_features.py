"""Feature builders against brute-force pandas on small made-up series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pluvio.plans import features as FP
from pluvio.schema import CORE_CHANNELS

KEYS = ["station_code", "split"]


def _series(n=90, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for station in ("A", "B"):
        for split_name, offset in (("train", 0), ("test", n)):
            for i in range(n):
                rec = {
                    "station_code": station,
                    "split": split_name,
                    "Datetime": dt.datetime(2024, 3, 1) + dt.timedelta(hours=offset + i),
                    "target": int(rng.random() < 0.2),
                }
                for c in CORE_CHANNELS:
                    rec[c] = float(np.round(rng.normal(), 2))
                # odd rows: a constant stretch and rain runs
                if 10 <= i < 20:
                    rec["Pressure"] = 0.5
                rec["Precipitation"] = float(max(0.0, np.round(rng.normal() - 0.8, 1)))
                rows.append(rec)
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def frame(spark):
    pdf = _series()
    return pdf, spark.createDataFrame(pdf)


def _by_series(pdf):
    return pdf.sort_values(["station_code", "split", "Datetime"]).groupby(["station_code", "split"], sort=False)


def _wide(df, cols=None):
    out = df.toPandas().sort_values(["station_code", "split", "Datetime"]).reset_index(drop=True)
    return out if cols is None else out[cols]


def _expected(pdf, fn):
    parts = [fn(g.reset_index(drop=True)) for _, g in _by_series(pdf)]
    return pd.concat(parts, ignore_index=True)


def _close(a, b, tol=1e-9):
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    assert a.shape == b.shape
    assert np.allclose(a, b, rtol=tol, atol=tol, equal_nan=True), (a[:5], b[:5])


def test_feature_set_widths_and_warmup(frame):
    pdf, df = frame
    memory = FP.memory_wide(df)
    ids = ["station_code", "Datetime", "split", "target"]
    assert len([c for c in memory.columns if c not in ids]) == 408
    assert memory.count() == 4 * (90 - 48)
    custom = FP.custom_wide(df, [("Humidity", 3), ("Pressure", 30)])
    assert len([c for c in custom.columns if c not in ids]) == 208 + 2
    assert custom.count() == 4 * (90 - 30)


def test_custom_rejects_nulls(spark, frame):
    pdf, _ = frame
    bad = pdf.copy()
    bad.loc[5, "Humidity"] = np.nan
    df = spark.createDataFrame(bad).replace(float("nan"), None)
    with pytest.raises(Exception):
        FP.custom_wide(df, []).count()


def test_ccf_scan_matches_numpy(spark):
    rng = np.random.default_rng(0)
    n = 60
    x = rng.normal(size=n)
    y = (rng.random(n) < 0.3).astype(int)
    pdf = pd.DataFrame({
        "station_code": "A", "split": "train",
        "Datetime": [dt.datetime(2024, 1, 1) + dt.timedelta(hours=i) for i in range(n)], "x": x, "target": y,
    })
    out = FP.ccf_scan(spark.createDataFrame(pdf), ["x"], max_lag=5).orderBy("lag").toPandas()
    mx, my, sx, sy = x.mean(), y.mean(), x.std(), y.std()
    expected = [np.sum((x[k:] - mx) * (y[: n - k] - my)) / (n * sx * sy) for k in range(6)]
    _close(out["corr"], expected, 1e-9)


def test_rolling_moments_job_gives_frames_no_window_expressions(spark, small):
    # one window expression for each frame and moment takes milliseconds a row
    plan = FP.rolling_moments(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "skewness" not in plan and "kurtosis" not in plan
