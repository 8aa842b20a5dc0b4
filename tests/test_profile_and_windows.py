"""Correlations, densities and window statistics against plain computations, on made-up values."""

import numpy as np
import pandas as pd
import pytest
from pluvio.operators.profile import class_density, correlation_pairs


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    df = pd.DataFrame(rng.normal(1000, 2, size=(400, 3)), columns=["a", "b", "c"])
    df["b"] += df["a"]
    df["g"] = np.where(np.arange(400) % 3 == 0, "x", "y")
    df.loc[::7, "a"] = np.nan
    df.loc[df.g == "x", "c"] = 0.1
    return df


def _rows(df):
    return [tuple(None if v != v else v for v in row) for row in df[["g", "a", "b", "c"]].itertuples(index=False)]


def test_correlations_over_rows_with_both_values(spark, values):
    df = spark.createDataFrame(_rows(values), "g string, a double, b double, c double").repartition(5)
    got = {(r["g"], r["a"], r["b"]): (r["n"], r["r"]) for r in correlation_pairs(df, ["g"], ["a", "b", "c"]).collect()}
    assert len(got) == 6
    for (g, a, b), (n, r) in got.items():
        both = values[values.g == g][[a, b]].dropna()
        assert n == len(both)
        assert r is None if g == "x" and b == "c" else r == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-11)


def test_density_sums_kernels_without_a_row_for_each_point(spark, values):
    x = values["b"].to_numpy()
    df = spark.createDataFrame([("s", "b", float(v)) for v in x], "g string, channel string, x double").repartition(3)
    density = class_density(df, ["g"])
    got = density.toPandas().sort_values("point")
    bw = x.std(ddof=1) * len(x) ** -0.2
    at = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 200)
    expected = np.exp(-(((at[:, None] - x) / bw) ** 2) / 2).mean(axis=1) / (bw * np.sqrt(2 * np.pi))
    assert np.allclose(got["x"], at) and np.allclose(got["density"], expected, rtol=1e-9)
