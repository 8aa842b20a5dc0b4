import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from pluvio.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


def duck(base: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over views named after the Parquet tables in `base`."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{base}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def assert_frames_match(spark_df: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9):
    """Same columns, same rows after sorting by `keys`, doubles equal within tolerance."""
    assert list(spark_df.columns) == list(expected.columns)
    assert len(spark_df) == len(expected)
    a = spark_df.sort_values(keys).reset_index(drop=True)
    b = expected.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {x[~ok].head(3).tolist()} vs {y[~ok].head(3).tolist()}"
        else:
            assert (x.astype(str).to_numpy() == y.astype(str).to_numpy()).all(), c
