import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.functions.window_calcs import _mean
from pluvio.plans.preprocess import read_processed
from pluvio.sources.csv_extract import split_fields


def test_mean_of_equal_values_is_exact(spark):
    rows = spark.createDataFrame([([0.1] * 12,), ([1.0, 2.0],), ([1.0, None],)], "a array<double>")
    assert [r[0] for r in rows.select(_mean(F.col("a"))).collect()] == [0.1, 1.5, None]


def test_long_quoted_field_stays_whole(spark):
    line = '"' + "x" * 1_200_000 + '",b'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert [len(f) for f in fields] == [1_200_000, 1]


def test_column_missing_from_one_part_is_an_error(spark, tmp_path):
    from pluvio.plans.preprocess import PROCESSED_SCHEMA

    whole = spark.createDataFrame([], PROCESSED_SCHEMA).drop("split")
    whole.write.parquet(f"{tmp_path}/split=train")
    whole.drop(whole.columns[-1]).write.parquet(f"{tmp_path}/split=test")
    with pytest.raises(ValueError, match="test part"):
        read_processed(spark, str(tmp_path))
