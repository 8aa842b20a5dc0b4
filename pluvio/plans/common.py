"""Shared helpers for the jobs: reading input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pluvio.schema import table_path
from pluvio.session import apply_job_conf


def read_table(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame:
    """Apply the job settings and scan table `name` under `base` with `schema`."""
    apply_job_conf(spark)
    return spark.read.schema(schema).parquet(table_path(base, name))
