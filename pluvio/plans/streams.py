"""Streaming jobs: readings ingest and late corrections, run until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.plans.preprocess import ingest_hourly_readings
from pluvio.schema import table_path
from pluvio.session import apply_job_conf, scratch_dir
from pluvio.streaming import ingest as stream


def stream_readings_ingest(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Ingest the readings as a stream; the final table equals the batch ingest.

    `state` names a lasting folder for the job's progress and output. A later run with the
    same folder resumes there; without one, every run starts anew.
    """
    apply_job_conf(spark)
    stream.ensure_state_store(spark)
    state = state or scratch_dir(spark, "readings-stream")
    stream.run_readings_stream(spark, table_path(base, "hourly_readings"), state)
    return stream.curated_from_stream(spark, state)


def stream_late_corrections(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Apply late deliveries as a stream of corrections; the final table equals the batch upsert.

    `state` works as in `stream_readings_ingest`.
    """
    apply_job_conf(spark)
    stream.ensure_state_store(spark)
    state = state or scratch_dir(spark, "corrections-stream")
    stream.run_corrections_stream(spark, table_path(base, "late_readings"), state)
    return stream.corrected_table(spark, ingest_hourly_readings(spark, base), state)
