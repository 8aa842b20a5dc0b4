"""Structured Streaming ingest of hourly readings and of late corrections.

Both streams keep their per-key state in Spark's state store: the readings stream keeps
the smallest and largest distinct raw row per (station_code, Datetime), which tells a
single version from a conflict whatever the batching; the corrections stream keeps the
delivery with the greatest (delivered_at, record_index). Both merges are associative
and commutative, so arrival order and batch boundaries do not change the final state.

Each micro-batch's changed keys are written by `foreachBatch` into a folder named by the
batch id, in overwrite mode: a batch replayed after a restart replaces its own output,
so nothing is lost or counted twice. The current table is the newest entry per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.schema import CHANNELS, KEY, RAW_LATE_SCHEMA, RAW_READINGS_SCHEMA, RAW_TO_CLEAN, TS
from pluvio.sources.readings import null_missing_code, observation_time
from pluvio.sources.upsert import MERGED_COLUMNS, upsert

STATE_CONF = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


# Every batch has a task for each partition of the state, however little it reads.
BATCH_BYTES = 2**30


def _source(spark: SparkSession, table: str, schema, files_per_batch: int | None) -> DataFrame:
    """The table at `table`, a single file or a folder of part files, as a stream.

    A batch takes `files_per_batch` files, or by default about `BATCH_BYTES` of them. A plain
    path must name a folder; a pattern that matches only this name takes both.
    """
    name = table.rstrip("/")
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*size).parquet(f"{name[:-1]}[{name[-1]}]")


def _log_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_batch")


def run_readings_stream(spark: SparkSession, table: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Stream raw readings from `table` until caught up; state changes go to `out_dir`.

    Another run with the same `out_dir` resumes after the last finished batch.
    """
    raw = _source(spark, table, RAW_READINGS_SCHEMA, files_per_batch)
    keyed = raw.select(F.col(KEY), observation_time().alias(TS), F.struct(*RAW_READINGS_SCHEMA.fieldNames()).alias("r"))
    good = keyed.where(F.col(TS).isNotNull())
    versions = good.groupBy(KEY, TS).agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    # Nearly all hours have a single version, which is written once.
    versions = versions.withColumn("hi", F.when(~F.col("lo").eqNullSafe(F.col("hi")), F.col("hi")))
    query = (
        versions.writeStream.outputMode("update")
        .foreachBatch(_log_writer(f"{out_dir}/versions"))
        .option("checkpointLocation", f"{out_dir}/_checkpoint/versions")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    bad = raw.where(observation_time().isNull())
    query = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/unparseable")
        .option("checkpointLocation", f"{out_dir}/_checkpoint/unparseable")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def curated_from_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curated table implied by the stream's state: keys with a single distinct row."""
    log = spark.read.parquet(f"{out_dir}/versions")
    single = F.col("hi").isNull() | F.col("lo").eqNullSafe(F.col("hi"))
    measures = [null_missing_code(f"lo.{raw}").alias(clean) for raw, clean in RAW_TO_CLEAN]
    # Only what the curated table holds is sorted to find the newest entries.
    entries = log.select(KEY, TS, F.col("lo.record_index").alias("record_index"), *measures, single.alias("_single"), "_batch")
    return _latest(entries, [KEY, TS]).where("_single").drop("_single")


def run_corrections_stream(spark: SparkSession, table: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Stream late deliveries until caught up, keeping the winning delivery per key.

    Another run with the same `out_dir` resumes after the last finished batch.
    """
    raw = _source(spark, table, RAW_LATE_SCHEMA, files_per_batch)
    prepared = raw.select(
        KEY, observation_time().alias(TS), "record_index", "delivered_at",
        *[null_missing_code(r).alias(c) for r, c in RAW_TO_CLEAN],
    ).where(F.col(TS).isNotNull())
    winners = prepared.groupBy(KEY, TS).agg(F.max(F.struct("delivered_at", "record_index", *CHANNELS)).alias("w"))
    query = (
        winners.writeStream.outputMode("update")
        .foreachBatch(_log_writer(f"{out_dir}/winners"))
        .option("checkpointLocation", f"{out_dir}/_checkpoint/winners")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def corrected_table(spark: SparkSession, base_curated: DataFrame, out_dir: str) -> DataFrame:
    """The curated table with the stream's winning deliveries applied."""
    state = _latest(spark.read.parquet(f"{out_dir}/winners"), [KEY, TS])
    late = state.select(
        KEY, TS, F.col("w.record_index").alias("record_index"), F.col("w.delivered_at").alias("delivered_at"),
        *[F.col(f"w.{c}").alias(c) for c in CHANNELS],
    )
    return upsert(base_curated, late).select(*MERGED_COLUMNS)


def ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store (state kept off-heap and checkpointed incrementally)."""
    for k, v in STATE_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass
