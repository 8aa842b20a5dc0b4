"""Late deliveries merged into the curated hourly table.

Per station and hour the late row with the greatest (delivered_at, record_index) wins,
whatever order the deliveries arrive in: the winner is a `max` of a struct, which is
associative and commutative, so one batch, several batches and repeated batches all
give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schema import CHANNELS, KEY, TS
from pluvio.session import stored
from pluvio.sources.readings import prepare_late

MERGED_COLUMNS = [KEY, TS, "record_index", "delivered_at", *CHANNELS]


def latest_deliveries(late: DataFrame) -> DataFrame:
    """One row per key: the delivery with the greatest delivered_at, then record_index."""
    payload = F.struct("delivered_at", "record_index", *CHANNELS)
    return late.groupBy(KEY, TS).agg(F.max(payload).alias("_w")).select(
        KEY, TS, F.col("_w.record_index").alias("record_index"), F.col("_w.delivered_at").alias("delivered_at"),
        *[F.col(f"_w.{c}").alias(c) for c in CHANNELS],
    )


def upsert(base: DataFrame, late_prepared: DataFrame) -> DataFrame:
    """One row per key: the greatest (delivered_at, record_index) over stored and late rows.

    Base rows that no delivery has changed have a NULL delivered_at, which any delivery
    beats. A stored delivery stays unless a later one arrives, so the order of batches
    does not matter.
    """
    if "delivered_at" not in base.columns:
        base = base.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
    version = F.struct("delivered_at", "record_index", *CHANNELS)
    stored_rows = base.select(KEY, TS, version.alias("_stored"))
    late_rows = latest_deliveries(late_prepared).select(KEY, TS, version.alias("_late"))
    newest = stored_rows.join(late_rows, [KEY, TS], "full").select(KEY, TS, F.greatest("_stored", "_late").alias("_w"))
    return newest.select(KEY, TS, *[F.col(f"_w.{c}").alias(c) for c in ("record_index", "delivered_at", *CHANNELS)])


def upsert_raw(base: DataFrame, raw_late: DataFrame) -> DataFrame:
    """Upsert raw late deliveries (extract schema) into curated rows."""
    return upsert(base, prepare_late(raw_late))


def merge_into_curated(spark: SparkSession, curated_path: str, late_prepared: DataFrame) -> None:
    """Merge late rows into the curated table at `curated_path`, in place.

    The table is read with the declared types: a station named 007 keeps its name, and
    partitions written before the first merge have a NULL delivered_at. Only the station
    partitions that receive late rows are rewritten (dynamic partition overwrite). The
    merged rows are first written to the shared checkpoint folder, so the table is never
    read and overwritten by one job. A rerun after a stop gives the same partitions.
    """
    late_prepared = late_prepared.select(*MERGED_COLUMNS)
    current = spark.read.schema(late_prepared.schema).parquet(curated_path)
    affected = current.join(late_prepared.select(KEY).distinct(), KEY, "left_semi")
    merged = stored(upsert(affected, late_prepared), "merged-readings")
    by_year = merged.repartition(KEY, F.year(TS))
    by_year.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(KEY).parquet(curated_path)
