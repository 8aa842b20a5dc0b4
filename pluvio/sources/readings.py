"""Raw hourly readings: read with a fixed schema, clean, de-duplicate and quarantine.

The curated table has one row per station and hour. Exact repeats of a raw record
count once; an hour that still has two different versions is ambiguous, so all of its
versions go to the quarantine instead of the curated table.

Conflicts are found with one partially aggregated shuffle on (station_code, Datetime):
the smallest and largest record number and hash of the raw rows per key are equal when the
key has a single distinct row. Copies are merged map-side, so a key with millions of repeats
costs no more than one with two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schema import (
    CHANNELS,
    KEY,
    MISSING_CODE,
    RAW_LATE_SCHEMA,
    RAW_READINGS_SCHEMA,
    RAW_TO_CLEAN,
    TS,
)

_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw extract with its declared schema (no inference)."""
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(path)


def read_raw_late(spark: SparkSession, path: str) -> DataFrame:
    """Scan the late-delivery extract with its declared schema."""
    return spark.read.schema(RAW_LATE_SCHEMA).parquet(path)


def observation_time(date_col: str = "obs_date", time_col: str = "obs_time") -> Column:
    """`yyyy-MM-dd` plus `HH:mm` as a naive timestamp; NULL when either does not parse.

    Built from its parts so that the session time zone cannot shift or drop an hour.
    """
    d = F.try_to_date(F.col(date_col), "yyyy-MM-dd")
    t = F.col(time_col)
    ok = t.rlike(_TIME_PATTERN)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"), F.lit(0),
        ),
    )


def null_missing_code(column: str) -> Column:
    """The logger's missing code becomes NULL; every other value passes unchanged."""
    c = F.col(column)
    return F.when(c == F.lit(MISSING_CODE), F.lit(None).cast("double")).otherwise(c)


def clean_measures() -> list[Column]:
    """The 17 measures under their clean names with the missing code nulled."""
    return [null_missing_code(raw).alias(clean) for raw, clean in RAW_TO_CLEAN]


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row that also tells where its NULLs are."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _resolve_versions(raw: DataFrame) -> DataFrame:
    """Per (station_code, Datetime): whether there is a single distinct raw row, and its values.

    Only numbers are kept of a row, so groups are hashed, not sorted, and measures that a job
    doesn't use aren't shuffled.
    """
    measures = [name for name, _ in RAW_TO_CLEAN]
    keyed = raw.select(KEY, observation_time().alias(TS), "record_index", row_hash(raw.columns).alias("_hash"), *measures)
    ends = [f(c).alias(f"{end}{c}") for c in ("record_index", "_hash") for end, f in (("lo_", F.min), ("hi_", F.max))]
    same = F.col("lo_record_index").eqNullSafe(F.col("hi_record_index")) & (F.col("lo__hash") == F.col("hi__hash"))
    return (
        keyed.where(F.col(TS).isNotNull())
        .groupBy(KEY, TS)
        .agg(*ends, *[F.max(m).alias(m) for m in measures])
        .select(KEY, TS, same.alias("single"), F.col("lo_record_index").alias("record_index"), *measures)
    )


def ingest_readings(raw: DataFrame) -> DataFrame:
    """Curated rows: one per station and hour that has exactly one distinct raw row."""
    return _resolve_versions(raw).where("single").select(KEY, TS, "record_index", *clean_measures())


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Distinct raw rows kept out of the curated table, with the reason.

    `conflicting_versions`: the hour has two or more different raw rows.
    `unparseable_time`: obs_date or obs_time does not parse.
    """
    distinct_raw = raw.dropDuplicates()
    with_time = distinct_raw.withColumn(TS, observation_time())
    bad_time = with_time.where(F.col(TS).isNull()).withColumn("reason", F.lit("unparseable_time"))
    conflicts = _resolve_versions(raw).where(~F.col("single")).select(KEY, TS)
    conflicting = with_time.join(conflicts, [KEY, TS], "left_semi").withColumn(
        "reason", F.lit("conflicting_versions")
    )
    return bad_time.unionByName(conflicting)


def ingest_hourly_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw extract at `path` and return the curated hourly rows."""
    return ingest_readings(read_raw_readings(spark, path))


def write_curated(df: DataFrame, out_path: str) -> None:
    """Write the curated table partitioned by station.

    Overwrite mode with the file commit protocol: a rerun after a stop replaces the
    whole output, so no row can appear twice.
    """
    df.write.mode("overwrite").partitionBy(KEY).parquet(out_path)


def write_quarantine(df: DataFrame, out_path: str) -> None:
    """Write the quarantined raw rows with their reason."""
    df.write.mode("overwrite").partitionBy("reason").parquet(out_path)


def prepare_late(raw_late: DataFrame) -> DataFrame:
    """Late deliveries in the curated shape plus `delivered_at`; exact repeats count once."""
    late = raw_late.dropDuplicates()
    return late.select(
        KEY,
        observation_time().alias(TS),
        "record_index",
        "delivered_at",
        *clean_measures(),
    ).where(F.col(TS).isNotNull())


CURATED_COLUMNS = [KEY, TS, "record_index", *CHANNELS]
