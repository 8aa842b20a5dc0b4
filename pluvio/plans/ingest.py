"""Ingest-side jobs: CSV extracts, station registry, safe names and late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.plans.common import read_table
from pluvio.plans.preprocess import clean_series, ingest_hourly_readings
from pluvio.schema import (
    CHANNELS,
    CSV_LINES_SCHEMA,
    KEY,
    RAW_LATE_SCHEMA,
    RAIN,
    RAW_READINGS_SCHEMA,
    REGISTRY_SCHEMA,
    TS,
    table_path,
)
from pluvio.session import stored
from pluvio.sources import csv_extract, readings, upsert


def parse_csv_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Typed hourly rows from the raw CSV extract lines (bad lines left out)."""
    lines = read_table(spark, base, "csv_extract_lines", CSV_LINES_SCHEMA)
    return csv_extract.parse_lines(lines)[0]


def csv_extract_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The CSV lines that do not parse, with file name, line number and reason."""
    lines = read_table(spark, base, "csv_extract_lines", CSV_LINES_SCHEMA)
    return csv_extract.parse_lines(lines)[1]


def readings_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw readings held back by the ingest, with the reason."""
    return readings.quarantine_readings(read_table(spark, base, "hourly_readings", RAW_READINGS_SCHEMA))


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "station_registry", REGISTRY_SCHEMA)


def station_filter(spark: SparkSession, base: str, states: tuple[str, ...] = ("QX",)) -> DataFrame:
    """Curated rows of the stations registered in the chosen states."""
    codes = _registry(spark, base).where(F.col("state").isin(list(states))).select(KEY)
    return ingest_hourly_readings(spark, base).join(codes.distinct(), KEY, "left_semi")


def registry_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Reporting versus registered stations, with rows, quarantined rows and time extents."""
    registry = _registry(spark, base).select(KEY, "state", F.lit(True).alias("registered"))
    curated = ingest_hourly_readings(spark, base).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min(TS).alias("first_hour"), F.max(TS).alias("last_hour")
    )
    held = readings_quarantine(spark, base).groupBy(KEY).agg(F.count(F.lit(1)).alias("quarantined"))
    reporting = read_table(spark, base, "hourly_readings", RAW_READINGS_SCHEMA).select(KEY).distinct()
    codes = registry.select(KEY).unionByName(reporting).distinct()
    out = codes.join(registry, KEY, "left").join(curated, KEY, "left").join(held, KEY, "left")
    return out.select(
        KEY,
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
        "first_hour",
        "last_hour",
        "state",
    )


def clean_feature_names(spark: SparkSession, base: str) -> DataFrame:
    """Safe names for the raw headers of the readings: runs of other characters become '_'."""
    apply_schema = spark.read.parquet(table_path(base, "hourly_readings")).schema
    headers = spark.createDataFrame(
        [(i + 1, f.name) for i, f in enumerate(apply_schema.fields)], "position int, raw_name string"
    )
    cleaned = headers.withColumn("_base", F.regexp_replace("raw_name", "[^A-Za-z0-9_]+", "_"))
    seq = F.row_number().over(Window.partitionBy("_base").orderBy("position"))
    return cleaned.select(
        "position",
        "raw_name",
        F.when(seq == 1, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("_"), seq.cast("string"))).alias("clean_name"),
    )


def upsert_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """The curated table with late deliveries merged in: newest delivery per hour wins."""
    late = read_table(spark, base, "late_readings", RAW_LATE_SCHEMA)
    return upsert.upsert_raw(ingest_hourly_readings(spark, base), late)


def series_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Hours that differ between two clean series: added, removed, or changed in some channels."""
    return version_changes(_versions(before, after), tolerance)


def _versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both tables in one, told apart by `_after`."""
    return before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)), allowMissingColumns=True)


def version_changes(versions: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """`series_changes` of two clean series in one table, told apart by `_after`."""
    values = F.struct(*CHANNELS, RAIN)

    def differs(channel: str) -> Column:
        a, b = F.col("_old")[channel], F.col("_new")[channel]
        return ~F.coalesce(F.abs(a - b) <= tolerance, a.isNull() & b.isNull())

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(CHANNELS)]))
    none = F.array().cast("array<string>")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    hours = versions.groupBy(KEY, TS).agg(F.max(F.when(~F.col("_after"), values)).alias("_old"), F.max(F.when(F.col("_after"), values)).alias("_new"))
    both = hours.select(
        KEY,
        TS,
        change.alias("change"),
        F.when(change == "changed", changed).otherwise(none).alias("changed_channels"),
        F.col(f"_old.{RAIN}").cast("int").alias("rain_before"),
        F.col(f"_new.{RAIN}").cast("int").alias("rain_after"),
    )
    return both.where((F.col("change") != "changed") | (F.size("changed_channels") > 0))


def late_correction_impact(spark: SparkSession, base: str) -> DataFrame:
    """Hours of the clean series that late deliveries change, add or remove.

    Only stations with late rows are cleaned again, as no other can differ.
    """
    late = read_table(spark, base, "late_readings", RAW_LATE_SCHEMA)
    # Stored, as both series begin with these rows.
    curated = stored(ingest_hourly_readings(spark, base).join(late.select(KEY).distinct(), KEY, "left_semi"), "curated")
    # A station's hours before and after are brought together once, for cleaning and for comparing.
    versions = _versions(curated, upsert.upsert_raw(curated, late)).repartition(KEY)
    return version_changes(clean_series(versions, [KEY, "_after"]))
