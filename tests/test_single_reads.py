"""Jobs clean the raw extract once and keep a station's rows together. All readings are made up."""

import pytest
from pyspark.sql import functions as F

from pluvio.operators import clean
from pluvio.plans import ingest, preprocess, profile
from pluvio.schema import RAW_LATE_SCHEMA, RAW_READINGS_SCHEMA


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    """Three stations with 200 hours each; every measure rises and falls in its own way."""
    hour = F.timestamp_seconds((F.col("id") % 200) * 3600)
    known = {"record_index": F.col("id"), "station_code": F.concat(F.lit("S"), F.floor(F.col("id") / 200)),
             "obs_date": F.date_format(hour, "yyyy-MM-dd"), "obs_time": F.date_format(hour, "HH:mm")}
    columns = [known.get(f.name, F.sin(F.col("id") * (k + 1)) + 1).cast(f.dataType).alias(f.name) for k, f in enumerate(RAW_READINGS_SCHEMA)]
    base = str(tmp_path_factory.mktemp("readings"))
    spark.range(600).select(*columns).write.parquet(f"{base}/hourly_readings.parquet")
    return base


@pytest.mark.parametrize("job", [preprocess.preprocess_station_splits, profile.channel_histogram, profile.box_stats_by_class])
def test_results_do_not_clean_the_extract_again(spark, readings, job):
    found = job(spark, readings)
    assert not any("hourly_readings" in f for f in found.inputFiles())
    assert found.select("station_code").distinct().count() == 3


def test_the_grid_reads_its_readings_once(spark, readings):
    grid = preprocess.hourly_grid(spark, readings)
    assert grid._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    assert grid.count() == 600


def test_only_rows_of_the_newest_days_are_put_in_order(spark):
    hour = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz")
    series = [spark.range(n).select(F.lit(str(n)).alias("station_code"), hour.alias("Datetime")) for n in (1, 4, 300, 1001)]
    rows = series[0].unionByName(series[1]).unionByName(series[2]).unionByName(series[3])
    newest = clean.latest_fraction(rows, 0.25)
    found = {r["station_code"]: (r["n"], r["first"].toordinal() - 719163, r["first"].hour) for r in newest.groupBy("station_code").agg(
        F.count("*").alias("n"), F.min("Datetime").alias("first")).collect()}
    assert found == {"4": (1, 0, 3), "300": (75, 9, 9), "1001": (250, 31, 7)}
    # the filter by day comes before rows are numbered
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" in plan and "Join" in plan.partition("row_number")[2]


@pytest.mark.parametrize("job", [profile.correlation_matrix, profile.collinear_pairs])
def test_pairs_are_summed_station_by_station(spark, readings, job, capsys):
    job(spark, readings).explain()
    below = capsys.readouterr().out.partition("MapInArrow")[2]
    assert "hashpartitioning(station_code" in below.partition("HashAggregate")[0]


def test_impact_of_corrections_does_not_clean_the_extract_again(spark, readings):
    raw = spark.read.parquet(f"{readings}/hourly_readings.parquet").where("record_index = 250")
    late = raw.withColumn("delivered_at", F.timestamp_seconds(F.lit(10**6)).cast("timestamp_ntz"))
    late = late.withColumn("temperatura_ponto_orvalho_c", F.lit(99.0))
    late.select(*[F.col(f.name).cast(f.dataType) for f in RAW_LATE_SCHEMA]).write.parquet(f"{readings}/late_readings.parquet")
    found = ingest.late_correction_impact(spark, readings)
    assert not any("hourly_readings" in f for f in found.inputFiles())
    assert [(r["station_code"], r["change"], r["changed_channels"]) for r in found.collect()] == [("S1", "changed", ["Dew_Point"])]
