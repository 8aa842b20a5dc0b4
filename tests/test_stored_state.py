"""Late merges, streams and histograms on small tables made up for these tests."""

import datetime as dt

import pytest

from pluvio.operators.profile import histogram
from pluvio.plans.streams import stream_readings_ingest
from pluvio.schema import CHANNELS, RAW_LATE_SCHEMA, RAW_READINGS_SCHEMA
from pluvio.sources.readings import ingest_readings, write_curated
from pluvio.sources.upsert import MERGED_COLUMNS, merge_into_curated
from pluvio.streaming.ingest import run_corrections_stream

HOUR = dt.datetime(2024, 2, 1, 5)
SHAPE = "station_code string, Datetime timestamp_ntz, record_index bigint, delivered_at timestamp_ntz, " + ", ".join(
    f"{c} double" for c in CHANNELS
)


def deliveries(spark, *rows):
    """Rows from (station, hour offset, record, day delivered or None, value of all channels)."""
    made = [
        (station, HOUR + dt.timedelta(hours=hour), record, day and dt.datetime(2024, 2, day), *[value] * len(CHANNELS))
        for station, hour, record, day, value in rows
    ]
    return spark.createDataFrame(made, SHAPE)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_late_batches_in_any_order_give_one_table(spark, tmp_path, order):
    base = deliveries(spark, ("007", 0, 1, None, 1.0), ("007", 1, 2, None, 2.0), ("A1", 0, 3, None, 3.0))
    path = str(tmp_path / "curated")
    write_curated(base.drop("delivered_at"), path)
    batches = [
        deliveries(spark, ("007", 0, 1, 5, 5.0)),
        deliveries(spark, ("007", 0, 1, 10, 10.0), ("007", 2, 9, 10, 11.0)),
        deliveries(spark, ("A1", 4, 8, 7, 7.0)),
    ]
    for k in order:
        merge_into_curated(spark, path, batches[k])
    table = spark.read.schema(base.schema).parquet(path).select(*MERGED_COLUMNS)
    found = sorted((r.station_code, r.Datetime.hour, r.delivered_at and r.delivered_at.day, r.Pressure) for r in table.collect())
    assert found == [("007", 5, 10, 10.0), ("007", 6, None, 2.0), ("007", 7, 10, 11.0), ("A1", 5, None, 3.0), ("A1", 9, 7, 7.0)]


def test_stream_reads_part_files_and_resumes(spark, small, tmp_path):
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(f"{small}/hourly_readings.parquet").where("record_index % 20 = 0")
    first, second = raw.where("record_index % 40 = 0"), raw.where("record_index % 40 != 0")
    table, state = str(tmp_path / "hourly_readings.parquet"), str(tmp_path / "state")
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(table)
        streamed = stream_readings_ingest(spark, str(tmp_path), state)
    expected = ingest_readings(raw)
    assert streamed.count() == expected.count() > 0
    assert streamed.exceptAll(expected).isEmpty()


def test_histogram_counts_follow_its_edges(spark):
    values = [k / 10 for k in range(41)]
    long = spark.createDataFrame([("s", "c", v) for v in values], "station string, channel string, x double")
    bins = histogram(long, ["station"]).orderBy("bin").collect()
    for b in bins:
        last = b.bin == len(bins)
        assert b.rows == sum(b.lo <= v < b.hi or (last and v == b.hi) for v in values)


def test_small_files_share_a_batch(spark, small, tmp_path):
    table, state = str(tmp_path / "late_readings.parquet"), str(tmp_path / "state")
    late = spark.read.schema(RAW_LATE_SCHEMA).parquet(f"{small}/late_readings.parquet")
    late.repartition(6).write.parquet(table)
    run_corrections_stream(spark, table, state)
    assert [p.name for p in (tmp_path / "state" / "winners").iterdir()] == ["batch=0"]
