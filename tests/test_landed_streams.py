"""Streams over shuffled arrivals with a restart end equal to reference SQL over the whole table."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablewright.plans import activity, weather
from tablewright.streaming.alerts import run_idle_stream
from tablewright.streaming.weather import run_daily_stream, run_readings_stream
from tests.oracle import assert_same
from tests.test_streams import land


def in_three_parts(run, folder, name, scratch):
    """Run the stream over two of three parts, then again over all, with some rows sent twice."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    source, base = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    for i in range(3):
        land(source, f"{i}.parquet", table.take(list(range(2 - i, len(table), 3)) + list(range(0, 50, 7))), i)
        if i:
            result = run(source, base)
    return result


def test_daily_temperatures(spark, small_dir, odd_dir, scratch):
    for folder in (small_dir, odd_dir):
        here = os.path.join(scratch, os.path.basename(folder))
        found = in_three_parts(lambda *a: run_daily_stream(spark, *a), folder, "weather_payloads", here)
        assert_same(found, folder, weather.DAILY_TEMPERATURES_SQL)
        late = spark.read.parquet(os.path.join(here, "job", "late")).count()
        assert late == sum(r.late_readings for r in found.collect())


def test_idle_alerts(spark, odd_dir, scratch):
    found = in_three_parts(lambda *a: run_idle_stream(spark, *a), odd_dir, "ticket_changes", scratch)
    assert_same(found, odd_dir, activity.IDLE_ALERTS_SQL)


def test_readings_and_rejects_share_one_reading_of_the_bodies(spark, scratch, monkeypatch):
    parse, calls = F.try_parse_json, []
    monkeypatch.setattr(F, "try_parse_json", lambda text: calls.append(text) or parse(text))
    # Made-up payloads: a reading, its redelivery and a body that is cut off.
    body = '{"name": "Town", "timezone": 3600, "main": {"temp": 280.15}}'
    times = [dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) for hour in (1, 1, 2)]
    table = pa.table({"payload_id": [1, 2, 3], "provider": ["feed_a"] * 3, "city": ["town"] * 3,
                      "polled_at": pa.array(times, pa.timestamp("us", tz="UTC")), "http_status": pa.array([200] * 3, pa.int32()),
                      "body": [body, body, body[:20]], "landed_at": pa.array(times, pa.timestamp("us", tz="UTC"))})
    source, base = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land(source, "0.parquet", table, 0)
    found = run_readings_stream(spark, source, base).select("reading_id", "city", F.col("temperature_c").cast("string"), "time_zone").collect()
    assert [tuple(r) for r in found] == [(1, "Town", "7.00", "+01:00")]
    assert [(r.payload_id, r.reason) for r in spark.read.parquet(f"{base}/rejects").collect()] == [(3, "bad_json")]
    assert len(calls) == 1
