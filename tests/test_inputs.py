"""Malformed, late and changed inputs. All rows are made up for these tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.functions.numbers import lenient_double, lenient_int
from tablewright.operators.quantiles import exact_quantiles
from tablewright.plans import catalog, employees, weather
from tablewright.session import job_path, read_if_exists


def test_only_numeric_text_is_a_number(spark):
    texts = ["12", " 24 ", "1e5", "-.5", "7.", "12d", "3f", "NaN", "Infinity", "", "—", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(
        lenient_double("t").alias("d"), lenient_int("t").alias("n")).collect()
    assert [r.d for r in rows] == [12.0, 24.0, 1e5, -0.5, 7.0] + [None] * 7
    assert [r.n for r in rows] == [12, 24, 100000, 0, 7] + [None] * 7


def payload(i, provider, body, hour=10):
    at = dt.datetime(2024, 5, 1, hour, 1, tzinfo=dt.timezone.utc)
    return (i, provider, "Omsk", at, 200, body, at)


PAYLOADS = ("payload_id long, provider string, city string, polled_at timestamp, http_status int, body string, "
            "landed_at timestamp")
FEED_A = '{"main":{"temp":280.15},"timezone":21600,"name":"Omsk","cod":200}'
FEED_B = '{"now":1,"fact":{"temp":8}}'


def test_text_after_a_payload_makes_it_invalid(spark):
    bodies = [FEED_A, FEED_A + " ", FEED_A + " tail", FEED_A + FEED_A, FEED_A + "," + FEED_A, FEED_A[:-1], ""]
    rows = spark.createDataFrame([payload(i, "feed_a", b) for i, b in enumerate(bodies)], PAYLOADS)
    assert [r.reason for r in weather.parsed(rows).orderBy("payload_id").collect()] == [None, None] + ["bad_json"] * 5


def test_late_provider_fills_its_stored_hour(spark, scratch):
    out = os.path.join(scratch, "log")
    for i, rows in enumerate([[payload(1, "feed_a", FEED_A), payload(2, "feed_a", FEED_A, 11)], [payload(3, "feed_b", FEED_B)]]):
        folder = os.path.join(scratch, str(i))
        spark.createDataFrame(rows, PAYLOADS).write.parquet(os.path.join(folder, "weather_payloads.parquet"))
        log = weather.weather_two_providers(spark, folder, out)
    assert [(r.temp_a_c, r.temp_b_c) for r in log.select(
        F.col("temp_a_c").cast("double"), "temp_b_c", "poll_hour").orderBy("poll_hour").collect()] == [(7.0, 8.0), (7.0, None)]


def test_catalogue_load_has_one_time(spark, small_dir, scratch):
    loaded = catalog.load_catalog(spark, small_dir, out=os.path.join(scratch, "catalog"))
    assert loaded.select("dt").distinct().count() == 1


def test_register_follows_its_table(spark, scratch):
    columns = "serial_number long, company_name string, employee_markme string, description string, leave int"
    batches = os.path.join(scratch, "employee_batches.parquet")
    spark.createDataFrame([], f"batch_no int, {columns}, staged_at timestamp").write.parquet(batches)
    for number in (1, 2):
        spark.createDataFrame([(number, "c", "e", "d", 0)], columns).write.mode("overwrite").parquet(
            os.path.join(scratch, "employees.parquet"))
        register = employees.incremental_load(spark, scratch)
        assert [r.serial_number for r in register.collect()] == [number]
        assert dict(register.dtypes)["loaded_batch"] == "int"


def test_state_path_of_a_remote_folder(spark, monkeypatch, scratch):
    before = job_path(spark, "hdfs://cluster/landing", "x")
    monkeypatch.chdir(scratch)
    assert job_path(spark, "hdfs://cluster/landing", "x") == before


def test_damaged_table_is_not_taken_for_a_missing_one(spark, scratch):
    assert read_if_exists(spark, os.path.join(scratch, "none")) is None
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(AnalysisException):
        read_if_exists(spark, os.path.join(scratch, "empty"))


def test_whole_table_quantiles_do_not_join_rows_on_the_group(spark):
    values = spark.range(1000).select(F.col("id").cast("double").alias("v"))
    found = exact_quantiles(values, None, "v", [0.25, 0.5])
    assert tuple(found.first()) == (1000, 249.75, 499.5)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_csv_header_must_match_and_survives_without_rows(spark, scratch):
    from tablewright.sources.files import read_csv, write_csv
    rows = spark.createDataFrame([("1", "x")], "a string, b string")
    write_csv(rows.select("b", "a"), os.path.join(scratch, "swapped"), sep=",", bom=False)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, os.path.join(scratch, "swapped"), schema="a string, b string", failfast=True).collect()
    write_csv(rows.limit(0), os.path.join(scratch, "empty"))
    empty = read_csv(spark, os.path.join(scratch, "empty"), sep=";")
    assert empty.columns == ["a", "b"] and empty.count() == 0


def test_dates_in_workbooks():
    from tablewright.sources.workbooks import date_text
    assert [date_text(n) for n in (1, 59, 61, 45413, 45413.5)] == [
        "1900-01-01", "1900-02-28", "1900-03-01", "2024-05-01", "2024-05-01 12:00:00"]
    assert date_text(0, from_1904=True) == "1904-01-01"


def test_refresh_keeps_the_table_definition(spark, scratch):
    columns = "serial_number long, company_name string, employee_markme string, description string, leave int"
    spark.sql(f"CREATE TABLE refresh_case (leave INT, serial_number BIGINT COMMENT 'key', company_name STRING, "
              f"employee_markme STRING, description STRING) USING parquet LOCATION '{scratch}/register'")
    old = spark.createDataFrame([(1, "c", "e", "d", 5), (2, "c", "e", "d", 5)], columns)
    old.select(*spark.table("refresh_case").columns).write.insertInto("refresh_case")
    staged = spark.createDataFrame([(1, 2, "new", "e", "d", None), (2, None, "x", "x", "x", 1), (2, 1, "x", "x", "x", 1),
                                    (3, 3, "c3", "e", "d", 0)], f"batch_no int, {columns}")
    before = spark.sql("DESCRIBE refresh_case").collect()
    for _ in range(2):
        now = employees.refresh_register(spark, "refresh_case", staged)
        assert sorted((r.serial_number, r.company_name, r.leave) for r in now.collect()) == [
            (1, "c", 5), (2, "new", None), (3, "c3", 0)]
    assert spark.sql("DESCRIBE refresh_case").collect() == before
    spark.sql("DROP TABLE refresh_case")
