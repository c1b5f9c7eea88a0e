from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.functions import (celsius_from_kelvin,
                                   lenient_int, offset_text, parse_date, to_years)
from tablewright.plans.weather import route


def test_lenient_int_goes_through_double(spark):
    df = spark.createDataFrame([("23",), ("23.5",), ("x",), (" 24",), ("1e2",), ("-3.9",), (None,)], "v string")
    assert [r[0] for r in df.select(lenient_int("v")).collect()] == [23, 23, None, 24, 100, -3, None]


def test_parse_date_whole_text_real_days(spark):
    df = spark.createDataFrame([("16.11.2024",), ("2025-07-03",), ("31.02.2024",), ("03/07/2025",),
                                ("00.00.0000",), ("н/д",), ("",), (" 16.11.2024",)], "v string")
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-11-16", "2025-07-03", None, None, None,
                                                    None, None, None]


def test_years_round_half_up_and_even(spark):
    df = spark.createDataFrame([(3,), (9,), (12,), (None,)], "n int")
    up = [r[0] for r in df.select(to_years("n")).collect()]
    even = [r[0] for r in df.select(to_years("n", half_even=True)).collect()]
    assert up == [0.3, 0.8, 1.0, None]
    assert even == [0.2, 0.8, 1.0, None]


def test_offset_text(spark):
    df = spark.createDataFrame([(19800,), (-12600,), (0,), (None,), (-3600 * 12,)], "s int")
    assert [r[0] for r in df.select(offset_text("s")).collect()] == ["+05:30", "-03:30", "+00:00", None, "-12:00"]


def test_celsius_and_warm_label(spark):
    df = spark.createDataFrame([(Decimal("288.15"),), (Decimal("288.14"),), (Decimal("272.65"),),
                                (Decimal("273.145"),)], "k decimal(10,3)")
    c = df.select(celsius_from_kelvin("k").alias("temperature_c"))
    labelled = route(c).collect()
    assert [(str(r[0]), r[1]) for r in labelled] == [("15.00", "warm"), ("14.99", "cold"),
                                                     ("-0.50", "cold"), ("-0.01", "cold")]


def test_format_utc_ignores_session_zone(spark):
    from tablewright.functions import format_utc
    # 2024-03-10 02:00 UTC (a New York spring-forward day) and a time before 1970.
    df = spark.createDataFrame([(0,), (1710036000,), (-1,), (None,)], "t long").select(
        F.timestamp_seconds("t").alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Kolkata", "America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(format_utc("ts", "yyyy-MM-dd HH:mm:ss")).collect()]
            assert got == ["1970-01-01 00:00:00", "2024-03-10 02:00:00", "1969-12-31 23:59:59", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
