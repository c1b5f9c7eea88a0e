"""Streaming weather readings: normalize payloads as they land, append new readings,
and route each reading to a warm or cold output.

The stored outputs are the stream's memory: a reading whose (polled city, poll time)
is already stored is skipped, so redeliveries in later micro-batches and replays
after a restart add nothing, and no state store or watermark can drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.weather import (PAYLOAD_SCHEMA, READING_COLUMNS, append_readings, daily_temperatures,
                                       parsed, reading_span, readings, readings_of, rejects_of, route,
                                       timed_readings)
from tablewright.session import checkpoint_root, read_if_exists
from tablewright.sources.sinks import replace_table
from tablewright.streaming.runner import drain, file_stream


def run_readings_stream(spark: SparkSession, source: str, base: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Append readings from every payload file available in ``source``; rejects go to
    ``rejects`` keyed by batch. Returns the reading log."""
    checkpoint_root(spark)
    payloads = file_stream(spark, source, PAYLOAD_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Rejects and readings both come from the fields, so the bodies are parsed once.
        fields = parsed(batch).drop("body", "_v").checkpoint(eager=True)
        (rejects_of(fields).withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch")
         .parquet(f"{base}/rejects"))
        append_readings(spark, readings_of(fields), f"{base}/log")

    drain(payloads, handle, f"{base}/_checkpoint", "stream_readings")
    return spark.read.parquet(f"{base}/log").select(*READING_COLUMNS)


def run_route_stream(spark: SparkSession, source: str, base: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Route each new reading to ``routes/label=warm`` or ``routes/label=cold`` (each
    partitioned by 30-day span, which also prunes the check for redeliveries)."""
    payloads = file_stream(spark, source, PAYLOAD_SCHEMA, files_per_batch)
    target = f"{base}/routes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = readings(batch).withColumn("_span", reading_span("utc_time"))
        stored = read_if_exists(spark, target)
        if stored is not None:
            spans = new.select("_span").distinct()
            seen = stored.join(F.broadcast(spans), "_span", "left_semi").select("polled_city", "utc_time")
            new = new.join(seen, ["polled_city", "utc_time"], "left_anti")
        labelled = route(new).select("city", "utc_time", "temperature_c", "polled_city", "label", "_span")
        (labelled.checkpoint(eager=True).hint("rebalance", F.col("label"), F.col("_span")).write.mode("append")
         .partitionBy("label", "_span").parquet(target))

    drain(payloads, handle, f"{base}/_checkpoint", "stream_route")
    return spark.read.parquet(target).select("city", "utc_time", "temperature_c", "label")


def run_daily_stream(spark: SparkSession, source: str, base: str, files_per_batch: int = 1) -> DataFrame:
    """Keep daily temperatures per city current; payloads may land a day after the reading's day ends.

    Later readings are only counted; the table ``late`` lists them. Whether a reading is late
    follows from its landing time, not from the micro-batch that brings it, so neither order nor
    restarts matter. A micro-batch reads and rewrites the days it touches and no others.
    """
    payloads = file_stream(spark, source, PAYLOAD_SCHEMA, files_per_batch)

    def replace_days(rows: DataFrame, name: str) -> None:
        (rows.hint("rebalance", F.col("_day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_day").parquet(f"{base}/{name}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = timed_readings(batch)
        stored = read_if_exists(spark, f"{base}/readings")
        if stored is not None:
            new = new.checkpoint(eager=True)
            new = new.unionByName(stored.join(new.select("_day").distinct(), "_day", "left_semi").select(*new.columns))
        merged = new.groupBy("city", "polled_at", "_day").agg(F.min("first").alias("first")).checkpoint(eager=True)
        replace_days(merged, "readings")
        replace_days(daily_temperatures(merged), "days")

    drain(payloads, handle, f"{base}/_checkpoint", "weather_daily")
    late = spark.read.parquet(f"{base}/readings").where(F.col("first").isNull())
    replace_table(late.select("city", "polled_at"), f"{base}/late")
    return spark.read.parquet(f"{base}/days").drop("_day")
