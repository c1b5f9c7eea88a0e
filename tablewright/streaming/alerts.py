"""Streaming alerts for tickets that nobody has touched for a week.

The stream keeps the times of all changes, cut into spans of 30 days. A micro-batch rewrites the
spans that its changes fall into, usually the newest two, and the quiet spells inside them. What
crosses the border of two spans is joined from one row per ticket and span, so neither a batch nor
an alert needs a ticket's whole history. A late change that breaks a quiet spell withdraws its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.activity import change_times, idle_alerts, joined_spells, quiet_spells
from tablewright.plans.tickets import CHANGES_SCHEMA
from tablewright.session import read_if_exists
from tablewright.sources.sinks import replace_table
from tablewright.streaming.runner import drain, file_stream

SPAN_SECONDS = 30 * 86400


def run_idle_stream(spark: SparkSession, source: str, base: str, files_per_batch: int = 1) -> DataFrame:
    """Read every change file available in ``source`` and bring the alerts table up to date.

    The table has one row per quiet spell of an open ticket, as of the latest change read so far.
    Changes may come in any order and more than once, and a restart gives no alert twice.
    """
    changes = file_stream(spark, source, CHANGES_SCHEMA, files_per_batch)

    def replace_spans(rows: DataFrame, name: str) -> None:
        (rows.hint("rebalance", F.col("_span")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_span").parquet(f"{base}/{name}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        span = F.floor(F.col("restime") / SPAN_SECONDS).cast("int")
        new = change_times(batch.where("restime is not null")).withColumn("_span", span).checkpoint(eager=True)
        stored = read_if_exists(spark, f"{base}/times")
        if stored is not None:
            touched = stored.join(new.select("_span").distinct(), "_span", "left_semi")
            new = change_times(new.unionByName(touched)).withColumn("_span", span).checkpoint(eager=True)
        replace_spans(new, "times")
        part = new.withColumn("_part", F.struct("objectid", "_span"))
        first = part.groupBy("_part").agg(F.min("restime").alias("first"))
        spells = quiet_spells(part, entity="_part").join(first, "_part").select("_part.*", "since", "until", "status", "first")
        replace_spans(spells, "spells")

    drain(changes, handle, f"{base}/_checkpoint", "ticket_idle_alerts")
    whole = joined_spells(spark.read.parquet(f"{base}/spells")).checkpoint(eager=True)
    return replace_table(idle_alerts(whole), f"{base}/alerts")
