"""Streaming insert-only load of staged employee batches into the register.

Each micro-batch (one or more whole staged batches, in ascending order) goes through
the same merge as the batch load; its writes are keyed by batch number, so a
replayed micro-batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.employees import REGISTER_COLUMNS, STAGED_SCHEMA, merge_batches
from tablewright.streaming.runner import drain, file_stream


def run_register_stream(spark: SparkSession, start: DataFrame, source: str, base: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Merge every staged file available in ``source`` into the register below ``base``."""
    staged = file_stream(spark, source, STAGED_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_batches(spark, start, batch, base)

    drain(staged, handle, f"{base}/_checkpoint", "stream_insert_new")
    return spark.read.parquet(f"{base}/register").select(*REGISTER_COLUMNS)
