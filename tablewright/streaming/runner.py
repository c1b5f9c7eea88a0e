"""Shared helper: run a file-source stream to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``source`` as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
          name: str | None = None) -> None:
    """Process everything available now with ``handle(batch, batch_id)``, then stop.

    The checkpoint records which files each batch consumed, so running again later
    picks up only files that landed since.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or ''} failed: {error}")
