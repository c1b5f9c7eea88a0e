"""Keep the ticket state timeline current from the change export read as a stream.

State lives in two tables below ``base``, both partitioned by a hash bucket of the
ticket and by a 30-day span of the change time:

* ``log``: the de-duplicated change log, also partitioned by the micro-batch that
  added the rows. A replayed batch overwrites exactly its own partitions.
* ``timeline``: the timeline rows, with their epoch second ``_t``.
* ``last_rows``: per ticket and span, the last timeline row's time and carried values;
  a small index (one row per ticket and span) for finding a ticket's previous row
  without reading its whole stored timeline.

A micro-batch changes a ticket's timeline only from its earliest new change on: the
rows before stay, except that the last of them (the "previous row") gets new hours.
So each touched ticket is recomputed from its earliest new change, starting from the
previous row's carried values, and only the (bucket, span) partitions holding the
previous row or later rows are rewritten. Late rows take their place by time; repeated
change ids have no effect; a replayed batch recomputes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.tickets import CHANGES_SCHEMA, TIMELINE_COLUMNS, TRACKED_FIELDS, timeline_of
from tablewright.session import read_if_exists
from tablewright.streaming.runner import drain, file_stream

# A micro-batch usually touches tickets in every bucket, so the data rewritten per batch
# is set by the span length (everything from the earliest change on); more buckets would
# only add folders.
BUCKETS = 16
SPAN_SECONDS = 30 * 86400


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("objectid"), F.lit(BUCKETS)).cast("int")


def _span(seconds: F.Column) -> F.Column:
    return F.floor(seconds / F.lit(SPAN_SECONDS)).cast("long")


def _write_partitions(df: DataFrame, path: str, *by: str) -> None:
    # Few files per partition folder, and several writers for a large one.
    (df.hint("rebalance", *[F.col(c) for c in by]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def _last_rows(timeline: DataFrame) -> DataFrame:
    """Per ticket and (bucket, span) partition: the last row's time and carried values."""
    return (timeline.groupBy("objectid", "_bucket", "_span")
            .agg(F.max(F.struct("_t", "status", "group_name")).alias("_l"))
            .select("objectid", "_bucket", "_span", "_l.*"))


def apply_changes(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    """Fold one micro-batch of exported changes into the log and the timeline."""
    log_path, timeline_path, index_path = f"{base}/log", f"{base}/timeline", f"{base}/last_rows"
    placed = batch.withColumn("_bucket", _bucket()).withColumn("_span", _span(F.col("restime")))
    fresh = placed.dropDuplicates(["change_id"])
    prior = read_if_exists(spark, log_path)
    if prior is not None:
        # At most BUCKETS x spans pairs: a bounded broadcast used to prune the read of the log.
        pairs = placed.select("_bucket", "_span").distinct()
        # Copies of a change share its ticket and time, hence its bucket and span.
        earlier = (prior.where(F.col("_batch") < batch_id)
                   .join(F.broadcast(pairs), ["_bucket", "_span"], "left_semi")
                   .select("_bucket", "_span", "change_id"))
        fresh = fresh.join(earlier, ["_bucket", "_span", "change_id"], "left_anti")
    fresh = fresh.withColumn("_batch", F.lit(batch_id)).checkpoint(eager=True)
    _write_partitions(fresh, log_path, "_bucket", "_span", "_batch")

    # Only status and group changes move the timeline.
    tracked = F.lower(F.col("fieldname")).isin([v.lower() for v in TRACKED_FIELDS.values()])
    starts = (fresh.where(tracked).groupBy("objectid", "_bucket")
              .agg(F.min("restime").alias("_tmin")).checkpoint(eager=True))
    if starts.isEmpty():
        return
    buckets = starts.select("_bucket").distinct()
    start_parts = starts.select("_bucket", _span(F.col("_tmin")).alias("_span")).distinct()
    current = read_if_exists(spark, timeline_path)
    carry = None
    if current is not None:
        # The index is written right after the timeline; after a crash between the two
        # in the first batch it is rebuilt in full from the stored timeline.
        index = read_if_exists(spark, index_path)
        if index is None:
            _write_partitions(_last_rows(current), index_path, "_bucket", "_span")
            index = spark.read.parquet(index_path)
        # The previous row is either earlier in the span of the first new change ...
        same_span = (current.join(F.broadcast(start_parts), ["_bucket", "_span"], "left_semi")
                     .join(starts.select("objectid", "_tmin"), "objectid")
                     .where(F.col("_t") < F.col("_tmin"))
                     .select("objectid", "_t", "status", "group_name"))
        # ... or the last row of an earlier span, found in the index.
        older = (index.join(F.broadcast(buckets), "_bucket", "left_semi")
                 .join(starts.select("objectid", "_tmin"), "objectid")
                 .where(F.col("_span") < _span(F.col("_tmin")))
                 .select("objectid", "_t", "status", "group_name"))
        carry = (same_span.unionByName(older).groupBy("objectid")
                 .agg(F.max(F.struct("_t", "status", "group_name")).alias("_p"))
                 .select("objectid", F.col("_p._t").alias("_tprev"),
                         F.col("_p.status").alias("status"),
                         F.col("_p.group_name").alias("group_name"))
                 .checkpoint(eager=True))

    first_span = starts.select(F.min(_span(F.col("_tmin")))).scalar()
    region = (spark.read.parquet(log_path).where(F.col("_batch") <= batch_id)
              .join(F.broadcast(buckets), "_bucket", "left_semi")
              .where(F.col("_span") >= first_span)
              .join(starts.select("objectid", "_tmin"), "objectid")
              .where(F.col("restime") >= F.col("_tmin"))
              .select(*[f.name for f in CHANGES_SCHEMA.fields]))
    recomputed = (timeline_of(region, keep_seconds=True, carry_in=carry)
                  .select(*TIMELINE_COLUMNS, "_t"))

    if current is None:
        merged = recomputed
    else:
        # Read three times below, so the timeline is worked out once.
        recomputed = recomputed.checkpoint(eager=True)
        firsts = recomputed.groupBy("objectid").agg(F.min("_t").alias("_tnext"))
        bounds = (starts.select("objectid", "_tmin").join(carry.select("objectid", "_tprev"), "objectid", "left")
                  .join(firsts, "objectid", "left"))
        parts = [rows.select(_bucket().alias("_bucket"), _span(F.col(t)).alias("_span"))
                 for rows, t in ((recomputed, "_t"), (carry, "_tprev"))]
        # Stored rows up to the previous row stay; that one now runs until the first recomputed row.
        previous = F.col("_t") == F.col("_tprev")
        hours = (F.col("_tnext") - F.col("_t")).cast("double") / F.lit(3600.0)
        kept = (current.join(F.broadcast(parts[0].union(parts[1]).distinct()), ["_bucket", "_span"], "left_semi")
                .join(bounds, "objectid", "left")
                .where(F.col("_tmin").isNull() | (F.col("_t") < F.coalesce("_tprev", "_tmin")) | previous)
                .withColumn("hours", F.when(previous, hours).otherwise(F.col("hours")))
                .select(*TIMELINE_COLUMNS, "_t"))
        merged = kept.unionByName(recomputed)
    out = (merged.withColumn("_bucket", _bucket()).withColumn("_span", _span(F.col("_t")))
           .checkpoint(eager=True))  # materialized before its own partitions are overwritten
    _write_partitions(out, timeline_path, "_bucket", "_span")
    _write_partitions(_last_rows(out), index_path, "_bucket", "_span")


def run_timeline_stream(spark: SparkSession, source: str, base: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Consume every change file available in ``source``; return the timeline table."""
    changes = file_stream(spark, source, CHANGES_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        apply_changes(spark, batch, batch_id, base)

    drain(changes, handle, f"{base}/_checkpoint", "ticket_timeline_stream")
    return spark.read.parquet(f"{base}/timeline").select(*TIMELINE_COLUMNS)
