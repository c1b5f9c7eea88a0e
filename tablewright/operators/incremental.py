"""Insert-only loads of staged batches into a keyed target.

Batches apply in ascending batch order. Within a batch, identical staged rows count
once. A batch with a NULL key, or with two different rows for one key, is rejected
whole. Otherwise a row is inserted when its key is not yet in the target; existing
rows never change.

Because a key can be inserted only once, the sequential rule has a closed form: a
new key's row comes from the earliest loaded batch that carries it. Everything is
therefore joins and aggregations over all batches at once, with no loop on the
driver, and reapplying any batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def staged_rows(staged: DataFrame, batch: str, cols: Sequence[str]) -> DataFrame:
    """Distinct (batch, row) pairs: repeats inside a batch count once."""
    return staged.select(batch, *cols).distinct()


def key_violations(staged: DataFrame, key: str, batch: str, cols: Sequence[str]) -> DataFrame:
    """(batch, key, distinct_rows) for keys that break the key rule in their batch:
    a NULL key, or more than one distinct row for the key."""
    rows = staged_rows(staged, batch, cols)
    counts = rows.groupBy(batch, key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return counts.where(F.col(key).isNull() | (F.col("distinct_rows") > 1))


def batch_status(staged: DataFrame, key: str, batch: str, cols: Sequence[str]) -> DataFrame:
    """(batch, status) with status 'rejected' or 'loaded'."""
    bad = key_violations(staged, key, batch, cols).select(batch).distinct().withColumn("_bad", F.lit(True))
    every = staged.select(batch).distinct()
    return (every.join(bad, batch, "left")
            .select(batch, F.when(F.col("_bad"), F.lit("rejected")).otherwise(F.lit("loaded"))
                    .alias("status")))


def new_rows(target_keys: DataFrame, staged: DataFrame, status: DataFrame, key: str, batch: str,
             cols: Sequence[str], loaded_as: str = "loaded_batch") -> DataFrame:
    """Rows to insert, each with the batch that inserts it."""
    loaded = status.where(F.col("status") == "loaded").select(batch)
    rows = staged_rows(staged, batch, cols).join(loaded, batch, "left_semi")
    others = [c for c in cols if c != key]
    earliest = rows.groupBy(key).agg(F.min(F.struct(batch, *others)).alias("_r"))
    fresh = earliest.join(target_keys, key, "left_anti")
    return fresh.select(F.col(key), *[F.col(f"_r.{c}").alias(c) for c in others],
                        F.col(f"_r.{batch}").cast("int").alias(loaded_as)).select(*cols, loaded_as)


def audit(status: DataFrame, inserted: DataFrame, rows_at_start: Column, batch: str,
          loaded_as: str = "loaded_batch") -> DataFrame:
    """(batch, status, rows_before, rows_after, rows_added) per batch in batch order.

    The running count runs over the per-batch summary, one row per arrival.
    """
    added = inserted.groupBy(F.col(loaded_as).alias(batch)).agg(F.count(F.lit(1)).alias("_added"))
    per = status.join(added, batch, "left").withColumn(
        "rows_added", F.when(F.col("status") == "loaded", F.coalesce("_added", F.lit(0)))
        .otherwise(F.lit(0)).cast("long"))
    before = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum("rows_added").over(before), F.lit(0))
    return per.select(F.col(batch).cast("int"), "status",
                      (rows_at_start + prior).cast("long").alias("rows_before"),
                      (rows_at_start + prior + F.col("rows_added")).cast("long").alias("rows_after"),
                      "rows_added")


def accepted_rows(staged: DataFrame, key: str, batch: str, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of the batches that keep the key rule."""
    loaded = batch_status(staged, key, batch, cols).where(F.col("status") == "loaded").select(batch)
    return staged_rows(staged, batch, cols).join(loaded, batch, "left_semi")


def next_versions(current: DataFrame, accepted: DataFrame, key: str, batch: str, cols: Sequence[str]) -> DataFrame:
    """Continue each key's versions: its row in ``current`` and one for every later change.

    ``current`` holds ``cols``, ``version`` and ``from_batch`` (NULL for rows older than any batch). A
    row of ``accepted`` begins a version where it differs from the one before; NULL equals NULL. Rows
    up to the batch that began the current version are known already, and later ones that were applied
    before equal it, so batches that are applied again add nothing. ``to_batch`` is the batch that began the next version.
    """
    others = [c for c in cols if c != key]
    rows = current.select(*cols, "version", "from_batch", F.lit(False).alias("_staged")).unionByName(accepted.select(
        *cols, F.lit(None).cast("int").alias("version"), F.col(batch).alias("from_batch"), F.lit(True).alias("_staged")))
    by_key = Window.partitionBy(key)
    order = by_key.orderBy("_staged", F.asc_nulls_first("from_batch"))
    since = F.max(F.when(~F.col("_staged"), F.col("from_batch"))).over(by_key)
    later = rows.withColumn("_since", since).where(
        ~F.col("_staged") | F.col("_since").isNull() | (F.col("from_batch") > F.col("_since")))
    values = F.struct(*others)
    begun = later.withColumn("_same", F.lag(values).over(order).eqNullSafe(values)).where(~F.col("_same"))
    first = F.coalesce(F.first("version").over(order), F.lit(1))
    return begun.select(*cols, (first + F.row_number().over(order) - 1).cast("int").alias("version"),
                        F.col("from_batch").cast("int").alias("from_batch"),
                        F.lead("from_batch").over(order).cast("int").alias("to_batch"))
