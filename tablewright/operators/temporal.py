"""Joins, frames and groups by time that never gather a busy key in one task.

Lookups with a time limit cut every key into buckets as long as the limit; a row can then only
concern its own bucket and the next one, so it is lent to that one and no further. Runs of rows
are followed across the chunks that busy entities are cut into (see ``operators.timeline``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import with_previous
from tablewright.operators.timeline import DEFAULT_CHUNK_ROWS, carry_forward, with_time_chunks

MICROS = 1_000_000


def _lent(df: DataFrame, within: int) -> DataFrame:
    """Each row in its own time bucket (``_own``) and in the next one."""
    own = F.floor(F.col("_t") / F.lit(within * MICROS))
    lent = F.explode(F.array(F.struct(own.alias("_bucket"), F.lit(True).alias("_own")),
                             F.struct((own + 1).alias("_bucket"), F.lit(False).alias("_own"))))
    return df.withColumn("_lent", lent).select("*", "_lent.*").drop("_lent")


def latest_before(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, within: int,
                  out: str = "match") -> DataFrame:
    """As-of join: ``left`` with the latest ``right`` row of the same key at or before its time.

    ``out`` is that row as a struct, NULL if there is none at most ``within`` seconds earlier.
    NULL keys are equal to each other. ``right`` should have one row for each key and time.
    """
    keys = [F.col(c) for c in by]
    later = left.select(*keys, F.unix_micros(time).alias("_t"), F.struct(*left.columns).alias("_row"))
    later = later.withColumn("_bucket", F.floor(F.col("_t") / F.lit(within * MICROS)))
    earlier = _lent(right.select(*keys, F.unix_micros(time).alias("_t"), F.struct(*right.columns).alias("_found")), within)
    rows = earlier.drop("_own").unionByName(later, allowMissingColumns=True)
    # At one time the row to be found stands first.
    upto = (Window.partitionBy(*by, "_bucket").orderBy("_t", F.col("_row").isNotNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last(F.when(F.col("_found").isNotNull(), F.struct("_t", "_found")), ignorenulls=True).over(upto)
    found = rows.withColumn("_last", last).where(F.col("_row").isNotNull())
    near = F.col("_t") - F.col("_last._t") <= F.lit(within * MICROS)
    return found.select("_row.*", F.when(near, F.col("_last._found")).alias(out))


def with_trailing(df: DataFrame, by: Sequence[str], time: str, within: int,
                  aggregates: Mapping[str, Column]) -> DataFrame:
    """Add aggregates over the rows of the same key that are up to ``within`` seconds earlier.

    Rows of the same time, the row itself included, don't count.
    """
    frame = Window.partitionBy(*by, "_bucket").orderBy("_t").rangeBetween(-within * MICROS, -1)
    lent = _lent(df.withColumn("_t", F.unix_micros(time)), within)
    return (lent.select("*", *[column.over(frame).alias(name) for name, column in aggregates.items()])
            .where("_own").drop("_t", "_bucket", "_own"))


def with_run_start(rows: DataFrame, begins: Column, cols: Sequence[str], entity: str, time: str) -> DataFrame:
    """Add ``run_start``: the time at which the run of rows that a row belongs to began.

    ``rows`` has one row per entity and second, cut into ``_chunk``. ``begins`` says whether a row
    begins a run; it may look at ``previous``, the struct of ``time`` and ``cols`` of the row before.
    """
    marked = with_previous(rows, cols, entity, time, "_chunk").withColumn(
        "run_start", F.when(F.col("previous").isNull() | begins, F.col(time))).drop("previous")
    if "_split" not in rows.columns:
        marked = marked.withColumn("_split", F.lit(True))
    return carry_forward(marked, ["run_start"], entity=entity, time=time).drop("_next", "_split")


def sessions(events: DataFrame, entity: str, time: str, gap: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """(entity, started, ended, events): events of an entity at most ``gap`` seconds apart are one session.

    ``time`` is in epoch seconds. A session has no greatest length and is followed across the
    chunks of a busy entity.
    """
    chunked = with_time_chunks(events.select(entity, time), entity, time, chunk_rows).where(F.col(time).isNotNull())
    seconds = chunked.groupBy(entity, "_chunk", time).agg(F.count(F.lit(1)).alias("_n"), F.max("_split").alias("_split"))
    runs = with_run_start(seconds, F.col(time) - F.col(f"previous.{time}") > gap, [], entity, time)
    return runs.groupBy(entity, F.col("run_start").alias("started")).agg(F.max(time).alias("ended"), F.sum("_n").alias("events"))
