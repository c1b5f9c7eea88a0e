"""Exact quantiles by linear interpolation, computed without gathering a group in one task.

The value at 0-based rank r of a group's ascending values is found from cumulative
counts: values are first reduced to (group, value, count) pairs (map-side), the pairs
are range-partitioned on (group, value) and frozen, each block accumulates its counts
with a window, and a per-(block, group) summary supplies the counts of earlier blocks.
Each group then needs only the two values around q·(n − 1) for every q, which is what
pandas, Spark's ``percentile`` and SQL ``quantile_cont`` interpolate between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import _frozen_blocks


def exact_quantiles(values: DataFrame, group: str | None, value: str, qs: Sequence[float],
                    out: Sequence[str] | None = None, n_blocks: int | None = None) -> DataFrame:
    """One row per group with a non-NULL value: ``group`` (when given), ``n`` and one column
    per quantile (``out`` names, default ``q0``, ``q1``, ...). NULL values are ignored."""
    names = list(out) if out else [f"q{i}" for i in range(len(qs))]
    # The group travels as a one-field struct: never NULL itself, so a NULL group key
    # survives the equi-joins below and still partitions and sorts by its value.
    g = F.struct((F.col(group) if group else F.lit(0)).alias("k"))
    pairs = (values.select(g.alias("_g"), F.col(value).cast("double").alias("_v"))
             .where(F.col("_v").isNotNull())
             .groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")))
    blocks = _frozen_blocks(pairs, ["_g", "_v"], n_blocks)
    summary = blocks.groupBy("_block", "_g").agg(F.sum("_c").alias("_bc"))
    prior = Window.partitionBy("_g").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_block", "_g",
                           F.coalesce(F.sum("_bc").over(prior), F.lit(0)).alias("_carry"),
                           F.sum("_bc").over(Window.partitionBy("_g")).alias("_n"))
    upto = Window.partitionBy("_block", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    ranked = (blocks.join(carry, ["_block", "_g"], "inner")
              .withColumn("_end", F.col("_carry") + F.sum("_c").over(upto))
              .withColumn("_start", F.col("_end") - F.col("_c")))

    # Every row knows its group's size, so it can tell by itself whether a wanted rank falls
    # on it; each task passes on at most two values per quantile and group.
    def at_rank(rank):
        return F.max(F.when((rank >= F.col("_start")) & (rank < F.col("_end")), F.col("_v")))

    wanted = [F.lit(float(q)) * (F.col("_n") - 1) for q in qs]
    res = ranked.groupBy("_g", "_n").agg(*[
        at_rank(end(pos)).alias(f"_{side}{i}")
        for i, pos in enumerate(wanted) for side, end in (("lo", F.floor), ("hi", F.ceil))])
    cols = [F.col("_g.k").alias(group)] if group else []
    cols.append(F.col("_n").cast("long").alias("n"))
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo_r, hi_r = F.floor(pos), F.ceil(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        # Linear interpolation as numpy (and so pandas) rounds it: from the nearer end.
        t = pos - lo_r
        value_at = (F.when(lo_r == hi_r, lo).when(t < 0.5, lo + (hi - lo) * t)
                    .otherwise(hi - (hi - lo) * (1 - t)))
        cols.append(value_at.alias(names[i]))
    return res.select(*cols)
