"""Which values can be reached from which over directed links, in how few steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root


def reachable(links: DataFrame, source: str, target: str, steps: str = "steps") -> DataFrame:
    """(source, target, steps) for every two values joined by a chain of ``links``.

    ``steps`` is the length of the shortest chain. A value reaches itself only over a chain that
    leaves it and returns. NULL is a value like any other. Each round lengthens the chains found
    last by one link and keeps what is new, so cycles end; rounds are cut off by a checkpoint.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.struct(source).alias("_a"), F.struct(F.col(target).alias(source)).alias("_b")).distinct().checkpoint()
    found, last, length = pairs.withColumn("_n", F.lit(1)), pairs, 1
    onward = pairs.select(F.col("_a").alias("_b"), F.col("_b").alias("_c"))
    while True:
        length += 1
        last = (last.join(onward, "_b").select("_a", F.col("_c").alias("_b")).distinct()
                .join(found, ["_a", "_b"], "left_anti").checkpoint())
        if last.isEmpty():
            break
        found = found.unionByName(last.withColumn("_n", F.lit(length))).checkpoint()
    return found.select(F.col(f"_a.{source}").alias(source), F.col(f"_b.{source}").alias(target), F.col("_n").alias(steps))
