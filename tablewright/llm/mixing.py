"""Mixing sources to target weights by Poisson replication.

A source's target share of the mixture, divided by its present share, is the mean number of
times each of its documents should appear. Every document draws its own number of copies
from a Poisson distribution with that mean, by inverting the distribution at a point fixed by
a hash of the document, so a rerun gives the same mixture. The copies are then shuffled over
the whole output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablewright.llm.sampling import uniform
from tablewright.session import checkpoint_root, read_table

# Up to this size the table of sources goes to every task; beyond it Spark joins by shuffle.
BROADCAST_BYTES = 50_000_000


def poisson_steps(mean: float) -> list[float]:
    """P(X <= 0), P(X <= 1), ... as far as a double can tell them apart."""
    steps: list[float] = []
    total, k = 0.0, 0
    while True:
        chance = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        total += chance
        steps.append(total)
        if k >= mean and chance < 2.0 ** -60:
            return steps
        k += 1


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat and drop documents so that sources reach their target shares of the characters.

    ``weights`` maps a source to its weight; a source that is not named gets none and goes.
    Without ``weights`` a source weighs its own number of characters to the power ``flatten``:
    1 keeps the mixture, 0 gives every source the same. ``size`` is the expected length of the
    mixture as a multiple of the input's. A NULL source is a source like any other, named by
    None. Returns the rows of ``docs`` with copy (1, 2, ...), in random order. A source
    without any text has no share to reach; its documents appear ``size`` times on average.
    """
    docs = docs.drop("copy")
    length = F.coalesce(F.length("text"), F.lit(0)).cast("double")
    if weights is None:
        weight = F.pow("chars", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sources = docs.groupBy("source").agg(F.sum(length).alias("chars")).withColumn("weight", weight)
    filled = F.col("chars") > 0
    totals = sources.agg(F.sum(F.when(filled, F.col("weight"))).alias("weight"), F.sum("chars").alias("chars")).first()
    scale = size * (totals["chars"] or 0.0) / (totals["weight"] or 1.0)
    wanted = F.lit(weights is None) | (F.col("weight") > 0)
    mean = F.when(filled, F.col("weight") / F.col("chars") * F.lit(scale)).when(wanted, F.lit(float(size))).otherwise(0.0)
    steps = F.udf(poisson_steps, ArrayType(DoubleType()))
    checkpoint_root(docs.sparkSession)
    rates = sources.select(F.col("source").alias("_source"), steps(mean).alias("_steps")).checkpoint()
    taken = rates.agg(F.sum(100 + 8 * F.size("_steps") + 4 * F.coalesce(F.length("_source"), F.lit(0)))).first()[0]
    if (taken or 0) <= BROADCAST_BYTES:
        # Documents stay where they are; dealt by source, the largest source would be one task.
        rates = F.broadcast(rates)

    point = uniform("doc_id", F.xxhash64("text"), seed=seed)
    copies = F.size(F.filter("_steps", lambda step: step <= point))
    drawn = (docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_copies", copies).where("_copies > 0")
             .withColumn("copy", F.explode(F.expr("sequence(1, _copies)")))
             .select(*docs.columns, "copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return (drawn.repartition(F.pmod(place, F.lit(2 ** 31 - 1)))
            .sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "doc_id", "copy")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that small sources count for more and large ones for less."""
    return mix_sources(read_table(spark, folder, "documents"))
