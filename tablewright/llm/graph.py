"""Connected components of a link table, by repeated joins that shrink every tree to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root

LINKS_PER_TASK = 100_000


def _packed(links: DataFrame, count: int) -> DataFrame:
    """``links`` in as many partitions as ``count`` links call for, one for each core at least.

    A pass shuffles several times, and every task of a shuffle leaves files. With as many tasks as
    shuffle partitions, the files of a small table would take far more room than its links.
    """
    return links.coalesce(max(links.sparkSession.sparkContext.defaultParallelism, count // LINKS_PER_TASK))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (columns a, b).

    Nodes without a link to another node are left out. Each pass hangs every neighbour of
    a node on the smallest one, first among its larger neighbours and then among its
    smaller ones, so long chains shrink by a constant factor. Passes end when no link
    changes; each is cut off with a reliable checkpoint.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = stars.count(), None
    while True:
        count = state[0]
        both = _packed(stars.union(stars.select("b", "a")), count)
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _packed(_packed(large, count).distinct(), count)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = _packed(_packed(small.union(lowest).where("a <> b"), count).distinct(), count).checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(leaves.select("component", "component").distinct())
