"""Which spans of time overlap, without comparing them in pairs.

The work follows the number of spans, not of overlaps. Every key's time is cut into chunks that
hold about equally many starts and ends, so a busy key is spread over many tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import with_previous
from tablewright.operators.timeline import BROADCAST_ROWS, DEFAULT_CHUNK_ROWS

# Ship this module's functions with the task, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEFORE_ALL = -2 ** 62


def sums_below(u: np.ndarray, v: np.ndarray, weight: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """For each row that ``asks``, the weights of all others with u at most its own and v below its own.

    The rows stand by v and are sorted by their place in u, one binary digit at a time. Two rows part
    at the highest digit in which their places differ; there the later one collects the earlier one.
    """
    place = np.empty(len(u), np.int64)
    place[np.lexsort((asks, u))] = np.arange(len(u))
    order = np.lexsort((~asks, v))
    place, weight = place[order], np.where(asks, 0, weight)[order]
    found = np.zeros(len(u), np.int64)
    for digit in reversed(range(len(u).bit_length())):
        upper = place >> digit & 1 == 1
        lower = np.where(upper, 0, weight)
        before = np.cumsum(lower) - lower
        family = place >> digit + 1
        found += np.where(upper, before - before[np.searchsorted(family, family)], 0)
        step = np.argsort(place >> digit, kind="stable")
        place, weight, found, order = place[step], weight[step], found[step], order[step]
    out = np.empty_like(found)
    out[order] = found
    return out[asks]


def _with_chunks(spans: DataFrame, by: str, chunk_rows: int) -> DataFrame:
    """Add ``_cs`` and ``_ce``, the chunks of a span's start and end; chunks rise with time from 0."""
    largest = spans.groupBy(by).count().agg(F.max("count")).first()[0] or 0
    n = -(-2 * largest // chunk_rows)
    if n <= 1:
        return spans.withColumns({"_cs": F.lit(0), "_ce": F.lit(0)})
    cuts = (spans.select(by, F.explode(F.array("_s", "_e")).alias("_t")).groupBy(by)
            .agg(F.percentile_approx("_t", [i / n for i in range(1, n)]).alias("_cuts")).checkpoint(eager=True))

    def chunk(time: str) -> Column:
        return F.size(F.filter("_cuts", lambda cut: cut <= F.col(time)))

    cuts = F.broadcast(cuts) if cuts.count() * n <= BROADCAST_ROWS else cuts
    return spans.join(cuts, by).withColumns({"_cs": chunk("_s"), "_ce": chunk("_e")}).drop("_cuts")


def _max_before(rows: DataFrame, value: Column, out: str, by: str) -> DataFrame:
    """Add the greatest ``value`` of the key's rows before each row, by start and the longest first."""
    order = Window.partitionBy(by, "_cs").orderBy("_s", F.desc("_e"), "_o").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(by).orderBy("_cs").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(by, "_cs").agg(F.max(value).alias("_max")).select(by, "_cs", F.max("_max").over(earlier).alias("_handed"))
    return (rows.withColumn(out, F.max(value).over(order)).join(chunks, [by, "_cs"])
            .withColumn(out, F.greatest(out, "_handed")).drop("_handed"))


def _longest(spans: DataFrame, by: str) -> DataFrame:
    """(by, _o, _s, _l): seconds of overlap, among them each span's longest.

    A span inside another one overlaps it with its whole length. Any other span, a host, has its
    longest overlap with the host before it, the host after it or a span that stands between them.
    """
    rows = _max_before(spans, F.col("_e"), "_reach", by)
    host = F.when(F.col("_reach").isNull() | (F.col("_e") > F.col("_reach")), F.struct("_s", "_o"))
    rows = _max_before(rows, host, "_host", by)
    length = F.least("_e", "_reach") - F.col("_s")
    both = F.explode(F.array(F.struct("_s", "_o"), F.col("_host"))).alias("_span")
    return rows.where(F.col("_reach") > F.col("_s")).select(by, length.alias("_l"), both).select(by, "_span._o", "_span._s", "_l")


def _owners_met(spans: DataFrame, by: str) -> DataFrame:
    """(by, _o, _s, _n): parts of the number of owners, its own included, that a span meets.

    An owner counts with the first of its spans that ends after the start: one that begins before the
    end, while the owner's previous span is over by the start. These are all spans with both marks
    less those that are over by the start themselves.
    """
    spans = with_previous(spans.withColumn("_key", F.struct(by, "_o")), ["_e", "_ce"], "_key", "_s", "_cs").drop("_key")
    spans = spans.withColumns({"_p": F.coalesce("previous._e", F.lit(BEFORE_ALL)), "_cp": F.coalesce("previous._ce", F.lit(-1))}).drop("previous")
    spans = spans.checkpoint(eager=True)

    def row(side: int, chunk: Column | str, u: Column | str, v: Column | str, weight: int) -> Column:
        names = {"_side": F.lit(side), "_chunk": chunk, "_u": u, "_v": v, "_w": F.lit(weight)}
        types = ["int", "int", "long", "long", "long"]
        return F.struct(*[(F.col(c) if isinstance(c, str) else c).cast(t).alias(name) for (name, c), t in zip(names.items(), types)])

    # Marks in the chunk of the start are compared by time; earlier ones only need the chunk of the end.
    first, over = F.lit(BEFORE_ALL), F.col("_cs") - 1
    rows = spans.select(by, "_o", "_s", F.explode(F.array(
        row(0, "_cp", "_p", "_s", 1), row(0, "_ce", "_e", first, -1), row(0, "_cs", "_s", "_e", 0),
        row(1, "_cs", "_cp", "_s", 1), row(1, "_ce", over, "_e", 0))).alias("_row")).select(by, "_o", "_s", "_row.*").where("_chunk >= 0")

    def count(table: pa.Table) -> pa.Table:
        u, v, weight = (table.column(c).to_numpy() for c in ("_u", "_v", "_w"))
        asks = weight == 0
        return table.filter(pa.array(asks)).select([by, "_o", "_s"]).append_column("_n", pa.array(sums_below(u, v, weight, asks)))

    types = {f.name: f.dataType.simpleString() for f in spans.schema}
    near = rows.groupBy(by, "_side", "_chunk").applyInArrow(count, f"`{by}` {types[by]}, _o {types['_o']}, _s {types['_s']}, _n long")
    marks = F.explode(F.array(F.struct(F.col("_cp").alias("u"), F.col("_cs").alias("v"), F.lit(1).alias("w")),
                              F.struct(F.col("_ce").alias("u"), F.lit(-1).alias("v"), F.lit(-1).alias("w"))))
    cells = spans.select(by, marks.alias("_m")).groupBy(by, "_m.u", "_m.v").agg(F.sum("_m.w").alias("w"))
    pairs = spans.select(by, "_cs", "_ce").distinct()
    started = cells.join(pairs.select(by, "_cs").distinct(), by).where("u < _cs").groupBy(by, "_cs", "v").agg(F.sum("w").alias("w"))
    far = started.join(pairs, [by, "_cs"]).where("v < _ce").groupBy(by, "_cs", "_ce").agg(F.sum("w").alias("_n")).checkpoint(eager=True)
    far = F.broadcast(far) if far.count() <= BROADCAST_ROWS else far
    return near.union(spans.join(far, [by, "_cs", "_ce"]).select(by, "_o", "_s", "_n"))


def with_overlaps(spans: DataFrame, by: str, owner: str, start: str, end: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``others`` and ``longest``: how many other owners have a span of the same ``by`` that
    overlaps a row's span, and for how many seconds the longest of these overlaps lasts.

    Times are epoch seconds; spans that only touch don't overlap. An owner's spans of one ``by`` must
    not overlap each other.
    """
    long = spans.where((F.col(end) > F.col(start)) & F.col(by).isNotNull() & F.col(owner).isNotNull()).select(
        by, F.col(owner).alias("_o"), F.col(start).cast("long").alias("_s"), F.col(end).cast("long").alias("_e"))
    long = _with_chunks(long, by, chunk_rows).checkpoint(eager=True)
    parts = _owners_met(long, by).withColumn("_l", F.lit(0).cast("long")).unionByName(_longest(long, by).withColumn("_n", F.lit(0).cast("long")))
    found = parts.groupBy(by, "_o", "_s").agg((F.sum("_n") - 1).alias("_n"), F.max("_l").alias("_l")).select(
        by, F.col("_o").alias(owner), F.col("_s").alias(start), "_n", "_l")
    return spans.join(found, [by, owner, start], "left").select(
        *spans.columns, F.coalesce("_n", F.lit(0)).alias("others"), F.coalesce("_l", F.lit(0)).alias("longest"))
