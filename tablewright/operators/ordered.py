"""Order-dependent operators: numbering, keyed running sums and fills, and whole-table scans.

Keyed operators use ordinary windows partitioned by their key. Whole-table scans
(a running total or a fill-down over the entire table in one order) never use an
unpartitioned window, which would put every row in one task. Instead the table is
range-partitioned on the order, frozen with a reliable checkpoint so every branch
sees the same blocks, scanned per block, and each block receives a carry-in from a
summary that has one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root


def number_within(df: DataFrame, by: str, order: Sequence[str], chunk: str,
                  out: str = "seq") -> DataFrame:
    """1, 2, 3, ... per ``by`` in ``order`` without gaps, computed per (by, chunk).

    ``chunk`` must rise with ``order`` inside each key (e.g. a time bucket). Each chunk
    is numbered locally and offset by the row count of the key's earlier chunks, so a
    hot key is spread over many tasks. Rows with a NULL ``by`` or ``chunk`` are not
    numbered; wrap a nullable key in a struct (``F.struct(key)``) to number them too.
    Partition the input by (by, chunk) beforehand to reuse that shuffle.
    """
    w = Window.partitionBy(by, chunk).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Row number and chunk size come from one window; the chunk summary is read off the
    # same rows, so the input is shuffled and sorted once.
    local = (df.withColumn("_local", F.row_number().over(w))
             .withColumn("_size", F.count(F.lit(1)).over(whole)))
    sizes = local.where(F.col("_local") == 1).select(by, chunk, F.col("_size").alias("_n"))
    before = Window.partitionBy(by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [by, chunk], "inner")
            .withColumn(out, (F.col("_local") + F.col("_off")).cast("int"))
            .drop("_local", "_off", "_size"))


def with_previous(df: DataFrame, cols: Sequence[str], by: str, order: str, chunk: str,
                  out: str = "previous") -> DataFrame:
    """Add ``out``: ``order`` and ``cols`` of the row before this one in its ``by`` group, as a
    struct (NULL on the first row).

    As in ``number_within``, rows are worked through per (by, chunk) and ``chunk`` rises with
    ``order``; each chunk's last row is handed on to the group's next chunk.
    """
    row = F.struct(order, *cols)
    w = Window.partitionBy(by, chunk).orderBy(order)
    last = df.groupBy(by, chunk).agg(F.max(row).alias("_last"))
    handed = last.select(by, chunk, F.lag("_last").over(Window.partitionBy(by).orderBy(chunk)).alias("_handed"))
    return (df.withColumn(out, F.lag(row).over(w))
            .join(handed.where(F.col("_handed").isNotNull()), [by, chunk], "left")
            .withColumn(out, F.coalesce(out, "_handed")).drop("_handed"))


def running_sums(df: DataFrame, cols: dict[str, str], by: Sequence[str], order: Sequence[str],
                 result_type: str | None = None) -> DataFrame:
    """Cumulative sums per key in ``order``, up to and including each row.

    ``cols`` maps output -> input column. A NULL amount adds nothing; before any
    non-NULL amount the total is 0. Decimal inputs sum exactly.
    """
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    out = df
    for name, src in cols.items():
        total = F.coalesce(F.sum(src).over(w), F.lit(0))
        out = out.withColumn(name, total.cast(result_type) if result_type else total)
    return out


def fill_down(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: Sequence[str],
              out: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL by the key's nearest earlier non-NULL value in ``order``."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    res = df
    for c in cols:
        res = res.withColumn((out or {}).get(c, c), F.last(c, ignorenulls=True).over(w))
    return res


def _frozen_blocks(df: DataFrame, order: Sequence[Column | str], n_blocks: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = n_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_block", F.spark_partition_id())
    # A reliable checkpoint pins the sampled range boundaries: the summary and the
    # per-block scan below read the same materialized blocks.
    return ranged.checkpoint(eager=True)


def table_scan(df: DataFrame, order: Sequence[Column | str], *, by: Sequence[str] = (),
               sums: dict[str, str] | None = None, fills: Sequence[str] = (),
               result_type: str | None = None, n_blocks: int | None = None) -> DataFrame:
    """Running sums and fill-downs in one total ``order``, over the whole table or per key.

    ``sums`` maps output -> input column: the sum up to and including the row (a NULL
    adds nothing, 0 before any value). ``fills`` replaces NULL by the nearest earlier
    non-NULL value (NULL before the first). With ``by`` both restart at every key, and
    ``order`` must start with the key columns.

    The table is range-partitioned on ``order`` and frozen, so a key or the whole table
    is spread over many blocks; each block scans locally and takes a carry-in from a
    summary with one row per (block, key). Without keys that summary is bounded by the
    block count and is broadcast.
    """
    sums = dict(sums or {})
    keyed = df.withColumn("_key", F.struct(*[F.col(k) for k in by])) if by else df
    blocks = _frozen_blocks(keyed, order, n_blocks)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    keys = ["_key"] if by else []  # the struct keeps NULL keys joinable
    aggs = [F.sum(src).alias(f"_b_{name}") for name, src in sums.items()]
    aggs += [F.max(F.when(F.col(c).isNotNull(),
                          F.struct(*[oc.alias(f"_o{i}") for i, oc in enumerate(order_cols)],
                                   F.col(c).alias("_v"))))["_v"].alias(f"_f_{c}") for c in fills]
    summary = blocks.groupBy("_block", *keys).agg(*aggs)
    prior = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_block", *keys,
        *[F.coalesce(F.sum(f"_b_{name}").over(prior), F.lit(0)).alias(f"_c_{name}") for name in sums],
        *[F.last(f"_f_{c}", ignorenulls=True).over(prior).alias(f"_cf_{c}") for c in fills])
    w = Window.partitionBy("_block", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    side = F.broadcast(carry) if not keys else carry
    scanned = blocks.join(side, ["_block", *keys], "inner")
    for name, src in sums.items():
        total = F.coalesce(F.sum(src).over(w), F.lit(0)) + F.col(f"_c_{name}")
        scanned = scanned.withColumn(name, total.cast(result_type) if result_type else total)
    for c in fills:
        scanned = scanned.withColumn(c, F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"_cf_{c}")))
    return scanned.drop("_block", *keys, *[f"_c_{n}" for n in sums], *[f"_cf_{c}" for c in fills])


def table_running_sums(df: DataFrame, cols: dict[str, str], order: Sequence[Column | str],
                       result_type: str = "decimal(38,2)", n_blocks: int | None = None,
                       by: Sequence[str] = ()) -> DataFrame:
    """Cumulative sums over the whole table (or per key) in one total ``order``."""
    return table_scan(df, order, by=by, sums=cols, result_type=result_type, n_blocks=n_blocks)


def table_fill_down(df: DataFrame, cols: Sequence[str], order: Sequence[Column | str],
                    by: Sequence[str] = (), n_blocks: int | None = None) -> DataFrame:
    """Replace NULL by the nearest earlier non-NULL value over the whole table (or within
    each key) in ``order``; values before the first non-NULL stay NULL."""
    return table_scan(df, order, by=by, fills=cols, n_blocks=n_blocks)


def assign_ids(new_rows: DataFrame, order: Sequence[str], start_after: Column | int = 0,
               out: str = "id") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` after ``start_after`` (e.g. a target's highest id),
    the way an auto-increment key would, using the whole-table running count."""
    counted = table_running_sums(new_rows.withColumn("_one", F.lit(1).cast("long")),
                                 {"_rank": "_one"}, order, result_type="long")
    offset = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return counted.withColumn(out, (F.col("_rank") + offset).cast("long")).drop("_one", "_rank")
