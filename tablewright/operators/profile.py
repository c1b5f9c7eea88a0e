"""Profiling operators: shapes, NULL reports, missing-value figures, distributions.

Every per-column report is one aggregation over the table (one scan however many
columns there are), turned into long form with ``unpivot`` where a row per column
is wanted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.clean import is_missing, missing_count, nan_to_null
from tablewright.operators.ordered import table_running_sums
from tablewright.operators.quantiles import exact_quantiles


def null_counts(df: DataFrame) -> DataFrame:
    """One row; each column holds the NULL count of the input column of the same name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_counts_long(df: DataFrame) -> DataFrame:
    """(col_name, null_count): one row per input column."""
    wide = null_counts(df)
    return wide.unpivot([], df.columns, "col_name", "null_count")


def missing_percent(df: DataFrame) -> DataFrame:
    """(col_name, pct): whole-number percentage missing (NULL or NaN), halves to even."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    pcts = wide.select(*[F.bround(F.col(c) * 100.0 / F.col("_rows"), 0).cast("int").alias(c)
                         for c in df.columns])
    return pcts.unpivot([], df.columns, "col_name", "pct")


def missing_distribution(df: DataFrame) -> DataFrame:
    """(num_missing, n): how many rows miss 0, 1, 2, ... values."""
    return (df.select(missing_count(df).alias("num_missing")).groupBy("num_missing")
            .agg(F.count(F.lit(1)).alias("n")))


def missing_cells(df: DataFrame, id_col: str) -> DataFrame:
    """(id, col_name) for every missing cell: the long form of per-column missing flags."""
    names = F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in df.columns])
    return (df.select(F.col(id_col), F.explode(F.filter(names, lambda x: x.isNotNull()))
                      .alias("col_name")))


def missing_map(df: DataFrame, order: str, block_rows: int = 1000) -> DataFrame:
    """(block, col_name, missing_share) per block of ``block_rows`` rows in ``order``.

    The rank of each row comes from a whole-table running count over range blocks,
    never from one unpartitioned window.
    """
    names = df.columns
    flags = df.select(F.col(order).alias("_order"),
                      *[is_missing(df, c).cast("int").alias(f"_m{i}") for i, c in enumerate(names)],
                      F.lit(1).cast("long").alias("_one"))
    ranked = table_running_sums(flags, {"_rank": "_one"}, ["_order"], result_type="long")
    blocks = ranked.withColumn("block", F.floor((F.col("_rank") - 1) / block_rows).cast("long"))
    shares = blocks.groupBy("block").agg(
        *[(F.sum(f"_m{i}") / F.count(F.lit(1))).alias(c) for i, c in enumerate(names)])
    return shares.unpivot(["block"], names, "col_name", "missing_share")


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """(col_name, n, mean, std, min, p25, p50, p75, max) over non-missing values.

    Quartiles interpolate linearly at q·(n − 1), as pandas does, and are exact by
    default (see ``operators.quantiles``); ``approx`` switches to the mergeable sketch
    of ``percentile_approx`` (rank error about 1/accuracy).
    """
    values = nan_to_null(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    long = values.unpivot([], list(cols), "col_name", "v")
    # A NULL per column is added so that a table without rows still gives every column.
    named = df.sparkSession.createDataFrame([(c, None) for c in cols], "col_name string, v double")
    moments = long.unionByName(named).groupBy("col_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    names = ["p25", "p50", "p75"]
    if approx:
        sketch = F.percentile_approx("v", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)]), accuracy)
        quart = long.groupBy("col_name").agg(sketch.alias("_q")).select(
            "col_name", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    else:
        quart = exact_quantiles(long, "col_name", "v", [0.25, 0.5, 0.75], names).drop("n")
    return (moments.join(quart, "col_name", "left")
            .select("col_name", "n", "mean", "std", "min", *names, "max"))


def histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """(bin, lower, upper, n) in ``bins`` equal-width bins over the non-missing values.

    Empty bins are listed; the maximum falls in the last bin; when min = max every value
    is in bin 0 and every bound is the minimum. min and max are scalar subqueries.
    """
    values = nan_to_null(df.select(col), [col]).where(F.col(col).isNotNull())
    lo = values.select(F.min(col)).scalar()
    hi = values.select(F.max(col)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col(col) - lo) / width).cast("int")
    b = F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", (lo + F.col("bin") * width).alias("lower"),
                      (lo + (F.col("bin") + 1) * width).alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, col: str, by: str, whisker: float = 1.5) -> DataFrame:
    """Per group: n, quartiles (linear interpolation), whiskers at the furthest values within
    ``whisker``·IQR of the quartiles, and the number of values outside them."""
    values = (nan_to_null(df.select(F.col(by).alias("_g"), F.col(col).alias("_v")), ["_v"])
              .where(F.col("_v").isNotNull()))
    quart = exact_quantiles(values, "_g", "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = quart.select(F.col("_g").alias("_fg"),
                          (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col("_v")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    marks = (values.join(fences, F.col("_g").eqNullSafe(F.col("_fg")), "inner")
             .groupBy(F.col("_g").alias("_mg")).agg(
                 F.min(F.when(inside, v)).alias("lower_whisker"),
                 F.max(F.when(inside, v)).alias("upper_whisker"),
                 F.count_if(~inside).alias("outliers")))
    return (quart.join(marks, F.col("_g").eqNullSafe(F.col("_mg")), "left")
            .select(F.col("_g").alias(by), "n", "q1", "median", "q3", "lower_whisker",
                    "upper_whisker", "outliers"))


def top_groups(df: DataFrame, keys: Sequence[str], k: int = 20,
               count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent key combinations with a rank 1..k (NULL keys grouped together);
    ties go by the keys ascending, NULL first and NaN after every number."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.desc(count_name)] + [F.asc_nulls_first(c) for c in keys]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def shape(df: DataFrame, name: str) -> DataFrame:
    """(table_name, n_rows, n_cols)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"))


def frequencies(df: DataFrame, by: Column | str, count_name: str = "n") -> DataFrame:
    """Rows per value of ``by``, the NULL value included."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias(count_name))


def key_counts(df: DataFrame, keys: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Rows (or non-NULL ``id_col`` values) per key combination, NULL keys grouped together."""
    counted = F.count(id_col) if id_col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias("n"))


def check_key(df: DataFrame, keys: Sequence[str], nullable: bool = False) -> DataFrame:
    """Rows breaking a primary key (``nullable=False``: no NULL part, no repeats) or a unique
    index (``nullable=True``: repeats allowed when a key part is NULL): the offending key
    values with their row count and the reason."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    repeated = (F.col("n") > 1) & (~has_null if nullable else F.lit(True))
    reason = F.when(~F.lit(nullable) & has_null, F.lit("null key")).when(repeated, F.lit("repeated key"))
    return counts.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    return "text" if isinstance(dtype, T.StringType) else "time"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, col_name, kind, n_missing, n_distinct, min_value, max_value, mean_value,
    min_length, max_length): one row per column of every table, empty tables included.

    ``kind`` is numeric, text or time. NULL and NaN are missing. Values are first counted per
    column and value, where they are, so a frequent value travels once per task; long texts
    travel as their SHA-256.
    """
    parts, columns = [], []
    for table, df in tables.items():
        cells = []
        for i, f in enumerate(df.schema.fields):
            c, kind = F.col(f"`{f.name}`"), _kind(f.dataType)
            columns.append((table, i, f.name, kind))
            if kind == "text":
                value = F.when(F.length(c) > 64, F.concat(F.lit("sha256 "), F.sha2(c, 256))).otherwise(
                    F.concat(F.lit("text "), c))
            elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                value = F.when(~F.isnan(c), (c + F.lit(0.0)).cast("string"))  # -0.0 is 0.0
            else:
                value = (F.unix_micros(c) if isinstance(f.dataType, T.TimestampType) else c).cast("string")
            number = (c if kind == "numeric" else F.lit(None)).cast("double")
            length = F.length(c) if kind == "text" else F.lit(None).cast("int")
            cells.append(F.struct(F.lit(i).alias("_i"), value.alias("_value"), number.alias("_number"),
                                  length.alias("_length")))
        parts.append(df.select(F.explode(F.array(*cells)).alias("_c")).select(F.lit(table).alias("table_name"), "_c.*"))
    values = reduce(DataFrame.unionByName, parts).groupBy("table_name", "_i", "_value").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_number").alias("_number"), F.first("_length").alias("_length"))
    known = F.col("_value").isNotNull()
    number = F.when(known, F.col("_number"))
    figures = values.groupBy("table_name", "_i").agg(
        F.sum(F.when(known, 0).otherwise(F.col("_n"))).alias("n_missing"), F.count("_value").alias("n_distinct"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.try_divide(F.sum(number * F.col("_n")), F.sum(F.when(number.isNotNull(), F.col("_n")))).alias("mean_value"),
        F.min("_length").alias("min_length"), F.max("_length").alias("max_length"))
    every = next(iter(tables.values())).sparkSession.createDataFrame(
        columns, "table_name string, _i int, col_name string, kind string")
    return every.join(figures, ["table_name", "_i"], "left").select(
        "table_name", "col_name", "kind", F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        "min_value", "max_value", "mean_value", "min_length", "max_length")


def describe_text(df: DataFrame) -> DataFrame:
    """(col_name, n, n_distinct, top_value, top_count) of every column of ``df``, as text.

    Of equally frequent values the first by code point is the top one. Values are counted first,
    so a column's summary reads its different values only.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
    counts = df.select(cells.alias("c")).groupBy("c.col_name", "c.value").agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("value").isNotNull()
    # min over (falling count, value) is the top value.
    top = F.min(F.when(known, F.struct((-F.col("_n")).alias("_m"), "value")))
    found = counts.groupBy("col_name").agg(F.sum(F.when(known, F.col("_n"))).alias("_s"), F.count("value").alias("n_distinct"), top.alias("_top"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "col_name string")  # an empty table has them too
    return names.join(found, "col_name", "left").select(
        "col_name", *[F.coalesce(c, F.lit(0)).alias(n) for c, n in (("_s", "n"), ("n_distinct", "n_distinct"))],
        F.col("_top.value").alias("top_value"), F.coalesce(-F.col("_top._m"), F.lit(0)).alias("top_count"))
