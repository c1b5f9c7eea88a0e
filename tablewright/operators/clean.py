"""Cleaning operators: casts, de-duplication, filling and imputation, missing-value flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import lenient_double, lenient_int


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns leniently: ``int`` goes through double (fraction dropped toward zero),
    ``double`` accepts any numeric text; unreadable values become NULL."""
    conv = {}
    for name, kind in types.items():
        if kind == "int":
            conv[name] = lenient_int(name)
        elif kind == "double":
            conv[name] = lenient_double(name)
        else:
            conv[name] = F.col(name).try_cast(kind)
    return df.withColumns(conv)


def lowercase(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Lowercase the given string columns, or every string column; NULL stays NULL."""
    names = cols if cols is not None else [f.name for f in df.schema.fields
                                           if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.lower(F.col(c)) for c in names})


def dedup_by(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key (NULL equal to NULL), the row with the smallest ``order`` value.

    Runs as an aggregation of ``min(struct(order, row))``, which is combined map-side
    before the shuffle, so a key holding a large share of the rows stays cheap.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) for c in keys], F.col(f"_best.{order}").alias(order),
                         *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_count(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Number of missing values in the row over ``cols`` (all columns by default), as int."""
    names = list(cols) if cols is not None else df.columns
    return sum((is_missing(df, c).cast("int") for c in names), F.lit(0)).cast("int")


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating-point columns."""
    names = cols if cols is not None else [f.name for f in df.schema.fields
                                           if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in names})


def exact_median(df: DataFrame, col: str) -> Column:
    """The exact median of the non-missing values as a scalar Column (mean of the two middle
    values for an even count), computed once as a scalar subquery."""
    from tablewright.operators.quantiles import exact_quantiles
    values = nan_to_null(df.select(col), [col]) if isinstance(
        df.schema[col].dataType, (T.DoubleType, T.FloatType)) else df.select(col)
    return exact_quantiles(values, None, col, [0.5], ["median"]).select("median").scalar()


def fill_median(df: DataFrame, col: str) -> DataFrame:
    """Replace a missing value (NULL or NaN) by the exact median of the column."""
    median = exact_median(df, col)
    return df.withColumn(col, F.when(is_missing(df, col), median).otherwise(F.col(col)))


def fill_group_mean(df: DataFrame, col: str, by: str, out: str, mean_out: str | None = None) -> DataFrame:
    """``out`` = ``col``, or when NULL the mean of ``col`` in the row's ``by`` group.

    A NULL key is a group of its own; a group without values stays NULL. The means are
    aggregated (partially, map-side) and joined back null-safely, so a group holding a
    large share of the rows never lands in one task.
    """
    means = df.groupBy(by).agg(F.avg(col).alias("_mean")).withColumnRenamed(by, "_key")
    joined = df.join(means, df[by].eqNullSafe(means["_key"]), "left").drop("_key")
    result = joined.withColumn(out, F.coalesce(F.col(col), F.col("_mean")))
    if mean_out:
        return result.withColumnRenamed("_mean", mean_out)
    return result.drop("_mean")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type (unreadable
    values become NULL), ready to load into a table declared with that schema."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def select_kind(df: DataFrame, kind: str = "numeric", first: int | None = None) -> DataFrame:
    """Keep the numeric columns (``kind='numeric'``) or the others (``'other'``), optionally
    only the first ``first`` of them."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    names = numeric if kind == "numeric" else [c for c in df.columns if c not in numeric]
    return df.select(*(names[:first] if first is not None else names))


def drop_sparse(df: DataFrame, max_missing: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing (NULL or NaN) more than ``max_missing`` values."""
    return df.where(missing_count(df, cols) <= max_missing)


def flag_missing(df: DataFrame, suffix: str = "_ismissing") -> DataFrame:
    """Add ``<col><suffix>`` for every column missing somewhere, and the row total
    ``num_missing``. One aggregate (one boolean per column) picks the columns."""
    seen = df.agg(*[F.max(is_missing(df, c).cast("int")).alias(c) for c in df.columns]).first()
    flagged = [c for c in df.columns if seen and seen[c]]
    return df.withColumns({f"{c}{suffix}": is_missing(df, c) for c in flagged}).withColumn(
        "num_missing", missing_count(df))
