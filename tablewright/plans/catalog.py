"""Catalogue load: typed base-list rows replace the table, then sheet rows titled
``news`` are appended; every row is stamped with the load time."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.clean import cast_columns
from tablewright.session import job_path, read_table
from tablewright.sources.sinks import write_table

CATALOG_COLUMNS = ["id", "category_id", "rate", "title", "author", "dt"]
NEWS_TITLE = "news"


def _typed(rows: DataFrame, at: Column) -> DataFrame:
    typed = cast_columns(rows, {"id": "int", "category_id": "int", "rate": "int"})
    return typed.withColumn("dt", at).select(*CATALOG_COLUMNS)


def _as_utc(at: str) -> str:
    """A load time without an offset is UTC, whatever the session time zone."""
    return at if re.search(r"(Z|[+-][0-9]{2}:?[0-9]{2})$", at.strip()) else at.strip() + "Z"


def load_catalog(spark: SparkSession, folder: str, at: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Overwrite the catalogue with the typed base rows, append sheet rows titled exactly
    'news', stamp all with ``at`` (timestamp text, UTC unless it carries an offset; the
    current time when omitted)
    and return the table. A rerun with the same ``at`` gives the same table."""
    # Fixed before the first write, so that both parts of the load carry the same time.
    stamp = F.lit(_as_utc(at or datetime.now(timezone.utc).isoformat())).cast("timestamp")
    rows = read_table(spark, folder, "catalog_rows")
    target = out or job_path(spark, folder, "catalog")
    write_table(_typed(rows.where(F.col("origin") == "base"), stamp), target, "overwrite")
    news = rows.where((F.col("origin") == "sheet") & (F.col("title") == NEWS_TITLE))
    write_table(_typed(news, stamp), target, "append")
    return spark.read.parquet(target)


def load_catalog_sql(at: str) -> str:
    """Reference SQL of the catalogue load for a given load time."""
    conv = "CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS INTEGER)"
    return f"""
SELECT {conv.format(c='id')} AS id, {conv.format(c='category_id')} AS category_id,
       {conv.format(c='rate')} AS rate, title, author, TIMESTAMPTZ '{at}+00' AS dt
FROM catalog_rows WHERE origin = 'base' OR (origin = 'sheet' AND title = 'news')"""
