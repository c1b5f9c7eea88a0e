"""Table writers. Parquet folders are the default target; JDBC lives in ``sources.jdbc``."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as a Parquet table.

    ``overwrite`` replaces the table and its schema, ``append`` adds rows and creates
    the table when absent.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the table as written."""
    write_table(df, path, "overwrite", partition_by)
    return df.sparkSession.read.parquet(path)


def reload_table(df: DataFrame, path: str, columns: str) -> DataFrame:
    """Put ``df`` in place of the rows of a declared table at ``path`` and return the table.

    ``columns`` declares the table when there is none yet. Later loads empty and fill it in one
    statement and keep its definition, so a column of another type fails instead of changing it.
    """
    spark = df.sparkSession
    name = "reloaded_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name)
