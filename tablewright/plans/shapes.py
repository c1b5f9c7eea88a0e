"""What the raw tables look like: row and column counts, and a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profile import profile_columns, shape
from tablewright.session import read_table

RAW_TABLES = ["ticket_changes", "loan_schedules", "borrowers", "players", "listings", "employees",
              "employee_batches", "weather_payloads", "run_scores", "subject_sheet",
              "employee_jobs", "catalog_rows"]


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, n_rows, n_cols) for each raw table."""
    return reduce(DataFrame.unionByName,
                  [shape(read_table(spark, folder, t), t) for t in RAW_TABLES])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and distinct values, ranges, means and text lengths of every raw column."""
    return profile_columns({t: read_table(spark, folder, t) for t in RAW_TABLES})


def _n_cols_sql(t: str) -> str:
    return f"(SELECT count(*) FROM (DESCRIBE {t}))"


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST({_n_cols_sql(t)} AS INTEGER) AS n_cols" for t in RAW_TABLES)
