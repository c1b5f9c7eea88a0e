"""Scheduled model runs: label each run by its best model score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table

ACCURATE_ABOVE = 8


def gate(scores: DataFrame, by: str = "run_id", score: str = "score",
         threshold: int = ACCURATE_ABOVE) -> DataFrame:
    """best_score = highest non-NULL score per run; 'accurate' when above ``threshold``."""
    best = scores.groupBy(by).agg(F.max(score).alias("best_score"))
    verdict = F.when(F.col("best_score") > threshold, F.lit("accurate")).otherwise(F.lit("inaccurate"))
    return best.select(by, F.col("best_score").cast("int"), verdict.alias("verdict"))


def best_score_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gate(read_table(spark, folder, "run_scores"))


BEST_SCORE_GATE_SQL = """
SELECT run_id, CAST(max(score) AS INTEGER) AS best_score,
       CASE WHEN max(score) > 8 THEN 'accurate' ELSE 'inaccurate' END AS verdict
FROM run_scores GROUP BY run_id"""
