"""A training corpus from raw documents: five stages, each a table that the next one reads.

Documents in no recognisable language go first; then lines that stand on many sources are cut
out, near copies and documents with benchmark items are removed, and what is left is mixed so
that small sources are heard. ``run`` applies all stages and returns the mixture.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import drop_leaked
from tablewright.llm.language_id import keep_identified
from tablewright.llm.line_dedup import drop_widespread_lines
from tablewright.llm.mixing import mix_sources
from tablewright.llm.near_duplicates import keep_one_per_group
from tablewright.session import read_table, shared_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a recognisable language; fill in missing language labels."""
    return keep_identified(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand on many sources out of the texts."""
    cut = drop_widespread_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark table in ``folder``."""
    return drop_leaked(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that small sources count for more."""
    return mix_sources(docs)


STAGES = [
    ("language", identify_languages),
    ("lines", cut_boilerplate),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written to the shared folder and reread."""
    docs = read_table(spark, folder, "documents")
    here = shared_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{here}/{name}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
