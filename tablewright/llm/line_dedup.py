"""Removal of boilerplate lines that stand on many sites.

The spread of a line is the number of distinct sites it occurs on. Every task keeps one
HyperLogLog sketch per line hash, and the sketches merge by aggregation, so a line that is
everywhere costs no more than a rare one. Lines whose estimate is too near the limit to
trust get an exact count of their sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root, read_table

MIN_SITES = 10
SKETCH_BITS = 10
# Estimates within this share of the limit are counted exactly: four standard errors.
UNSURE = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
# Up to this many line keys (8 bytes each) go to every task; beyond it Spark joins by shuffle.
BROADCAST_LINES = 1_000_000


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it, the \\r of Windows texts included; NULL for a blank line."""
    body = F.trim(line)
    others = F.endswith(body, F.lit("\r")) | F.endswith(body, F.lit("\t")) | F.startswith(body, F.lit("\t"))
    body = F.when(others, F.regexp_replace(body, r"^\s+|\s+$", "")).otherwise(body)
    return F.when(body != "", F.xxhash64(body))


def _for_join(keys: DataFrame) -> DataFrame:
    """Line keys to look lines up in, sent to every task if their number allows it: dealt by line,
    the most common line would be one task."""
    checkpoint_root(keys.sparkSession)
    keys = keys.checkpoint(eager=True)
    return F.broadcast(keys) if keys.count() <= BROADCAST_LINES else keys


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line_key, sites) of every line that stands on ``min_sites`` sources or more."""
    lines = docs.select("source", F.explode_outer(F.split("text", "\n")).alias("line")).select(
        "source", line_key(F.col("line")).alias("line_key")).where("line_key is not null")
    spread = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"))
    near = spread.where(F.col("sites") >= min_sites * (1 - UNSURE))
    sure = F.col("sites") > min_sites * (1 + UNSURE)
    counted = (lines.join(_for_join(near.where(~sure).select("line_key")), "line_key", "left_semi").distinct()
               .groupBy("line_key").agg(F.count("source").alias("sites")).where(F.col("sites") >= min_sites))
    return near.where(sure).union(counted)


def drop_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that stand on many sources, and n_lines and n_removed.

    Every occurrence goes from documents that also have text of their own, however little. A
    document of nothing but such lines is left whole: it is itself a copy of something
    widespread, which document deduplication handles. Blank lines always stay, a NULL text
    stays NULL, and rows without a source count for no site. Repeated rows are treated alike.
    Columns of ``docs`` named n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    common = _for_join(widespread_lines(docs, min_sites).select("line_key"))
    # Marks return to their documents by id and text: by text alone, the copies of one text would be one task.
    document = F.xxhash64("doc_id", "text")
    keys = docs.select(document.alias("_document"), F.explode_outer(F.split("text", "\n")).alias("line")).select(
        "_document", line_key(F.col("line")).alias("line_key"))
    marks = keys.join(common, "line_key").groupBy("_document").agg(F.collect_set("line_key").alias("_common"))
    lines = F.split("text", "\n")
    joined = docs.withColumn("_key", document).join(marks, F.col("_key") == F.col("_document"), "left")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_common", line_key(line)), F.lit(False)))
    cut = joined.withColumn("_kept", F.when(F.col("_common").isNotNull(), F.array_join(kept, "\n")))
    removed = F.col("_kept").rlike(r"\S")
    result = F.when(removed, F.col("_kept")).otherwise(F.col("text"))
    return cut.select(
        *[result.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(removed, F.size(lines) - F.size(kept)).otherwise(0).alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on ten sources or more, whole if it has no others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_widespread_lines(docs).drop("source")
