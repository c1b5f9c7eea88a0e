"""Delimited text and JSON: readers with declared or inferred schemas, and a CSV writer
that produces spreadsheet-friendly files (byte-order mark, quoted fields)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
# Reader setting for unquoted empty fields. The parser reports an unquoted empty field
# as this marker (which Spark turns into NULL) and a quoted empty field ("") as empty
# text, so NULL and '' survive a round trip as different values.
UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, *, sep: str = ",", quote: str = '"',
             escape: str = '"', schema: T.StructType | str | None = None, infer: bool = False,
             multiline: bool = True, failfast: bool = False, header: bool = True) -> DataFrame:
    """Read delimited text with a header.

    Without ``schema`` and ``infer`` every column is a string. ``infer`` derives types
    from the whole file (every row is sampled). ``failfast`` raises on a malformed line
    instead of dropping or shifting it. A UTF-8 byte-order mark is not part of the first
    column name.
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("quote", quote)
              .option("escape", escape).option("multiLine", multiline)
              .option("encoding", "UTF-8").option("nullValue", UNQUOTED_EMPTY))
    if failfast:
        reader = reader.option("mode", "FAILFAST")
    if schema is not None:
        # Header names must match the schema, so that columns in another order fail, not shift.
        reader = reader.schema(schema).option("enforceSchema", not header)
    elif infer:
        reader = reader.option("inferSchema", True).option("samplingRatio", 1.0)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first is not None and first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df


def _quoted(c: str, dtype: T.DataType, quote: str) -> F.Column:
    text = F.col(c) if isinstance(dtype, T.StringType) else F.col(c).cast("string")
    body = F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
    return F.when(F.col(c).isNotNull(), body).otherwise(F.lit(""))


def write_csv(df: DataFrame, path: str, *, sep: str = ";", quote: str = '"', bom: bool = True,
              mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text: header row, every non-NULL field quoted (inner quotes
    doubled), NULL as an empty unquoted field, and a UTF-8 byte-order mark at the start of
    every file. Each Spark partition writes one file with its own header; without rows there is
    one file with a header only."""
    header = (BOM if bom else "") + sep.join(quote + c.replace(quote, quote * 2) + quote
                                             for c in df.columns)
    lines = df.select(F.concat_ws(sep, *[_quoted(f.name, f.dataType, quote)
                                         for f in df.schema.fields]).alias("value"))

    def with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            if first and len(batch):
                yield pd.DataFrame({"value": [header]})
                first = False
            yield batch

    if df.isEmpty():
        text = df.sparkSession.createDataFrame([(header,)], "value string")
    else:
        text = lines.mapInPandas(with_header, "value string")
    text.write.mode(mode).option(
        "lineSep", "\n").text(path)


def read_payloads(spark: SparkSession, path: str, schema: T.StructType | str,
                  broken: str | None = None) -> DataFrame:
    """Landed JSON documents, one per line, with a declared schema. Lines that are no JSON
    document are kept whole in the column ``broken``, if the schema has one."""
    reader = spark.read.schema(schema)
    if broken:
        reader = reader.option("columnNameOfCorruptRecord", broken)
    return reader.json(path)


def with_position(df: DataFrame, file_col: str = "source_file", pos_col: str = "source_pos") -> DataFrame:
    """Record where each row was read: its file's name and a position that rises along the file,
    however many splits it was read in (where the split starts, then the order within it).
    Take it right at the scan, before any shuffle changes the order."""
    position = F.struct(F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("row"))
    return df.select("*", F.col("_metadata.file_name").alias(file_col), position.alias(pos_col))
