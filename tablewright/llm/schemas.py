"""Result schemas of functions that add columns to Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extended(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the columns declared in ``added``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
