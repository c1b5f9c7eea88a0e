"""Bounded samples for fitting classifiers, drawn by hash so that a rerun picks the same rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) fixed by the values of ``columns`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2 ** 53))


def about(wanted: int, sizes: Mapping[object, int], group: Column, *identity: Column | str) -> Column:
    """True for about ``wanted`` rows of each group, or for all rows of a smaller group."""
    rate = F.lit(0.0)
    for value, size in sizes.items():
        rate = F.when(group == F.lit(value), F.lit(min(1.0, wanted / max(size, 1)))).otherwise(rate)
    return uniform(*identity, seed=17) < rate
