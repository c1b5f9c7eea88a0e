"""Numeric Column transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Digits with an optional sign, point and exponent. Casts alone also take 'NaN' and '12d'.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def lenient_double(c: Column | str) -> Column:
    """Text -> double. Numeric text (``'1e5'``, ``' 24'``) converts, anything else is NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Text -> int through double, so ``'23.5'`` gives 23 (toward zero) and ``'1e2'`` gives 100.

    Non-numeric text, NaN and values outside the int range give NULL.
    """
    return lenient_double(c).try_cast("int")


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bands: ``c <= edges[0]`` -> labels[0], ..., above the last edge -> labels[-1].

    ``len(labels)`` must be ``len(edges) + 1``. NULL stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(x <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def to_years(months: Column | str, places: int = 1, half_even: bool = False) -> Column:
    """Months -> years rounded to ``places`` decimals, computed in decimal so ties are exact.

    Halves go away from zero by default (3 months -> 0.3); ``half_even`` gives 0.2.
    """
    exact = _col(months).cast("decimal(20,0)") / F.lit(12).cast("decimal(20,0)")
    rounded = F.bround(exact, places) if half_even else F.round(exact, places)
    return rounded.cast("double")


def celsius_from_kelvin(kelvin: Column | str, places: int = 2,
                        precision: int = 7) -> Column:
    """Kelvin (a decimal) -> Celsius rounded half away from zero, exact in decimal arithmetic."""
    k = _col(kelvin).cast("decimal(20,6)")
    return F.round(k - F.lit(273.15).cast("decimal(5,2)"), places).cast(
        f"decimal({precision},{places})")
