"""Rounding rules for doubles.

Spark's ``round(x, n)`` rounds the decimal text of a double, so
``round(1.005, 2)`` gives 1.01; rounding the scaled double instead gives
1.0, which is what the published figures use. Both helpers therefore scale,
round to an integer, and unscale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions._cols import col


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, on the scaled double."""
    scale = 10.0**digits
    return F.round(col(x) * F.lit(scale)) / F.lit(scale)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves to the even neighbour, on the scaled double."""
    scale = 10.0**digits
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def zero_fill(x: Column | str) -> Column:
    """An absent count becomes integer zero."""
    return F.coalesce(col(x), F.lit(0)).cast("long")
