"""Coerce names and Python scalars to Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    """A column name becomes a column reference; a Column stays itself."""
    return F.col(c) if isinstance(c, str) else c


def val(v: Column | float | int | str) -> Column:
    """A Python scalar becomes a literal; a Column stays itself."""
    return v if isinstance(v, Column) else F.lit(v)
