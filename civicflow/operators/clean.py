"""From the raw extract to the clean fact table.

The clean table holds one category and one year: column names normalized,
``complaint_type`` lower-cased (not trimmed), and ``closed_in_days`` appended.
Everything is one narrow stage; no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import contains_ci, days_between, equals_ci, normalize_names, ntz_literal


def select_columns(df: DataFrame, columns: dict[str, Column | str] | list[str]) -> DataFrame:
    """Project columns, each optionally renamed: ``{"new": expr_or_name}``."""
    if isinstance(columns, list):
        return df.select(*columns)
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`civicflow.functions.normalize_name`;
    collisions get ``_2``, ``_3``. One projection, no data movement."""
    return df.toDF(*normalize_names(df.columns))


def filter_contains_ci(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` in any case; NULL is dropped."""
    return df.where(contains_ci(column, text))


def filter_one_of_ci(df: DataFrame, column: str, values: list[str] | str) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` ignoring case only."""
    return df.where(equals_ci(column, values))


def filter_time_half_open(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end`` (zone-less bounds)."""
    c = F.col(column)
    return df.where((c >= ntz_literal(start)) & (c < ntz_literal(end)))


def filter_time_between(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column <= end`` (zone-less bounds)."""
    return df.where(F.col(column).between(ntz_literal(start), ntz_literal(end)))


def filter_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    cond: Column | None = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def replace_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Keep all columns in place and rewrite one."""
    return df.withColumn(name, expr)


def add_closed_in_days(
    df: DataFrame, start: str = "created_date", end: str = "closed_date"
) -> DataFrame:
    """Append ``closed_in_days``: signed calendar days from ``start`` to ``end``."""
    return df.withColumn("closed_in_days", days_between(start, end).cast("int"))


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def clean_requests(raw: DataFrame, category: str = "elevator", year: int = 2024) -> DataFrame:
    """The clean fact table for one category and one year.

    Keeps rows whose type contains ``category`` in any case and whose
    ``created_date`` falls in ``[year-01-01, year+1-01-01)``; repeats stay.
    """
    start, end = year_bounds(year)
    return (
        normalize_columns(raw)
        .transform(filter_contains_ci, "complaint_type", category)
        .transform(filter_time_half_open, "created_date", start, end)
        .transform(replace_column, "complaint_type", F.lower("complaint_type"))
        .transform(add_closed_in_days)
    )


def clean_all_requests(raw: DataFrame) -> DataFrame:
    """Every request with a creation time, all types and years, cleaned like
    :func:`clean_requests` and tagged with ``created_year`` for partitioning."""
    return (
        normalize_columns(raw)
        .where(F.col("created_date").isNotNull())
        .transform(replace_column, "complaint_type", F.lower("complaint_type"))
        .transform(add_closed_in_days)
        .withColumn("created_year", F.year("created_date"))
    )
