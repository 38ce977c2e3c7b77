"""Volume, share and latency reports over request tables.

Shares divide each group's count by a one-row total that is broadcast,
rather than by an unpartitioned window, so the number of groups never
decides how much one task holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import (
    hours_between,
    month_name,
    quarter_label,
    round_half_away,
    year_label,
)
from civicflow.functions._cols import col


def total_complaints(df: DataFrame) -> DataFrame:
    """One row: the number of rows (0 for none)."""
    return df.agg(F.count(F.lit(1)).alias("total_complaints"))


def avg_closing_days(df: DataFrame, days: str = "closed_in_days") -> DataFrame:
    """Mean of non-NULL ``days`` to 2 places, negatives included; NULL for none."""
    return df.agg(round_half_away(F.avg(days), 2).alias("avg_days_to_close"))


def avg_update_hours(
    df: DataFrame, start: str = "created_at", end: str = "updated_at"
) -> DataFrame:
    """Mean hours from record load to last change, to 2 places.

    Both system columns must exist; ``created_date`` is never used instead.
    """
    for c in (start, end):
        if c not in df.columns:
            raise ValueError(f"column {c!r} is required for update hours")
    return df.agg(round_half_away(F.avg(hours_between(start, end)), 2).alias("hours_to_update_status"))


def count_by(df: DataFrame, *keys: Column | str, name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is its own group."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def with_share(
    counts: DataFrame, count_col: str, pct_col: str, within: list[str] | None = None
) -> DataFrame:
    """Append ``pct_col = count*100/total`` to 2 places.

    Without ``within`` the total is the grand total, joined as a one-row
    broadcast; with it, totals are per ``within`` group.
    """
    if within:
        totals = counts.groupBy(*within).agg(F.sum(count_col).alias("_total"))
        joined = counts.join(totals, within)
    else:
        # A global aggregate is exactly one row, so broadcasting it is safe.
        totals = counts.agg(F.sum(count_col).alias("_total"))
        joined = counts.crossJoin(F.broadcast(totals))
    return joined.withColumn(
        pct_col, round_half_away(F.col(count_col) * 100 / F.col("_total"), 2)
    ).drop("_total")


def share_by(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Count and percentage share per key, ordered by count descending,
    ties by key ascending with NULL last."""
    counts = count_by(df, key.alias(key_name), name="total_complaints")
    return with_share(counts, "total_complaints", "pct_complaints").orderBy(
        F.desc("total_complaints"), F.asc_nulls_last(key_name)
    )


def share_by_borough(df: DataFrame) -> DataFrame:
    """Share per borough exactly as entered (no case folding)."""
    return share_by(df, F.col("borough"), "borough")


def share_by_month(df: DataFrame, ts: str = "created_date") -> DataFrame:
    """Share per calendar month name; months of different years merge."""
    return share_by(df, month_name(ts), "month")


def share_by_quarter(df: DataFrame, ts: str = "created_date") -> DataFrame:
    """Share per calendar quarter ``Q1``..``Q4``; the year is not part of the key."""
    return share_by(df, quarter_label(ts), "quarter_name")


def share_by_year(df: DataFrame, ts: str = "created_date") -> DataFrame:
    """Share per four-digit year."""
    return share_by(df, year_label(ts), "year")


def top_by_count(
    df: DataFrame, key: str, k: int, name: str = "total_complaints", drop_null: bool = False
) -> DataFrame:
    """The ``k`` most frequent values of ``key``, ties by key ascending."""
    src = df.where(F.col(key).isNotNull()) if drop_null else df
    counts = count_by(src, key, name=name)
    return counts.orderBy(F.desc(name), F.asc_nulls_last(key)).limit(k)


def top_complaint_types(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ``complaint_type`` values as ``issues``."""
    return top_by_count(df, "complaint_type", k, name="issues")


def top_zip_codes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postal codes with most rows; NULL codes left out, text as entered."""
    return top_by_count(df, "incident_zip", k, drop_null=True)


def close_days_summary(df: DataFrame, keys: list[Column], days: str = "closed_in_days") -> DataFrame:
    """Per key: rows, rows with a duration, and their mean to 2 places."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(days).alias("closed_requests"),
        round_half_away(F.avg(days), 2).alias("avg_days_to_close"),
    )


def update_hours_summary(df: DataFrame, keys: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        round_half_away(F.avg(hours_between("created_at", "updated_at")), 2).alias(
            "hours_to_update_status"
        ),
    )


def preview_closed(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` closed rows with the smallest ``unique_key`` (ties by close time)."""
    return (
        df.where(F.col("closed_date").isNotNull())
        .orderBy(F.asc_nulls_last("unique_key"), F.asc_nulls_last("closed_date"))
        .limit(n)
        .select("unique_key", "created_date", "closed_date", "closed_in_days")
    )
