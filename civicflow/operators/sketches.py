"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import year_label


def close_quantiles(
    clean: DataFrame, keys: list[Column | str], days: str = "closed_in_days", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of ``days`` per key.

    ``percentile_approx`` returns list elements whose rank is within
    n/accuracy of the exact one; the count is exact. Keys with no value
    are left out.
    """
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (
        clean.where(F.col(days).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("closed_requests"), q.alias("_q"))
        .select(
            *[k if isinstance(k, str) else k for k in keys],
            "closed_requests",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


def distinct_buildings(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct buildings per postal code.

    HyperLogLog++ with relative standard deviation ``rsd``; each group keeps
    a fixed-size sketch, so skewed codes cost no more memory than others.
    """
    return (
        history.where(F.col("incident_zip").isNotNull())
        .groupBy("incident_zip")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("bbl", rsd).alias("buildings"),
        )
    )


def heavy_hitters_by_year(history: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Request types holding at least ``min_share`` of their year's rows.

    Counts per (year, type) come from a map-side-combined aggregate, whose
    size is years x types whatever the row count, so they are exact; the
    yearly totals are summed from them.
    """
    counts = history.groupBy(year_label("created_date").alias("year"), "complaint_type").agg(
        F.count(F.lit(1)).alias("approx_requests")
    )
    totals = counts.groupBy("year").agg(F.sum("approx_requests").alias("_n"))
    return (
        counts.join(totals, "year")
        .where(F.col("approx_requests") >= F.lit(min_share) * F.col("_n"))
        .drop("_n")
    )
