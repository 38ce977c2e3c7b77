"""Approximate summaries: close-time quantiles, distinct buildings, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import days_between, ntz_literal, round_half_away, type_key
from civicflow.operators import sketches
from civicflow.operators.clean import year_bounds
from civicflow.plans.common import DEFAULT, Params, clean, extract, history


def approx_close_quantiles(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile of days to close per borough."""
    return sketches.close_quantiles(clean(spark, tables_dir, p), ["borough"])


def approx_distinct_buildings(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Approximate number of distinct buildings with requests per postal code."""
    return sketches.distinct_buildings(history(spark, tables_dir))


def approx_top_types(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Request types holding a heavy share of each year's history rows."""
    return sketches.heavy_hitters_by_year(history(spark, tables_dir)).select(
        "year", "complaint_type", F.col("approx_requests").cast("long")
    )


def close_time_by_agency(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Days to close per handling agency and request type in one year:
    counts, mean, and approximate median and 90th percentile, to compare
    departments on the same kind of work."""
    start, end = year_bounds(p.year)
    c = F.col("created_date")
    rows = extract(spark, tables_dir).where(
        (c >= ntz_literal(start)) & (c < ntz_literal(end)) & F.col("complaint_type").isNotNull()
    ).select("agency", type_key("complaint_type").alias("type"), days_between("created_date", "closed_date").alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9], 10_000)
    return rows.groupBy("agency", "type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("days").alias("closed_requests"),
        round_half_away(F.avg("days"), 2).alias("avg_days_to_close"),
        q[0].cast("int").alias("p50_days"),
        q[1].cast("int").alias("p90_days"),
    )
