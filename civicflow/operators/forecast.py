"""Forecasts of how many requests each building will have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import type_key


def building_forecast(requests: DataFrame, year: int, category: str = "elevator") -> DataFrame:
    """Each building's requests of ``category`` in ``year``: forecast, actual, and those of the year before.

    A single year of one building is mostly chance. The forecast therefore takes
    the building's share of all requests over all earlier years, times the city's
    total for ``year`` on a straight line through its yearly totals. It learns
    nothing from ``year`` itself or later. Buildings appear once they have a
    request of any type before ``year``. ``requests`` has each request once.
    """
    wanted = F.coalesce(type_key("complaint_type") == category, F.lit(False))
    counts = (
        requests.where("bbl IS NOT NULL AND created_date IS NOT NULL")
        .groupBy("bbl", F.year("created_date").alias("year"))
        .agg(F.count_if(wanted).alias("n"))
    )
    earlier = F.col("year") < year
    totals = counts.where(earlier).groupBy("year").agg(F.sum("n").alias("n"))
    line = F.regr_intercept("n", "year") + F.regr_slope("n", "year") * year  # NULL for a single year
    city = totals.agg(F.greatest(F.coalesce(line, F.avg("n")), F.lit(0.0)).alias("total"), F.sum("n").alias("seen"))

    def sum_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    buildings = counts.groupBy("bbl").agg(
        F.min("year").alias("since"),
        sum_where(earlier).alias("past"),
        sum_where(F.col("year") == year - 1).alias("previous"),
        sum_where(F.col("year") == year).alias("actual"),
    )
    share = F.when(F.col("seen") > 0, F.col("past") / F.col("seen")).otherwise(0.0)
    return (
        buildings.where(F.col("since") < year)
        .crossJoin(F.broadcast(city))  # one row
        .select("bbl", "previous", (share * F.col("total")).alias("expected"), "actual")
    )
