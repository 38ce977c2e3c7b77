"""Demand near a site by year and request type: counts, matrix, rankings, trends.

The matrix is kept long (type, year, requests) as long as possible; the wide
form is a pivot over an explicit list of years, so its schema never depends
on the data and no pivot-value discovery job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import haversine_miles, round_half_away, year_label, zero_fill
from civicflow.operators.spatial import filter_within_radius

DEFAULT_YEARS = [str(y) for y in range(2010, 2024)]


class MissingYear(KeyError):
    """The ranking year has no column in the matrix."""


def year_type_counts(df: DataFrame, name: str = "requests", ts: str = "created_date") -> DataFrame:
    """Rows per (year, complaint_type); the type as entered, NULL a group."""
    return df.groupBy(year_label(ts).alias("year"), "complaint_type").agg(
        F.count(F.lit(1)).alias(name)
    )


def radius_counts_by_year(history: DataFrame, site, miles: float = 1.0) -> DataFrame:
    """History rows within ``miles`` of ``site`` per year and type, ordered by both."""
    inside = filter_within_radius(history, site, miles)
    return year_type_counts(inside, name="requests_in_radius").orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("complaint_type")
    )


def year_matrix(counts: DataFrame, years: list[str], value: str = "requests_in_radius") -> DataFrame:
    """Type x year matrix with one bigint column per year in ``years``, zero-filled.

    Fails if a count belongs to a year outside the list; NULL years never
    become a column.
    """
    year = F.col("year").cast("string")
    outside = F.raise_error(F.concat(F.lit("no column for year "), year)).cast("string")
    counts = counts.withColumn("year", F.when(year.isNull() | year.isin(years), year).otherwise(outside))
    wide = counts.groupBy("complaint_type").pivot("year", years).agg(F.sum(value))
    return wide.select(
        "complaint_type",
        *[zero_fill(f"`{y}`").alias(y) for y in years],
    )


def sort_by_year(matrix: DataFrame, year: str, n: int = 25) -> DataFrame:
    """The ``n`` rows with the largest count in ``year``; by type alone if the
    year has no column."""
    if year in matrix.columns:
        order = [F.desc(f"`{year}`"), F.asc_nulls_last("complaint_type")]
    else:
        order = [F.asc_nulls_last("complaint_type")]
    return matrix.orderBy(*order).limit(n)


def top_types_for_year(matrix: DataFrame, year: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest count in ``year``; fails if the year is absent."""
    if year not in matrix.columns:
        raise MissingYear(f"year {year} is not a column of the matrix")
    return matrix.orderBy(F.desc(f"`{year}`"), F.asc_nulls_last("complaint_type")).limit(k)


def trend_series(matrix: DataFrame, years: list[str], value: str = "requests") -> DataFrame:
    """The matrix in long form: one row per type and year, zeros included."""
    return matrix.unpivot("complaint_type", years, "year", value).select(
        "complaint_type", "year", F.col(value).cast("long").alias(value)
    )


def type_year_growth(matrix: DataFrame, years: list[str]) -> DataFrame:
    """Year-over-year change per type, from the type x year matrix.

    One row per type and year after the first: that year's count, the year
    before, the change and the change in percent to 2 places (NULL when the
    year before is 0). A projection over the matrix rows; nothing is shuffled.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(cur).alias("year"), F.col(f"`{cur}`").alias("requests"), F.col(f"`{prev}`").alias("prev_requests"))
            for prev, cur in zip(years, years[1:])
        ]
    )
    rows = matrix.select("complaint_type", F.explode(pairs).alias("g")).select("complaint_type", "g.*")
    change = F.col("requests") - F.col("prev_requests")
    return rows.select(
        "complaint_type",
        "year",
        "requests",
        "prev_requests",
        change.alias("change"),
        F.when(
            F.col("prev_requests") != 0,
            round_half_away(change * 100 / F.col("prev_requests"), 2),
        ).alias("growth_pct"),
    )


def linear_trend_wide(matrix: DataFrame, years: list[str], next_year: int) -> DataFrame:
    """Ordinary least squares ``y = a + b*x`` per matrix row (x = year, y = the
    year's count, zeros included) and the projection for ``next_year``.

    The x values are the same for every row, so the fit is a fixed linear
    combination of the year columns: a projection with no shuffle.
    """
    xs = [float(y) - next_year for y in years]
    mx = sum(xs) / len(xs)
    sxx = sum((x - mx) ** 2 for x in xs)
    ys = [F.col(f"`{y}`").cast("double") for y in years]
    my = sum(ys[1:], ys[0]) / F.lit(float(len(ys)))
    cov = None
    for x, y in zip(xs, ys):
        term = F.lit(x - mx) * y
        cov = term if cov is None else cov + term
    slope = cov / F.lit(sxx)
    return matrix.select(
        "complaint_type",
        slope.alias("slope"),
        (my - slope * F.lit(mx)).alias(f"forecast_{next_year}"),
    )


def radius_share(history: DataFrame, lat0: float, lon0: float, miles: float = 1.0) -> DataFrame:
    """Per year and type: requests within ``miles`` of a site, all requests,
    and the first as a percentage of the second to 2 places, in one pass."""
    distance = haversine_miles("latitude", "longitude", F.lit(lat0), F.lit(lon0))
    counts = history.groupBy(year_label("created_date").alias("year"), "complaint_type").agg(
        F.count_if(distance <= miles).alias("requests_in_radius"), F.count(F.lit(1)).alias("city_requests")
    )
    share = round_half_away(F.col("requests_in_radius") * 100 / F.col("city_requests"), 2)
    return counts.withColumn("pct_in_radius", share)
