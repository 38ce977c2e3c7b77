"""Points, grid cells, hotspots, heat-map density and the service ring.

Cells are 10^-digits degree squares. The hotspot grid rounds halves away
from zero while the heat map rounds halves to even, so a point on a
half-bin can fall in different cells in the two views, as published.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import (
    MILES_PER_DEGREE,
    equals_ci,
    round_half_away,
    round_half_even,
    site_link,
    zero_fill,
)


class NoPoints(RuntimeError):
    """There are no points to analyse."""


def geo_points(
    df: DataFrame, borough: str = "MANHATTAN", complaint_type: str = "elevator"
) -> DataFrame:
    """``(lat, lon)`` of rows in ``borough`` (any case, untrimmed) with the
    exact ``complaint_type`` and both coordinates present."""
    return df.where(
        equals_ci("borough", borough)
        & (F.col("complaint_type") == complaint_type)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    )


def require_rows(df: DataFrame, what: str = "points") -> None:
    """Fail when ``df`` is empty."""
    if df.isEmpty():
        raise NoPoints(f"no {what} to analyse")


def grid_bins(points: DataFrame, digits: int = 3, keys: list[str] | None = None) -> DataFrame:
    """Count and mean position per cell, halves rounded away from zero.

    ``keys`` adds grouping columns (such as borough) in front of the cell.
    """
    keys = keys or []
    return points.groupBy(
        *keys,
        round_half_away("lat", digits).alias("lat_bin"),
        round_half_away("lon", digits).alias("lon_bin"),
    ).agg(
        F.count(F.lit(1)).alias("complaints_in_bin"),
        F.avg("lat").alias("avg_lat"),
        F.avg("lon").alias("avg_lon"),
    )


def cell_order() -> list:
    """Densest first; ties to lower lat_bin, then lower lon_bin."""
    return [F.desc("complaints_in_bin"), F.asc("lat_bin"), F.asc("lon_bin")]


def top_cells(cells: DataFrame, k: int) -> DataFrame:
    """The ``k`` densest cells, ties to lower lat_bin then lon_bin, ranked from 1."""
    top = cells.orderBy(*cell_order()).limit(k)
    w = Window.orderBy(*cell_order())
    # The window runs over at most k rows.
    return top.select(F.row_number().over(w).cast("int").alias("cell_rank"), *cells.columns)


def hotspot(points: DataFrame, digits: int = 3) -> DataFrame:
    """The densest cell; its site is the mean of its points, not the cell centre."""
    return grid_bins(points, digits).orderBy(*cell_order()).limit(1)


def hotspot_per_group(points: DataFrame, keys: list[str], digits: int = 3) -> DataFrame:
    """The densest cell per group of ``keys``.

    Cells are aggregated first, so the window sorts cells, not points.
    """
    cells = grid_bins(points, digits, keys)
    w = Window.partitionBy(*keys).orderBy(*cell_order())
    return (
        cells.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def density_cells(points: DataFrame, digits: int = 3) -> DataFrame:
    """Heat-map count per cell, binned with halves to even."""
    return points.groupBy(
        round_half_even("lat", digits).alias("lat_bin"),
        round_half_even("lon", digits).alias("lon_bin"),
    ).agg(F.count(F.lit(1)).alias("count"))


def density_matrix(cells: DataFrame) -> DataFrame:
    """Zero-filled long grid over observed bins: every (lat_bin, lon_bin)
    pair of the observed axes, with 0 where no point falls.

    Every pair of the two axes is a cell of the requested grid, so the axes
    are crossed on purpose; each axis holds distinct bins of one coordinate,
    bounded by the area covered (not by the row count). The observed cells
    are then joined onto the grid by key.
    """
    lat_axis = cells.select("lat_bin").distinct()
    lon_axis = cells.select("lon_bin").distinct()
    mesh = lat_axis.crossJoin(lon_axis)
    return (
        mesh.join(cells, ["lat_bin", "lon_bin"], "left")
        .select("lat_bin", "lon_bin", zero_fill("count").alias("count"))
    )


def density_matrix_wide(cells: DataFrame, lon_bins: list[float]) -> DataFrame:
    """The same grid pivoted wide: one row per lat_bin, one column per given lon_bin."""
    names = [str(b) for b in lon_bins]
    wide = cells.groupBy("lat_bin").pivot("lon_bin", lon_bins).agg(F.sum("count"))
    return wide.select(
        "lat_bin", *[zero_fill(f"`{n}`").alias(n) for n in names]
    )


def service_ring(site: DataFrame, miles: float = 1.0, n: int = 360) -> DataFrame:
    """Outline of the service radius as ``n`` points per site row.

    ``site`` has ``avg_lat`` and ``avg_lon``; angles run 0..2*pi inclusive so
    the ring closes. Uses 69 miles per degree, a map approximation.
    """
    i = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("point_index")
    theta = F.lit(2 * math.pi) * F.col("point_index") / F.lit(n - 1)
    lat_per_mile = F.lit(1.0 / MILES_PER_DEGREE)
    lon_per_mile = F.lit(1.0) / (F.lit(MILES_PER_DEGREE) * F.cos(F.radians("avg_lat")))
    return site.select("avg_lat", "avg_lon", i).select(
        F.col("point_index").cast("int").alias("point_index"),
        (F.col("avg_lat") + F.lit(miles) * lat_per_mile * F.sin(theta)).alias("lat"),
        (F.col("avg_lon") + F.lit(miles) * lon_per_mile * F.cos(theta)).alias("lon"),
    )


MAP_PREFIX = "https://www.google.com/maps?q="


def hotspot_link(site: DataFrame, prefix: str = MAP_PREFIX) -> DataFrame:
    """The site as six-decimal ``lat,lon`` text and a map link."""
    query, link = site_link("avg_lat", "avg_lon", prefix)
    return site.select(query.alias("map_query"), link.alias("link"))


def building_positions(rows: DataFrame) -> DataFrame:
    """``bbl`` with ``at``, the position (latitude, longitude) that most of its rows have.

    Ties go to the lower latitude, then the lower longitude. Rows combine to one
    per position before the shuffle, so a busy building costs no more than others.
    """
    counts = rows.where(F.col("bbl").isNotNull() & has_position()).groupBy("bbl", "latitude", "longitude").count()
    rank = F.struct((-F.col("count")).alias("rank"), "latitude", "longitude")
    return counts.groupBy("bbl").agg(F.min(rank).alias("at"))


def has_position():
    """Both coordinates are there and not both 0."""
    return (
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )


def locate_requests(latest: DataFrame, positions: DataFrame) -> DataFrame:
    """Every request with its own position, else its building's, and where the position comes from.

    ``positions`` is a result of :func:`building_positions`. Only requests
    without a position are joined with it.
    """
    entered = latest.where(has_position()).select("unique_key", "latitude", "longitude", F.lit("entered").alias("position_source"))
    lacking = latest.where(~has_position()).select("unique_key", "bbl")
    found = lacking.where(F.col("bbl").isNotNull()).join(positions, "bbl", "left").select("unique_key", "at")
    unknown = lacking.where(F.col("bbl").isNull()).select("unique_key", F.lit(None).cast(positions.schema["at"].dataType).alias("at"))
    source = F.when(F.col("at").isNull(), "none").otherwise("building")
    return entered.unionByName(
        found.unionByName(unknown).select("unique_key", "at.latitude", "at.longitude", source.alias("position_source"))
    )
