"""Radius filters and radius joins on great-circle distance.

A radius filter around one known site adds a latitude/longitude bounding
box of literals in front of the exact haversine test; the box reaches the
Parquet scan as pushed filters and never drops a true match.

A radius join between many rows and many sites buckets both sides on a
grid whose cells are at least as large as the radius: each row falls in
one cell, each site is copied to the few cells its box overlaps, and an
equi-join on the cell finds the candidate pairs before the exact test.
No side is crossed with the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import EARTH_RADIUS_MILES, haversine_miles

# Extra degrees around the exact box, far above floating-point error.
BOX_MARGIN_DEG = 1e-6


def radius_box(lat0: float, miles: float) -> tuple[float, float | None]:
    """Half-sizes in degrees of the box around a site at latitude ``lat0``
    that holds every point within ``miles``: (dlat, dlon), with dlon None
    when the circle reaches a pole and every longitude qualifies."""
    a = miles / EARTH_RADIUS_MILES
    dlat = math.degrees(a) + BOX_MARGIN_DEG
    if a >= math.pi / 2 or abs(lat0) + math.degrees(a) >= 90.0:
        return dlat, None
    s = math.sin(a) / math.cos(math.radians(lat0))
    if s >= 1.0:
        return dlat, None
    return dlat, math.degrees(math.asin(s)) + BOX_MARGIN_DEG


def box_condition(lat: Column, lon: Column, lat0: float, lon0: float, miles: float) -> Column:
    """A literal bounding-box predicate, wrapping across the antimeridian."""
    dlat, dlon = radius_box(lat0, miles)
    cond = lat.between(lat0 - dlat, lat0 + dlat)
    if dlon is None:
        return cond
    lo, hi = lon0 - dlon, lon0 + dlon
    if lo < -180.0:
        return cond & ((lon >= lo + 360.0) | (lon <= hi))
    if hi > 180.0:
        return cond & ((lon >= lo) | (lon <= hi - 360.0))
    return cond & lon.between(lo, hi)


def within_radius(
    df: DataFrame,
    lat0: float,
    lon0: float,
    miles: float = 1.0,
    lat: str = "latitude",
    lon: str = "longitude",
    distance: str = "distance_miles",
) -> DataFrame:
    """Rows within ``miles`` of a literal site, equality included, with their
    distance. NULL coordinates are never inside."""
    la, lo = F.col(lat), F.col(lon)
    d = haversine_miles(la, lo, F.lit(lat0), F.lit(lon0))
    return (
        df.where(la.isNotNull() & lo.isNotNull() & box_condition(la, lo, lat0, lon0, miles))
        .withColumn(distance, d)
        .where(F.col(distance) <= miles)
    )


def _site_coords(site) -> tuple[float, float]:
    """(lat, lon) of a literal site or of a one-row DataFrame with ``avg_lat``
    and ``avg_lon`` (such as a hotspot); only that one row is fetched."""
    if isinstance(site, DataFrame):
        rows = site.select("avg_lat", "avg_lon").limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"expected one site row, got {len(rows)}")
        return float(rows[0].avg_lat), float(rows[0].avg_lon)
    lat0, lon0 = site
    return float(lat0), float(lon0)


def filter_within_radius(df: DataFrame, site, miles: float = 1.0, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows within ``miles`` of ``site`` (a (lat, lon) pair or a one-row
    DataFrame), equality included, with ``distance_miles``."""
    lat0, lon0 = _site_coords(site)
    return within_radius(df, lat0, lon0, miles, lat, lon)


def attach_site(df: DataFrame, site, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Every row with the site's coordinates and its distance from them."""
    lat0, lon0 = _site_coords(site)
    return df.select(
        "*",
        F.lit(lat0).alias("site_lat"),
        F.lit(lon0).alias("site_lon"),
        haversine_miles(lat, lon, F.lit(lat0), F.lit(lon0)).alias("distance_miles"),
    )


def _cell_size(miles: float) -> tuple[float, int]:
    """Grid step in degrees (a whole fraction of 360) no smaller than the radius."""
    step = max(math.degrees(miles / EARTH_RADIUS_MILES), 1e-4)
    n_lon = max(1, int(math.floor(360.0 / step)))
    return 360.0 / n_lon, n_lon


def _cell_of(c: Column, offset: float, step: float) -> Column:
    return F.floor((c + F.lit(offset)) / F.lit(step)).cast("long")


def radius_join(
    rows: DataFrame,
    sites: DataFrame,
    miles: float = 1.0,
    lat: str = "latitude",
    lon: str = "longitude",
    site_lat: str = "site_lat",
    site_lon: str = "site_lon",
    distance: str = "distance_miles",
    broadcast_sites: bool = False,
) -> DataFrame:
    """Every (row, site) pair within ``miles``, equality included, with distance.

    Rows with NULL coordinates are never paired. ``broadcast_sites`` may be
    set when the caller bounds the number of sites (such as a top-k list);
    otherwise the planner chooses from runtime sizes.
    """
    step, n_lon = _cell_size(miles)
    a_deg = math.degrees(miles / EARTH_RADIUS_MILES)
    slat, slon = F.col(site_lat), F.col(site_lon)
    dlat = F.lit(a_deg + 1e-6)
    s = F.sin(F.lit(miles / EARTH_RADIUS_MILES)) / F.cos(F.radians(slat))
    near_pole = (F.abs(slat) + F.lit(a_deg) >= 90.0) | (s >= 1.0)
    dlon = F.degrees(F.asin(F.least(s, F.lit(1.0)))) + F.lit(1e-6)
    lat_lo = _cell_of(slat - dlat, 90.0, step)
    lat_hi = _cell_of(slat + dlat, 90.0, step)
    lon_lo = F.when(near_pole, F.lit(0)).otherwise(_cell_of(slon - dlon, 180.0, step))
    lon_hi = F.when(near_pole, F.lit(n_lon - 1)).otherwise(_cell_of(slon + dlon, 180.0, step))
    lon_hi = F.when(lon_hi - lon_lo >= n_lon, lon_lo + n_lon - 1).otherwise(lon_hi)
    site_cells = (
        sites.withColumn("_clat", F.explode(F.sequence(lat_lo, lat_hi)))
        .withColumn("_clon", F.explode(F.sequence(lon_lo, lon_hi)))
        .withColumn("_clon", F.pmod(F.col("_clon"), F.lit(n_lon)))
    )
    if broadcast_sites:
        site_cells = F.broadcast(site_cells)
    la, lo = F.col(lat), F.col(lon)
    keyed = rows.where(la.isNotNull() & lo.isNotNull()).select(
        "*",
        _cell_of(la, 90.0, step).alias("_clat"),
        F.pmod(_cell_of(lo, 180.0, step), F.lit(n_lon)).alias("_clon"),
    )
    return (
        keyed.join(site_cells, ["_clat", "_clon"])
        .drop("_clat", "_clon")
        .withColumn(distance, haversine_miles(lat, lon, slat, slon))
        .where(F.col(distance) <= miles)
    )
