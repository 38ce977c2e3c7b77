"""Great-circle distance and map helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions._cols import col, val

# Mean Earth radius in miles used by the distance rule.
EARTH_RADIUS_MILES = 3958.7613
# Miles per degree used to draw a service ring on a map (a flat approximation).
MILES_PER_DEGREE = 69.0


def to_double(c: Column | str) -> Column:
    """Strict cast of a coordinate to double (under ANSI mode bad text fails)."""
    return col(c).cast("double")


def haversine_miles(
    lat: Column | str,
    lon: Column | str,
    lat0: Column | float,
    lon0: Column | float,
) -> Column:
    """Haversine distance in miles between (lat, lon) and (lat0, lon0), in degrees.

    The haversine term is clamped to 1 so antipodes give half the circumference
    instead of NaN. A NULL coordinate gives NULL: ``least`` alone would turn a
    NULL term into 1 and invent a distance, so the inputs are checked first.
    Each term appears once, which keeps the generated code small.
    """
    lat, lon, lat0, lon0 = col(lat), col(lon), val(lat0), val(lon0)
    h = F.pow(F.sin(F.radians((lat - lat0) / 2)), 2) + F.cos(F.radians(lat0)) * F.cos(
        F.radians(lat)
    ) * F.pow(F.sin(F.radians((lon - lon0) / 2)), 2)
    present = lat.isNotNull() & lon.isNotNull() & lat0.isNotNull() & lon0.isNotNull()
    return F.when(present, F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def degrees_per_mile_lat() -> Column:
    """Latitude degrees per mile on the flat map approximation."""
    return F.lit(1.0 / MILES_PER_DEGREE)


def degrees_per_mile_lon(lat: Column | str | float) -> Column:
    """Longitude degrees per mile at a latitude, on the flat map approximation."""
    c = col(lat) if isinstance(lat, str) else val(lat)
    return F.lit(1.0) / (F.lit(MILES_PER_DEGREE) * F.cos(F.radians(c)))


def site_link(lat: Column | str, lon: Column | str, prefix: str) -> tuple[Column, Column]:
    """Coordinates as ``lat,lon`` text with six decimals, and a map link.

    Both are NULL, never the text ``null``, when a coordinate is missing.
    """
    lat, lon = col(lat), col(lon)
    query = F.when(
        lat.isNotNull() & lon.isNotNull(), F.format_string("%.6f,%.6f", lat, lon)
    )
    return query, F.concat(F.lit(prefix), query)
