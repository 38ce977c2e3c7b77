"""Pieces of the DuckDB statements that state what the jobs return.

Each job module keeps its statement as a constant next to the job; these
helpers spell out the shared clean-rows, points and site definitions once.
Tables are referenced by name (``request_extract``, ``request_history``,
``extract_pages``).
"""

from __future__ import annotations


def r2(expr: str) -> str:
    """Round a double to 2 places, halves away from zero, on the scaled value."""
    return f"(round(({expr}) * 100) / 100)"


def clean_rows(category: str = "elevator", year: int = 2024, name: str = "clean") -> str:
    """CTE of the clean rows for one category and one year."""
    return f"""{name} AS (
    SELECT * REPLACE (lower(complaint_type) AS complaint_type),
           CAST(datediff('day', created_date, closed_date) AS INTEGER) AS closed_in_days
    FROM request_extract
    WHERE contains(lower(complaint_type), '{category.lower()}')
      AND created_date >= TIMESTAMP '{year}-01-01 00:00:00'
      AND created_date < TIMESTAMP '{year + 1}-01-01 00:00:00'
)"""


def points_cte(borough: str = "MANHATTAN", point_type: str = "elevator") -> str:
    return f"""pts AS (
    SELECT CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM clean
    WHERE upper(borough) = '{borough.upper()}' AND complaint_type = '{point_type}'
      AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""


CELLS_CTE = """cells AS (
    SELECT round(lat * 1000) / 1000 AS lat_bin, round(lon * 1000) / 1000 AS lon_bin,
           COUNT(*) AS complaints_in_bin, avg(lat) AS avg_lat, avg(lon) AS avg_lon
    FROM pts GROUP BY 1, 2
)"""

SITE_CTE = """site AS (
    SELECT * FROM cells ORDER BY complaints_in_bin DESC, lat_bin, lon_bin LIMIT 1
)"""


def site_prefix() -> str:
    """``WITH`` clause defining clean rows, points, cells and the site."""
    return f"WITH {clean_rows()},\n{points_cte()},\n{CELLS_CTE},\n{SITE_CTE}"


def distance(lat: str, lon: str, lat0: str, lon0: str) -> str:
    """Haversine miles in SQL, with the same clamp as the Spark expression."""
    h = (
        f"(power(sin(radians(({lat} - {lat0}) / 2)), 2) + cos(radians({lat0})) * cos(radians({lat}))"
        f" * power(sin(radians(({lon} - {lon0}) / 2)), 2))"
    )
    return f"(2 * 3958.7613 * asin(sqrt(least({h}, 1.0))))"


INSIDE_CTE = f"""inside AS (
    SELECT h.*, {distance('h.latitude', 'h.longitude', 's.avg_lat', 's.avg_lon')} AS distance_miles
    FROM request_history h, site s
    WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL
      AND {distance('h.latitude', 'h.longitude', 's.avg_lat', 's.avg_lon')} <= 1.0
)"""
