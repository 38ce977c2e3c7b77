"""Site analysis: hotspot, heat map, service ring and demand near the site.

The site is the densest cell of the chosen points, placed at its points'
mean. It is fetched as one row and passed on as literals, so the history
scan gets a bounding box it can push into the Parquet reader before the
exact distance test.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import equals_ci, haversine_miles, type_key, year_label
from civicflow.functions.timefns import ntz_literal
from civicflow.operators import geo, spatial, trends
from civicflow.operators.clean import year_bounds
from civicflow.plans.common import (
    DEFAULT,
    Params,
    Site,
    clean,
    extract,
    find_site,
    history,
    output_dir,
    points,
)
from civicflow.plans.sqlparts import (
    CELLS_CTE,
    INSIDE_CTE,
    clean_rows,
    distance,
    points_cte,
    r2,
    site_prefix,
)
from civicflow.sources.csv_io import matrix_csv_roundtrip
from civicflow.sources.tables import table_replace, work_path

_SITE = site_prefix()
_YEARS_SQL = ", ".join(f"'{y}'" for y in DEFAULT.years)


def _site_frame(spark: SparkSession, site: Site) -> DataFrame:
    return spark.createDataFrame(
        [(site.lat_bin, site.lon_bin, site.complaints_in_bin, site.lat, site.lon)],
        "lat_bin double, lon_bin double, complaints_in_bin bigint, avg_lat double, avg_lon double",
    )


FIND_HOTSPOT_SQL = f"{_SITE}\nSELECT lat_bin, lon_bin, complaints_in_bin, avg_lat, avg_lon FROM site"


def find_hotspot(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """The densest cell of the points and the mean position of its points.

    Fails when there are no points.
    """
    return _site_frame(spark, find_site(spark, tables_dir, p))


GRID_CELLS_SQL = f"WITH {clean_rows()},\n{points_cte()},\n{CELLS_CTE}\nSELECT * FROM cells"


def grid_cells(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Count and mean position of the points in every cell."""
    return geo.grid_bins(points(spark, tables_dir, p), p.digits)


_DENSITY_CTE = """dens AS (
    SELECT CAST(round_even(lat * 1000, 0) / 1000 AS DOUBLE) AS lat_bin,
           CAST(round_even(lon * 1000, 0) / 1000 AS DOUBLE) AS lon_bin, COUNT(*) AS count
    FROM pts GROUP BY 1, 2
)"""

DENSITY_CELLS_SQL = f"WITH {clean_rows()},\n{points_cte()},\n{_DENSITY_CTE}\nSELECT * FROM dens"


def density_cells(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Heat-map counts per cell, binned with ties to even."""
    return geo.density_cells(points(spark, tables_dir, p), p.digits)


DENSITY_MATRIX_SQL = f"""WITH {clean_rows()},\n{points_cte()},\n{_DENSITY_CTE},
a AS (SELECT DISTINCT lat_bin FROM dens), b AS (SELECT DISTINCT lon_bin FROM dens)
SELECT a.lat_bin, b.lon_bin, CAST(coalesce(d.count, 0) AS BIGINT) AS count
FROM a CROSS JOIN b LEFT JOIN dens d ON d.lat_bin = a.lat_bin AND d.lon_bin = b.lon_bin"""


def density_matrix(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Zero-filled latitude by longitude heat-map grid over observed bins, long form."""
    cells = geo.density_cells(points(spark, tables_dir, p), p.digits)
    # The grid uses the cells three times; stored once, the extract is read once.
    return geo.density_matrix(table_replace(cells, work_path(spark, "density_matrix", unique=True)))


SERVICE_RING_SQL = f"""{_SITE}
SELECT CAST(i AS INTEGER) AS point_index,
       avg_lat + 1.0 * (1.0 / 69.0) * sin(2 * pi() * i / 359) AS lat,
       avg_lon + 1.0 * (1.0 / (69.0 * cos(radians(avg_lat)))) * cos(2 * pi() * i / 359) AS lon
FROM site, range(0, 360) t(i)"""


def service_ring(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, n: int = 360) -> DataFrame:
    """Outline of the service radius around the site as ``n`` map points."""
    site = geo.hotspot(points(spark, tables_dir, p), p.digits)
    return geo.service_ring(site, p.miles, n)


HOTSPOT_LINK_SQL = f"""{_SITE}
SELECT printf('%.6f,%.6f', avg_lat, avg_lon) AS map_query,
       'https://www.google.com/maps?q=' || printf('%.6f,%.6f', avg_lat, avg_lon) AS link FROM site"""


def hotspot_link(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """The site's coordinates as six-decimal text and a map link."""
    return geo.hotspot_link(geo.hotspot(points(spark, tables_dir, p), p.digits))


def _inside(spark: SparkSession, tables_dir: str, p: Params, site: Site | None = None) -> DataFrame:
    site = site or find_site(spark, tables_dir, p)
    return spatial.within_radius(history(spark, tables_dir), site.lat, site.lon, p.miles)


REQUESTS_WITHIN_RADIUS_SQL = f"""{_SITE},
{INSIDE_CTE}
SELECT unique_key, created_date, complaint_type, latitude, longitude, distance_miles FROM inside"""


def requests_within_radius(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """All history requests within the radius of the site, with their distance."""
    return _inside(spark, tables_dir, p).select(
        "unique_key", "created_date", "complaint_type", "latitude", "longitude", "distance_miles"
    )


RADIUS_YEAR_COUNTS_SQL = f"""{_SITE},
{INSIDE_CTE}
SELECT strftime(created_date, '%Y') AS year, complaint_type, COUNT(*) AS requests_in_radius
FROM inside GROUP BY 1, 2 ORDER BY year, complaint_type NULLS LAST"""


def _radius_counts(spark: SparkSession, tables_dir: str, p: Params, site: Site | None = None) -> DataFrame:
    return trends.year_type_counts(_inside(spark, tables_dir, p, site), name="requests_in_radius")


def radius_year_counts(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """History requests within the radius per year and request type."""
    return _radius_counts(spark, tables_dir, p).orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("complaint_type")
    )


_MATRIX_CTE = f"""counts AS (
    SELECT strftime(created_date, '%Y') AS year, complaint_type, COUNT(*) AS n FROM inside GROUP BY 1, 2
),
matrix AS (
    SELECT complaint_type,
           {", ".join(f"CAST(coalesce(sum(n) FILTER (WHERE year = '{y}'), 0) AS BIGINT) AS \"{y}\"" for y in DEFAULT.years)}
    FROM counts GROUP BY complaint_type
)"""

RADIUS_YEAR_MATRIX_SQL = f"""{_SITE},
{INSIDE_CTE},
{_MATRIX_CTE}
SELECT * FROM matrix"""


def _matrix(spark: SparkSession, tables_dir: str, p: Params, site: Site | None = None) -> DataFrame:
    return trends.year_matrix(_radius_counts(spark, tables_dir, p, site), list(p.years))


def radius_year_matrix(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Request type by year matrix of nearby history requests, zero-filled."""
    return _matrix(spark, tables_dir, p)


YEAR_MATRIX_PREVIEW_SQL = f"""{_SITE},
{INSIDE_CTE},
{_MATRIX_CTE}
SELECT * FROM matrix ORDER BY "2022" DESC, complaint_type ASC NULLS LAST LIMIT 25"""


def year_matrix_preview(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, n: int = 25
) -> DataFrame:
    """The matrix rows with the largest count in the ranking year."""
    return trends.sort_by_year(_matrix(spark, tables_dir, p), p.rank_year, n)


TOP_TYPES_IN_YEAR_SQL = YEAR_MATRIX_PREVIEW_SQL.replace("LIMIT 25", "LIMIT 10")


def top_types_in_year(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 10) -> DataFrame:
    """The ``k`` types most frequent near the site in the ranking year."""
    return trends.top_types_for_year(_matrix(spark, tables_dir, p), p.rank_year, k)


@dataclass
class SiteAnalysis:
    """Every product of the site analysis."""

    site: DataFrame
    density_cells: DataFrame
    ring: DataFrame
    matrix: DataFrame
    top_types: DataFrame
    trends: DataFrame


def run_site_analysis(
    clean_df: DataFrame, history_df: DataFrame, out_dir: str, p: Params = DEFAULT, k: int = 10
) -> SiteAnalysis:
    """Pick the site, deliver the heat map and ring, count nearby demand,
    write the type-by-year matrix as CSV and rank from the copy read back.

    Fails when there are no points, and when the ranking year has no column.
    """
    spark = clean_df.sparkSession
    pts = geo.geo_points(clean_df, p.borough, p.point_type)
    row = geo.hotspot(pts, p.digits).first()
    if row is None:
        raise geo.NoPoints("no points to analyse")
    site = Site(row.lat_bin, row.lon_bin, int(row.complaints_in_bin), row.avg_lat, row.avg_lon)
    site_df = table_replace(_site_frame(spark, site), f"{out_dir}/site")
    cells = table_replace(geo.density_cells(pts, p.digits), f"{out_dir}/density_cells")
    ring = table_replace(geo.service_ring(site_df, p.miles), f"{out_dir}/service_ring")
    inside = spatial.within_radius(history_df, site.lat, site.lon, p.miles)
    counts = trends.year_type_counts(inside, name="requests_in_radius")
    matrix = matrix_csv_roundtrip(trends.year_matrix(counts, list(p.years)), f"{out_dir}/year_matrix_csv")
    top = trends.top_types_for_year(matrix, p.rank_year, k)
    series = trends.trend_series(top, list(p.years), "requests")
    return SiteAnalysis(site_df, cells, ring, matrix, top, series)


SITE_ANALYSIS_SQL = f"""{_SITE},
{INSIDE_CTE},
{_MATRIX_CTE},
top AS (SELECT * FROM matrix ORDER BY "2022" DESC, complaint_type ASC NULLS LAST LIMIT 10)
SELECT complaint_type, year, requests FROM (UNPIVOT top ON {", ".join(f'"{y}"' for y in DEFAULT.years)} INTO NAME year VALUE requests)"""


def site_analysis(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Trends of the top request types near the site, with every step written."""
    out = output_dir(spark, tables_dir, "site_analysis")
    return run_site_analysis(clean(spark, tables_dir, p), history(spark, tables_dir), out, p).trends


def _top_sites(spark: SparkSession, tables_dir: str, p: Params, k: int) -> list:
    """The ``k`` densest cells as (rank, lat, lon); at most ``k`` rows reach the driver."""
    cells = geo.top_cells(geo.grid_bins(points(spark, tables_dir, p), p.digits), k)
    return [(r.cell_rank, r.avg_lat, r.avg_lon) for r in cells.collect()]


def _site_distances(rows: DataFrame, sites: list, miles: float) -> DataFrame:
    """Adds ``_r<rank>``, the distance to each site, and ``_d<rank>``, the same
    but NULL when beyond ``miles``.

    The sites are a short literal list, so this is one codegen'd projection
    over the rows; the union of the site boxes is pushed to the scan first.
    """
    la, lo = F.col("latitude"), F.col("longitude")
    box = None
    for _, lat0, lon0 in sites:
        term = spatial.box_condition(la, lo, lat0, lon0, miles)
        box = term if box is None else box | term
    kept = rows.where(la.isNotNull() & lo.isNotNull() & box)
    raw = kept.select(
        "*", *[haversine_miles(la, lo, F.lit(lat0), F.lit(lon0)).alias(f"_r{rank}") for rank, lat0, lon0 in sites]
    )
    near = [F.when(F.col(f"_r{r}") <= miles, F.col(f"_r{r}")).alias(f"_d{r}") for r, _, _ in sites]
    return raw.select("*", *near)


_SITES_SQL = f"""WITH {clean_rows()},\n{points_cte()},\n{CELLS_CTE},
sites AS (
    SELECT CAST(row_number() OVER (ORDER BY complaints_in_bin DESC, lat_bin, lon_bin) AS INTEGER) AS site_rank, *
    FROM cells ORDER BY complaints_in_bin DESC, lat_bin, lon_bin LIMIT 5
),
pairs AS (
    SELECT s.site_rank, h.*, {distance('h.latitude', 'h.longitude', 's.avg_lat', 's.avg_lon')} AS d
    FROM request_history h, sites s
    WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL
      AND {distance('h.latitude', 'h.longitude', 's.avg_lat', 's.avg_lon')} <= 1.0
)"""

MULTI_SITE_RADIUS_COUNTS_SQL = f"""{_SITES_SQL}
SELECT site_rank, strftime(created_date, '%Y') AS year, complaint_type, COUNT(*) AS requests_in_radius
FROM pairs GROUP BY 1, 2, 3"""


def multi_site_radius_counts(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 5
) -> DataFrame:
    """Nearby history demand per year and type for each of the ``k`` densest sites."""
    sites = _top_sites(spark, tables_dir, p, k)
    if not sites:
        raise geo.NoPoints("no points to analyse")
    rows = _site_distances(history(spark, tables_dir), sites, p.miles)
    ranks = F.array(*[F.when(F.col(f"_d{r}").isNotNull(), F.lit(r)) for r, _, _ in sites])
    exploded = rows.select(F.explode(ranks).alias("site_rank"), "created_date", "complaint_type").where(
        F.col("site_rank").isNotNull()
    )
    return exploded.groupBy(
        F.col("site_rank").cast("int").alias("site_rank"),
        year_label("created_date").alias("year"),
        "complaint_type",
    ).agg(F.count(F.lit(1)).alias("requests_in_radius"))


NEAREST_SITE_ASSIGNMENT_SQL = f"""WITH {clean_rows()},\n{points_cte()},\n{CELLS_CTE},
sites AS (
    SELECT CAST(row_number() OVER (ORDER BY complaints_in_bin DESC, lat_bin, lon_bin) AS INTEGER) AS site_rank, *
    FROM cells ORDER BY complaints_in_bin DESC, lat_bin, lon_bin LIMIT 5
),
hist AS (SELECT row_number() OVER () AS rid, * FROM request_history),
pairs AS (
    SELECT s.site_rank, h.rid, h.complaint_type,
           {distance('h.latitude', 'h.longitude', 's.avg_lat', 's.avg_lon')} AS d
    FROM hist h, sites s
    WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL
      AND {distance('h.latitude', 'h.longitude', 's.avg_lat', 's.avg_lon')} <= 1.0
),
best AS (SELECT rid, arg_min(site_rank, (d, site_rank)) AS site_rank, any_value(complaint_type) AS complaint_type
         FROM pairs GROUP BY rid)
SELECT site_rank, complaint_type, COUNT(*) AS requests FROM best GROUP BY 1, 2"""


def nearest_site_assignment(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 5
) -> DataFrame:
    """Assign each nearby history request to its nearest site (ties to the lower
    rank) and count per site and type."""
    sites = _top_sites(spark, tables_dir, p, k)
    if not sites:
        raise geo.NoPoints("no points to analyse")
    rows = _site_distances(history(spark, tables_dir), sites, p.miles)
    # The nearest site overall is inside the radius exactly when the smallest
    # distance is; filtering on that keeps the pushed-down filter small.
    raw = [F.col(f"_r{r}") for r, _, _ in sites]
    rows = rows.withColumn("_closest", F.least(*raw) if len(raw) > 1 else raw[0])
    rows = rows.where(F.col("_closest") <= p.miles)
    rank = None
    for (r, _, _), c in zip(sites, raw):
        hit = c == F.col("_closest")
        rank = F.when(hit, F.lit(r)) if rank is None else rank.when(hit, F.lit(r))
    nearest = rows.select(rank.cast("int").alias("site_rank"), "complaint_type")
    return nearest.groupBy("site_rank", "complaint_type").agg(F.count(F.lit(1)).alias("requests"))


RADIUS_SHARE_OF_CITY_SQL = f"""{_SITE},
{INSIDE_CTE},
r AS (SELECT strftime(created_date, '%Y') AS year, complaint_type, COUNT(*) AS n FROM inside GROUP BY 1, 2),
c AS (SELECT strftime(created_date, '%Y') AS year, complaint_type, COUNT(*) AS city_requests FROM request_history GROUP BY 1, 2)
SELECT c.year, c.complaint_type, CAST(coalesce(r.n, 0) AS BIGINT) AS requests_in_radius, c.city_requests,
       {r2("CAST(coalesce(r.n, 0) AS DOUBLE) * 100 / CAST(c.city_requests AS DOUBLE)")} AS pct_in_radius
FROM c LEFT JOIN r ON c.year = r.year AND c.complaint_type IS NOT DISTINCT FROM r.complaint_type"""


def radius_share_of_city(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Share of each type's yearly city volume that falls within the radius."""
    site = find_site(spark, tables_dir, p)
    return trends.radius_share(history(spark, tables_dir), site.lat, site.lon, p.miles)


_SERIES_CTE = f"""series AS (
    SELECT complaint_type, year, requests
    FROM (UNPIVOT matrix ON {", ".join(f'"{y}"' for y in DEFAULT.years)} INTO NAME year VALUE requests)
)"""

TYPE_YEAR_GROWTH_SQL = f"""{_SITE},
{INSIDE_CTE},
{_MATRIX_CTE},
{_SERIES_CTE}
SELECT a.complaint_type, a.year, a.requests, b.requests AS prev_requests, a.requests - b.requests AS change,
       CASE WHEN b.requests <> 0 THEN {r2("CAST(a.requests - b.requests AS DOUBLE) * 100 / CAST(b.requests AS DOUBLE)")} END AS growth_pct
FROM series a JOIN series b
  ON a.complaint_type IS NOT DISTINCT FROM b.complaint_type AND CAST(a.year AS INTEGER) = CAST(b.year AS INTEGER) + 1"""


def type_year_growth(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Year-over-year change of nearby demand for each request type."""
    return trends.type_year_growth(_matrix(spark, tables_dir, p), list(p.years))


def demand_trend_forecast(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Straight-line yearly trend of nearby demand per type and next year's projection."""
    next_year = int(max(p.years)) + 1
    return trends.linear_trend_wide(_matrix(spark, tables_dir, p), list(p.years), next_year)


HOTSPOT_BY_BOROUGH_SQL = f"""WITH {clean_rows()},
pts AS (SELECT upper(borough) AS borough, latitude AS lat, longitude AS lon FROM clean
        WHERE complaint_type = 'elevator' AND latitude IS NOT NULL AND longitude IS NOT NULL AND borough IS NOT NULL),
cells AS (SELECT borough, round(lat * 1000) / 1000 AS lat_bin, round(lon * 1000) / 1000 AS lon_bin,
                 COUNT(*) AS complaints_in_bin, avg(lat) AS avg_lat, avg(lon) AS avg_lon FROM pts GROUP BY 1, 2, 3)
SELECT borough, lat_bin, lon_bin, complaints_in_bin, avg_lat, avg_lon FROM cells
QUALIFY row_number() OVER (PARTITION BY borough ORDER BY complaints_in_bin DESC, lat_bin, lon_bin) = 1"""


def hotspot_by_borough(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """The densest cell of the point type in each borough (upper-cased, untrimmed)."""
    rows = clean(spark, tables_dir, p).where(
        (F.col("complaint_type") == p.point_type)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("borough").isNotNull()
    )
    pts = rows.select(F.upper("borough").alias("borough"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return geo.hotspot_per_group(pts, ["borough"], p.digits)


HOTSPOTS_BY_TYPE_SQL = f"""WITH pts AS (
    SELECT lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type, latitude AS lat, longitude AS lon FROM request_extract
    WHERE created_date >= TIMESTAMP '2024-01-01 00:00:00' AND created_date < TIMESTAMP '2025-01-01 00:00:00'
      AND complaint_type IS NOT NULL AND upper(borough) = 'MANHATTAN'
      AND latitude IS NOT NULL AND longitude IS NOT NULL),
cells AS (SELECT type, round(lat * 1000) / 1000 AS lat_bin, round(lon * 1000) / 1000 AS lon_bin,
                 COUNT(*) AS complaints_in_bin, avg(lat) AS avg_lat, avg(lon) AS avg_lon FROM pts GROUP BY 1, 2, 3)
SELECT type, lat_bin, lon_bin, complaints_in_bin, avg_lat, avg_lon FROM cells
QUALIFY row_number() OVER (PARTITION BY type ORDER BY complaints_in_bin DESC, lat_bin, lon_bin) = 1"""


def hotspots_by_type(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """The densest cell in the borough for every request type in one year."""
    start, end = year_bounds(p.year)
    c = F.col("created_date")
    rows = extract(spark, tables_dir).where(
        (c >= ntz_literal(start))
        & (c < ntz_literal(end))
        & F.col("complaint_type").isNotNull()
        & equals_ci("borough", p.borough)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    pts = rows.select(
        type_key("complaint_type").alias("type"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    return geo.hotspot_per_group(pts, ["type"], p.digits)


TOP_CELLS_SQL = f"""WITH {clean_rows()},\n{points_cte()},\n{CELLS_CTE}
SELECT CAST(row_number() OVER (ORDER BY complaints_in_bin DESC, lat_bin, lon_bin) AS INTEGER) AS cell_rank,
       lat_bin, lon_bin, complaints_in_bin, avg_lat, avg_lon
FROM cells ORDER BY cell_rank LIMIT 20"""


def top_cells(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 20) -> DataFrame:
    """The ``k`` densest cells as candidate sites, ranked."""
    return geo.top_cells(geo.grid_bins(points(spark, tables_dir, p), p.digits), k)
