"""Site placement jobs over the chosen points, and daily drives from a hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import type_key
from civicflow.operators import geo, placement, routes
from civicflow.operators.versions import latest_versions
from civicflow.plans.common import DEFAULT, Params, extract, points
from civicflow.plans.sqlparts import CELLS_CTE, clean_rows, points_cte

#: Latitude and longitude of the repair hub.
HUB = (40.822139, -73.940240)


def kmeans_hub_sites(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 5) -> DataFrame:
    """Five repair hubs at the centres of a stable k-means split of the points."""
    return placement.kmeans_fixed_point(points(spark, tables_dir, p), k)


def greedy_site_cover(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 5) -> DataFrame:
    """Sites chosen one at a time, each covering the most still-uncovered points."""
    pts = points(spark, tables_dir, p)
    return placement.greedy_cover(pts, geo.grid_bins(pts, p.digits), k, p.miles)


HOTSPOT_REGIONS_SQL = f"""WITH RECURSIVE {clean_rows()},
{points_cte()},
{CELLS_CTE},
dense AS (SELECT *, CAST(round(lat_bin * 1000) AS BIGINT) AS i, CAST(round(lon_bin * 1000) AS BIGINT) AS j FROM cells
          WHERE complaints_in_bin >= 3),
edges AS (SELECT a.i AS ai, a.j AS aj, b.i AS bi, b.j AS bj FROM dense a JOIN dense b
          ON abs(a.i - b.i) <= 1 AND abs(a.j - b.j) <= 1),
reach(ai, aj, bi, bj) AS (
    SELECT ai, aj, bi, bj FROM edges
    UNION
    SELECT r.ai, r.aj, e.bi, e.bj FROM reach r JOIN edges e ON r.bi = e.ai AND r.bj = e.aj
),
lab AS (SELECT ai, aj, min(bi * 1000000 + bj) AS lab FROM reach GROUP BY 1, 2),
tagged AS (SELECT d.*, l.lab FROM dense d JOIN lab l ON d.i = l.ai AND d.j = l.aj),
reg AS (SELECT lab, min({{'a': lat_bin, 'b': lon_bin}}) AS f, COUNT(*) AS region_cells,
               CAST(sum(complaints_in_bin) AS BIGINT) AS region_points FROM tagged GROUP BY lab)
SELECT t.lat_bin, t.lon_bin, t.complaints_in_bin, r.f.a AS region_lat_bin, r.f.b AS region_lon_bin,
       r.region_cells, r.region_points
FROM tagged t JOIN reg r ON t.lab = r.lab"""


def hotspot_regions(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, min_points: int = 3
) -> DataFrame:
    """Connected regions of touching dense cells, one row per dense cell."""
    cells = geo.grid_bins(points(spark, tables_dir, p), p.digits)
    return placement.dense_regions(cells, min_points, p.digits)


def daily_repair_routes(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, hub: tuple[float, float] = HUB) -> DataFrame:
    """Each day's drive from the hub past all buildings that reported elevator faults that day."""
    raw = extract(spark, tables_dir).select("unique_key", "updated_at", "complaint_type", "created_date", "latitude", "longitude")
    faults = latest_versions(raw).where(type_key("complaint_type") == p.point_type)
    located = faults.where("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)")
    return routes.daily_routes(located.select(F.to_date("created_date").alias("day"), "latitude", "longitude"), hub)
