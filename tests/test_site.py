"""Site analysis on rows built here: ties, rounding, ring, radius edges."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from civicflow.functions import haversine_miles
from civicflow.operators import geo, spatial, trends
from civicflow.plans import site as jobs
from conftest import SF01


def _points(spark, pts):
    return spark.createDataFrame(pts, "lat double, lon double")


def test_hotspot_ties_go_to_lower_lat_then_lon(spark):
    pts = [(40.802, -73.95), (40.802, -73.95), (40.801, -73.94), (40.801, -73.94), (40.801, -73.96), (40.801, -73.96)]
    row = geo.hotspot(_points(spark, pts)).first()
    assert (row.lat_bin, row.lon_bin, row.complaints_in_bin) == (40.801, -73.96, 2)


def test_hotspot_site_is_mean_of_points_not_cell_centre(spark):
    row = geo.hotspot(_points(spark, [(40.80010, -73.9501), (40.80030, -73.9503)])).first()
    assert row.lat_bin == 40.8
    assert row.avg_lat == pytest.approx(40.8002, abs=1e-12)


def test_half_bins_differ_between_grid_and_heat_map(spark):
    pts = _points(spark, [(40.7005, -73.9505)])
    assert geo.grid_bins(pts).first().lat_bin == 40.701
    assert geo.density_cells(pts).first().lat_bin == 40.7


def test_no_points_fail(spark):
    with pytest.raises(geo.NoPoints):
        geo.require_rows(_points(spark, []))


def test_density_matrix_fills_only_observed_axes(spark):
    cells = spark.createDataFrame([(40.800, -73.950, 3), (40.803, -73.940, 1)], "lat_bin double, lon_bin double, count bigint")
    got = sorted(tuple(r) for r in geo.density_matrix(cells).collect())
    assert got == [(40.8, -73.95, 3), (40.8, -73.94, 0), (40.803, -73.95, 0), (40.803, -73.94, 1)]


def test_service_ring_closes(spark):
    site = spark.createDataFrame([(40.8, -73.95)], "avg_lat double, avg_lon double")
    ring = geo.service_ring(site, 1.0).orderBy("point_index").collect()
    assert len(ring) == 360
    assert ring[0].lat == pytest.approx(ring[-1].lat, abs=1e-12)
    assert ring[0].lon == pytest.approx(ring[-1].lon, abs=1e-12)
    assert ring[0].lon == pytest.approx(-73.95 + 1 / (69 * math.cos(math.radians(40.8))), rel=1e-12)


def test_radius_includes_equality_and_never_null(spark):
    lat0, lon0 = 40.8, -73.95
    rows = spark.createDataFrame([(40.81, -73.95), (None, -73.95), (40.9, -73.95)], "latitude double, longitude double")
    exact = rows.select(haversine_miles("latitude", "longitude", F.lit(lat0), F.lit(lon0)).alias("d")).first().d
    kept = spatial.within_radius(rows, lat0, lon0, miles=exact).collect()
    assert [(r.latitude, r.distance_miles) for r in kept] == [(40.81, exact)]


@pytest.mark.parametrize("lat0,lon0,miles", [(40.8, -73.95, 1.0), (89.99, 10.0, 5.0), (0.0, 179.995, 2.0), (-45.0, -179.99, 3.0)])
def test_bounding_box_never_drops_a_true_match(spark, lat0, lon0, miles):
    pts = spark.range(0, 20000).select(
        (F.lit(lat0) + (F.rand(1) - 0.5) * 0.2).alias("latitude"),
        (((F.lit(lon0) + (F.rand(2) - 0.5) * 0.4 + 180) % 360) - 180).alias("longitude"),
    ).where(F.col("latitude").between(-90, 90))
    d = haversine_miles("latitude", "longitude", F.lit(lat0), F.lit(lon0))
    exact = pts.where(d <= miles).count()
    assert spatial.within_radius(pts, lat0, lon0, miles).count() == exact


def test_radius_join_matches_exhaustive_pairs(spark):
    rows = spark.range(0, 3000).select(
        F.col("id"),
        (40.75 + F.rand(3) * 0.1).alias("latitude"),
        (-74.0 + F.rand(4) * 0.12).alias("longitude"),
    )
    sites = spark.createDataFrame([(1, 40.78, -73.96), (2, 40.80, -73.93), (3, 40.7, -73.9)], "site int, site_lat double, site_lon double")
    got = {(r.id, r.site) for r in spatial.radius_join(rows, sites, 1.0).collect()}
    local = [(r.id, r.latitude, r.longitude) for r in rows.collect()]
    want = set()
    for s, a, b in [(1, 40.78, -73.96), (2, 40.80, -73.93), (3, 40.7, -73.9)]:
        for i, la, lo in local:
            h = math.sin(math.radians((la - a) / 2)) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(la)) * math.sin(math.radians((lo - b) / 2)) ** 2
            if 2 * 3958.7613 * math.asin(math.sqrt(min(h, 1.0))) <= 1.0:
                want.add((i, s))
    assert got == want


def test_year_matrix_zero_fills_and_ranking_year_rules(spark):
    counts = spark.createDataFrame(
        [("2020", "A", 3), ("2021", "A", 1), ("2021", "B", 5), (None, "C", 2)],
        "year string, complaint_type string, requests_in_radius bigint",
    )
    m = trends.year_matrix(counts, ["2020", "2021"])
    rows = {r.complaint_type: (r["2020"], r["2021"]) for r in m.collect()}
    assert rows == {"A": (3, 1), "B": (0, 5), "C": (0, 0)}
    assert [r.complaint_type for r in trends.sort_by_year(m, "1999", 2).collect()] == ["A", "B"]
    with pytest.raises(trends.MissingYear):
        trends.top_types_for_year(m, "1999")
    series = trends.trend_series(m, ["2020", "2021"], "requests")
    assert sorted(tuple(r) for r in series.where("complaint_type = 'B'").collect()) == [("B", "2020", 0), ("B", "2021", 5)]


def test_matrix_totals_equal_inside_rows(spark):
    m = jobs.radius_year_matrix(spark, SF01)
    total = sum(sum(r[1:]) for r in m.collect())
    assert total == jobs.requests_within_radius(spark, SF01).count()


def test_demand_forecast_matches_least_squares(spark):
    import numpy as np

    m = {r.complaint_type: list(r[1:]) for r in jobs.radius_year_matrix(spark, SF01).collect()}
    got = {r.complaint_type: (r.slope, r.forecast_2024) for r in jobs.demand_trend_forecast(spark, SF01).collect()}
    x = np.arange(2010, 2024, dtype=float)
    for t, ys in m.items():
        b, a = np.polyfit(x, np.array(ys, dtype=float), 1)
        assert got[t][0] == pytest.approx(b, abs=1e-9)
        assert got[t][1] == pytest.approx(a + b * 2024, abs=1e-7)


def test_site_analysis_fails_when_ranking_year_missing(spark, scratch):
    from civicflow.plans.common import Params, clean, history

    p = Params(rank_year="1999")
    with pytest.raises(trends.MissingYear):
        jobs.run_site_analysis(clean(spark, SF01, p), history(spark, SF01), scratch, p)


def test_radius_filter_takes_a_site_frame_or_pair(spark):
    from civicflow.operators.trends import radius_counts_by_year

    hist = spark.read.parquet(f"{SF01}/request_history.parquet")
    site_df = jobs.find_hotspot(spark, SF01)
    r = site_df.first()
    a = spatial.filter_within_radius(hist, site_df).count()
    b = spatial.filter_within_radius(hist, (r.avg_lat, r.avg_lon)).count()
    attached = spatial.attach_site(hist, site_df).where("distance_miles <= 1.0").count()
    assert a == b == attached == jobs.requests_within_radius(spark, SF01).count()
    counts = radius_counts_by_year(hist, site_df).collect()
    assert [tuple(x) for x in counts] == [tuple(x) for x in jobs.radius_year_counts(spark, SF01).collect()]
