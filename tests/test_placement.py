"""Iterative placement jobs against their defining laws and brute force."""

from __future__ import annotations

import math

import numpy as np

from civicflow.operators import geo, placement
from civicflow.plans import common
from civicflow.plans import placement as jobs
from conftest import SF01


def test_kmeans_is_a_fixed_point(spark):
    hubs = jobs.kmeans_hub_sites(spark, SF01).collect()
    pts = common.points(spark, SF01).toPandas()
    c = np.array([[h.lat, h.lon] for h in hubs])
    d = (pts.lat.values[:, None] - c[None, :, 0]) ** 2 + (pts.lon.values[:, None] - c[None, :, 1]) ** 2
    nearest = d.argmin(axis=1)
    assert [h.hub for h in hubs] == list(range(1, len(hubs) + 1))
    assert [(h.lat, h.lon) for h in hubs] == sorted((h.lat, h.lon) for h in hubs)
    assert sum(h.points for h in hubs) == len(pts)
    for i, h in enumerate(hubs):
        mine = pts[nearest == i]
        assert len(mine) == h.points > 0
        assert abs(mine.lat.mean() - h.lat) <= 1e-6 * abs(h.lat)
        assert abs(mine.lon.mean() - h.lon) <= 1e-6 * abs(h.lon)


def test_kmeans_with_fewer_distinct_points_than_hubs(spark):
    pts = spark.createDataFrame([(40.0, -73.0), (40.0, -73.0), (41.0, -74.0)], "lat double, lon double")
    hubs = placement.kmeans_fixed_point(pts, 5).collect()
    assert [(h.lat, h.lon, h.points) for h in hubs] == [(40.0, -73.0, 2), (41.0, -74.0, 1)]


def _hav(lat, lon, lat0, lon0):
    h = np.sin(np.radians((lat - lat0) / 2)) ** 2 + np.cos(np.radians(lat0)) * np.cos(np.radians(lat)) * np.sin(np.radians((lon - lon0) / 2)) ** 2
    return 2 * 3958.7613 * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def test_greedy_cover_equals_brute_force(spark):
    got = [tuple(r) for r in jobs.greedy_site_cover(spark, SF01).collect()]
    pts = common.points(spark, SF01)
    cells = geo.grid_bins(pts).toPandas().sort_values(["lat_bin", "lon_bin"]).reset_index(drop=True)
    p = pts.toPandas()
    cover = np.array([_hav(p.lat.values, p.lon.values, c.avg_lat, c.avg_lon) <= 1.0 for c in cells.itertuples()])
    left = np.ones(len(p), bool)
    want, total = [], 0
    for step in range(1, 6):
        gains = (cover & left).sum(axis=1)
        b = int(np.argmax(gains))
        if gains[b] == 0:
            break
        total += int(gains[b])
        want.append((step, cells.lat_bin[b], cells.lon_bin[b], int(gains[b]), total))
        left &= ~cover[b]
    assert got == want


def test_regions_link_diagonals_and_split_gaps(spark):
    cells = spark.createDataFrame(
        [(40.800, -73.950, 3), (40.801, -73.949, 4), (40.802, -73.948, 5), (40.805, -73.950, 3), (40.806, -73.950, 1)],
        "lat_bin double, lon_bin double, complaints_in_bin bigint",
    ).selectExpr("*", "lat_bin AS avg_lat", "lon_bin AS avg_lon")
    got = sorted(tuple(r) for r in placement.dense_regions(cells, 3).collect())
    assert got == [
        (40.8, -73.95, 3, 40.8, -73.95, 3, 12),
        (40.801, -73.949, 4, 40.8, -73.95, 3, 12),
        (40.802, -73.948, 5, 40.8, -73.95, 3, 12),
        (40.805, -73.95, 3, 40.805, -73.95, 1, 3),
    ]


def test_regions_on_a_long_chain(spark):
    n = 40
    cells = spark.createDataFrame(
        [(round(40.7 + 0.001 * i, 3), round(-73.9 - 0.001 * (i % 2), 3), 3) for i in range(n)],
        "lat_bin double, lon_bin double, complaints_in_bin bigint",
    )
    rows = placement.dense_regions(cells, 3).collect()
    assert {(r.region_lat_bin, r.region_cells, r.region_points) for r in rows} == {(40.7, n, 3 * n)}
    assert math.isclose(min(r.lat_bin for r in rows), 40.7)
