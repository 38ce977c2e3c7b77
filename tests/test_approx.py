"""Approximate summaries stay within their stated bounds of the exact values."""

from __future__ import annotations

import math

import duckdb

from civicflow.plans import approx
from conftest import SF01
from civicflow.plans.sqlparts import clean_rows


def _duck(sql):
    con = duckdb.connect()
    for t in ["request_extract", "request_history"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{SF01}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_close_quantiles_ranks_within_bound(spark):
    got = {r.borough: r for r in approx.approx_close_quantiles(spark, SF01).collect()}
    values = {}
    for b, d in _duck(f"WITH {clean_rows()} SELECT borough, closed_in_days FROM clean WHERE closed_in_days IS NOT NULL"):
        values.setdefault(b, []).append(d)
    assert set(got) == set(values)
    for b, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[b]
        assert r.closed_requests == n
        for q, v in [(0.5, r.p50_days), (0.9, r.p90_days)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_buildings_within_five_percent(spark):
    got = {r.incident_zip: r for r in approx.approx_distinct_buildings(spark, SF01).collect()}
    exact = _duck("SELECT incident_zip, COUNT(*), COUNT(DISTINCT bbl) FROM request_history WHERE incident_zip IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for z, n, b in exact:
        assert got[z].requests == n
        assert abs(got[z].buildings - b) <= 0.05 * b


def test_heavy_hitters_include_and_exclude_by_share(spark):
    got = {(r.year, r.complaint_type): r.approx_requests for r in approx.approx_top_types(spark, SF01).collect()}
    rows = _duck("SELECT strftime(created_date, '%Y') y, complaint_type, COUNT(*) FROM request_history GROUP BY 1, 2")
    totals = {}
    for y, _, n in rows:
        totals[y] = totals.get(y, 0) + n
    for y, t, n in rows:
        share = n / totals[y]
        if share >= 0.02:
            assert (y, t) in got
        if share < 0.01:
            assert (y, t) not in got
        if (y, t) in got:
            assert abs(got[(y, t)] - n) <= 0.005 * totals[y]


def test_agency_close_times_within_rank_bound(spark):
    got = {(r.agency, r.type): r for r in approx.close_time_by_agency(spark, SF01).collect()}
    rows = _duck(
        "SELECT agency, lower(trim(complaint_type)), CAST(datediff('day', created_date, closed_date) AS INTEGER) "
        "FROM request_extract WHERE created_date >= TIMESTAMP '2024-01-01' AND created_date < TIMESTAMP '2025-01-01' "
        "AND complaint_type IS NOT NULL"
    )
    groups = {}
    for a, t, d in rows:
        groups.setdefault((a, t), []).append(d)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        closed = sorted(v for v in vals if v is not None)
        r = got[key]
        assert (r.requests, r.closed_requests) == (len(vals), len(closed))
        if not closed:
            assert r.p50_days is None
            continue
        n = len(closed)
        target = math.ceil(0.5 * n)
        ranks = [i + 1 for i, x in enumerate(closed) if x == r.p50_days]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
