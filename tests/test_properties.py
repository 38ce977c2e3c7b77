"""Property checks on the building blocks, with generated inputs."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.functions import haversine_miles, normalize_name, normalize_names, round_half_away, round_half_even
from civicflow.operators import spatial

names = st.text(alphabet=st.sampled_from(list("aB_ :@1 zZ")), max_size=8)


@given(st.lists(names, max_size=12))
def test_normalized_names_are_unique_and_clean(cols):
    out = normalize_names(cols)
    assert len(out) == len(set(out)) == len(cols)
    for raw, o in zip(cols, out):
        base = normalize_name(raw)
        assert o == base or (o.startswith(base + "_") and o[len(base) + 1 :].isdigit())
        assert base[0].isalpha() and base == base.lower() and "__" not in base


@given(names)
def test_normalizing_twice_changes_nothing(name):
    once = normalize_name(name)
    assert normalize_name(once) == once


def _py_round(x: float, digits: int, mode) -> float:
    scaled = x * 10.0**digits
    return float(Decimal(scaled).quantize(Decimal(1), rounding=mode)) / 10.0**digits


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_rounding_matches_the_scaled_double_rule(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", round_half_away("x", 3).alias("a"), round_half_even("x", 3).alias("e")).collect()
    for r in rows:
        assert r.a == _py_round(r.x, 3, ROUND_HALF_UP)
        assert r.e == _py_round(r.x, 3, ROUND_HALF_EVEN)


@settings(max_examples=25, deadline=None)
@given(
    st.floats(min_value=-89.9, max_value=89.9),
    st.floats(min_value=-180, max_value=180),
    st.floats(min_value=0.01, max_value=50),
)
def test_radius_box_keeps_every_point_inside(spark, lat0, lon0, miles):
    a = math.degrees(miles / 3958.7613)
    pts = spark.range(0, 400).select(
        (F.lit(lat0) + (F.rand(11) - 0.5) * F.lit(4 * a)).alias("latitude"),
        (((F.lit(lon0) + (F.rand(12) - 0.5) * F.lit(8 * a) + 180) % 360) - 180).alias("longitude"),
    ).where(F.col("latitude").between(-90, 90))
    d = haversine_miles("latitude", "longitude", F.lit(lat0), F.lit(lon0))
    assert spatial.within_radius(pts, lat0, lon0, miles).count() == pts.where(d <= miles).count()


events = st.lists(
    st.tuples(
        st.sampled_from(["b1", "b2"]),
        st.sampled_from(["Heat", "heat ", "Noise"]),
        st.integers(min_value=0, max_value=60 * 24 * 45),  # minutes after the start
        st.one_of(st.none(), st.integers(min_value=-60 * 24, max_value=60 * 24 * 40)),  # minutes open
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=25, deadline=None)
@given(events)
def test_repeat_scan_equals_pairwise_check(spark, evs):
    import datetime as dt

    from civicflow.operators.versions import repeat_requests

    start = dt.datetime(2024, 1, 1)
    rows = []
    for i, (b, t, c, d) in enumerate(evs):
        created = start + dt.timedelta(minutes=c)
        closed = None if d is None else created + dt.timedelta(minutes=d)
        rows.append((i, b, t, created, closed))
    df = spark.createDataFrame(rows, "unique_key bigint, bbl string, complaint_type string, created_date timestamp_ntz, closed_date timestamp_ntz")
    got = {r.unique_key: r.is_repeat for r in repeat_requests(df).collect()}
    window = dt.timedelta(days=30)
    want = {}
    for i, b, t, created, _ in rows:
        want[i] = any(
            b2 == b and t2.strip().lower() == t.strip().lower() and cl is not None and cl >= cr2
            and cl < created and cl >= created - window
            for j, b2, t2, cr2, cl in rows
        )
    assert got == want
