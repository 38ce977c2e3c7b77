"""Column functions on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicflow.functions import (
    days_between,
    haversine_miles,
    hours_between,
    month_name,
    normalize_name,
    normalize_names,
    quarter_label,
    round_half_away,
    round_half_even,
    site_link,
    type_key,
    year_label,
)


def test_normalize_name_rules():
    got = [normalize_name(n) for n in [":created_at", ":@computed_region_x", " Borough ", "a__b___c", "311_type", "123"]]
    assert got == ["created_at", "computed_region_x", "borough", "a_b_c", "type", "col"]
    assert normalize_name("Created Date") == "created date"


def test_normalize_names_suffixes_collisions():
    assert normalize_names(["id", ":id", "ID "]) == ["id", "id_2", "id_3"]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(40.7005, 1.005, 0.285, -2.5)], "a double, b double, c double, d double")
    r = df.select(
        round_half_away("a", 3).alias("a3"),
        round_half_even("a", 3).alias("e3"),
        round_half_away("b", 2).alias("b2"),
        round_half_away("c", 2).alias("c2"),
        round_half_away("d", 0).alias("d0"),
        round_half_even("d", 0).alias("de"),
    ).first()
    assert (r.a3, r.e3, r.b2, r.c2, r.d0, r.de) == (40.701, 40.7, 1.0, 0.28, -3.0, -2.0)


def test_days_between(spark):
    t = dt.datetime
    rows = [
        (t(2024, 1, 1, 23, 59), t(2024, 1, 2, 0, 1)),
        (t(2024, 1, 1, 0, 1), t(2024, 1, 1, 23, 59)),
        (t(2024, 1, 3, 12, 0), t(2024, 1, 1, 12, 0)),
        (t(2024, 1, 3, 12, 0), None),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    assert [r.d for r in df.select(days_between("s", "e").alias("d")).collect()] == [1, 0, -2, None]


def test_hours_between_fractional_and_zone_free(spark):
    utc = dt.timezone.utc
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=utc), dt.datetime(2024, 1, 1, 0, 2, 0, 500000, tzinfo=utc)),
        (dt.datetime(2024, 3, 10, 1, 0, tzinfo=utc), dt.datetime(2024, 3, 10, 4, 0, tzinfo=utc)),
    ]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.h for r in df.select(hours_between("s", "e").alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0] == pytest.approx(120.5 / 3600, rel=1e-12)
    assert got[1] == 3.0


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 10, 0),), (None,)], "t timestamp_ntz")
    rows = df.select(month_name("t").alias("m"), quarter_label("t").alias("q"), year_label("t").alias("y")).collect()
    assert (rows[0].m, rows[0].q, rows[0].y) == ("March", "Q1", "2024")
    assert (rows[1].m, rows[1].q, rows[1].y) == (None, None, None)


def test_type_key_trims_and_lowers(spark):
    df = spark.createDataFrame([(" ELEVATOR  ",), ("Elevator",)], "c string")
    assert {r.k for r in df.select(type_key("c").alias("k")).collect()} == {"elevator"}


def test_haversine_cases(spark):
    df = spark.createDataFrame(
        [(40.0, -73.0, 40.0, -73.0), (40.0, -73.0, 41.0, -73.0), (0.0, 0.0, 0.0, 180.0), (None, -73.0, 40.0, -73.0)],
        "lat double, lon double, lat0 double, lon0 double",
    )
    d = [r.d for r in df.select(haversine_miles("lat", "lon", F.col("lat0"), F.col("lon0")).alias("d")).collect()]
    assert d[0] == 0.0
    assert d[1] == pytest.approx(69.0934, abs=1e-3)
    assert d[2] == pytest.approx(math.pi * 3958.7613, rel=1e-12)
    assert d[3] is None


def test_site_link_never_prints_null(spark):
    df = spark.createDataFrame([(40.8221394, -73.9402396), (None, -73.9)], "a double, b double")
    q, link = site_link("a", "b", "https://maps.example/?q=")
    rows = df.select(q.alias("q"), link.alias("l")).collect()
    assert rows[0].q == "40.822139,-73.940240"
    assert rows[0].l == "https://maps.example/?q=40.822139,-73.940240"
    assert rows[1].q is None and rows[1].l is None


def test_calendar_labels_do_not_depend_on_session_zone(spark):
    times = [(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2023, 12, 31, 23, 59, 59),), (dt.datetime(2024, 11, 1, 0, 0),)]
    df = spark.createDataFrame(times, "t timestamp_ntz")
    from civicflow.functions import year_month_label

    cols = [month_name("t"), quarter_label("t"), year_label("t"), year_month_label("t")]
    old = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ["UTC", "America/New_York", "America/Sao_Paulo", "Pacific/Kiritimati"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append([tuple(r) for r in df.select(*cols).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert all(s == seen[0] for s in seen)
    assert seen[0][1] == ("December", "Q4", "2023", "2023-12")


def test_degrees_per_mile(spark):
    from civicflow.functions import degrees_per_mile_lat, degrees_per_mile_lon

    r = spark.range(1).select(degrees_per_mile_lat().alias("a"), degrees_per_mile_lon(60.0).alias("b")).first()
    assert r.a == pytest.approx(1 / 69.0)
    assert r.b == pytest.approx(2 / 69.0)
