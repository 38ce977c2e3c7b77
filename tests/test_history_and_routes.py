"""Version spans, daily backlog, forecasts, routes and foreign clocks on made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.operators import cities, forecast, routes, versions
from civicflow.plans import buildings, delivery, placement
from civicflow.plans.common import extract, pages
from civicflow.sources import pages as P
from conftest import ODD, SF01, spark_rows

UTC = dt.timezone.utc


def test_version_spans_equal_sorting_each_request(spark):
    rng = random.Random(3)
    clock = [None, *(dt.datetime(2024, 1, day) for day in range(1, 9))]
    state = {(k, t): (rng.choice(["Open", "open", None]), rng.choice([1, 2, None])) for k in range(60) for t in clock}
    rows = [(k, *state[k, t], t) for k, t in rng.choices(list(state), k=300)]
    df = spark.createDataFrame(rows, "unique_key long, status string, agency long, updated_at timestamp_ntz")
    expected = set()
    for key, group in itertools.groupby(sorted(set(rows), key=lambda r: (r[0], r[3] or dt.datetime.min)), key=lambda r: r[0]):
        group = list(group)
        for i, row in enumerate(group):
            changed = ",".join(n for n, a, b in zip(["status", "agency"], row[1:3], group[i - 1][1:3]) if a != b) if i else None
            last = i == len(group) - 1
            expected.add((*row, row[3], None if last else group[i + 1][3], last, changed))
    spans = versions.version_spans(df)
    got = [tuple(r) for r in spans.collect()]
    assert len(got) == len(expected) and set(got) == expected
    again = versions.version_spans(spans.select(df.columns).union(df))
    assert {tuple(r) for r in again.collect()} == expected


@pytest.mark.parametrize("tables_dir", [SF01, ODD], ids=["sf0.01", "odd"])
def test_the_same_delivery_again_changes_no_version(spark, tables_dir):
    once = delivery.add_versions(extract(spark, tables_dir), pages(spark, tables_dir))
    twice = delivery.add_versions(once, pages(spark, tables_dir))
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()
    columns = ["unique_key", "updated_at", "status", "closed_date"]
    merged = delivery.merge_pages_into_extract(spark, tables_dir)
    assert sorted(map(str, once.where("is_current").select(columns).collect())) == sorted(map(str, merged.select(columns).collect()))


def test_an_undelivered_page_stops_the_version_history(spark):
    broken = pages(spark, SF01).withColumn("http_status", F.lit(503))
    with pytest.raises(Exception) as stopped:
        delivery.add_versions(extract(spark, SF01), broken)
    with pytest.raises(type(stopped.value)):
        P.require_delivered(delivery.final_status(broken))


def test_backlog_has_every_day_and_ignores_closes_before_the_opening(spark):
    def day(d, hour=0):
        return dt.datetime(2024, 2, d, hour)

    rows = [
        ("Paint ", day(27), day(28, 5)), ("paint", day(27, 9), None), ("HEAT", day(29), day(3)), (None, day(1), None),
        ("heat", day(29), dt.datetime(2024, 5, 1)),
    ]
    df = spark.createDataFrame(rows, "complaint_type string, created_date timestamp_ntz, closed_date timestamp_ntz")
    got = {(r.type, r.day.day): tuple(r)[2:] for r in versions.daily_backlog(df).collect()}
    assert got == {
        ("paint", 27): (2, 0, 2), ("paint", 28): (0, 1, 1), ("paint", 29): (0, 0, 1),
        ("heat", 27): (0, 0, 0), ("heat", 28): (0, 0, 0), ("heat", 29): (2, 1, 1),
    }
    assert versions.daily_backlog(df.limit(0)).count() == 0


def test_foreign_clocks_do_not_depend_on_the_session(spark):
    instants = [dt.datetime(2024, 10, 27, hour, 30, 0, 123456, UTC) for hour in (0, 1, 2)]  # clocks go back at 1:00 UTC
    df = spark.createDataFrame([(t,) for t in instants] + [(None,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append([r[0] for r in df.select(cities.wall_clock("t", "Europe/Berlin").cast("string")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [[f"2024-10-27 0{hour}:30:00.123456" for hour in (2, 2, 3)] + [None]] * 3


def test_only_plain_comma_numbers_are_read(spark):
    texts = ["53,5", "-0,25", "53.5", "53", ",5", "1,2,3", "unbekannt", "53,5\n", " 53,5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(cities.comma_number("t")).collect()] == [53.5, -0.25] + [None] * 9


@pytest.mark.parametrize("tables_dir", [SF01, ODD], ids=["sf0.01", "odd"])
def test_forecast_beats_last_years_count_and_ignores_later_rows(spark, tables_dir):
    rows = buildings.building_fault_forecast(spark, tables_dir).collect()
    assert len({r.bbl for r in rows}) == len(rows) and all(r.expected >= 0 for r in rows)
    assert sum((r.expected - r.actual) ** 2 for r in rows) < sum((r.previous - r.actual) ** 2 for r in rows)
    past = buildings.history(spark, tables_dir).where("created_date < '2023-01-01'").dropDuplicates(["unique_key"])
    known = {r.bbl: r.expected for r in forecast.building_forecast(past, 2023).collect()}
    assert known == pytest.approx({r.bbl: r.expected for r in rows})


def test_forecast_without_any_fault_is_zero(spark):
    rows = [("1", "Heat", dt.datetime(2021, 5, 1)), ("2", None, dt.datetime(2023, 5, 1)), (None, "Elevator", dt.datetime(2021, 5, 1))]
    df = spark.createDataFrame(rows, "bbl string, complaint_type string, created_date timestamp_ntz")
    assert spark_rows(forecast.building_forecast(df, 2023)) == [("1", 0, 0.0, 0)]
    assert forecast.building_forecast(df.limit(0), 2023).count() == 0


def miles(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in y] for y in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 3958.7613 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("tables_dir", [SF01, ODD], ids=["sf0.01", "odd"])
def test_routes_visit_every_stop_and_are_no_longer_than_nearest_first(spark, tables_dir):
    found = placement.daily_repair_routes(spark, tables_dir).orderBy("day", "stop_no").collect()
    assert found
    for _, stops in itertools.groupby(found, key=lambda r: r.day):
        stops = list(stops)
        places = [(r.latitude, r.longitude) for r in stops]
        assert [r.stop_no for r in stops] == list(range(1, len(stops) + 1)) and len(set(places)) == len(places)
        assert [r.leg_miles for r in stops] == pytest.approx([miles(a, b) for a, b in zip([placement.HUB, *places], places)])
        at, left, total = placement.HUB, set(places), 0.0
        while left:
            nearest = min(left, key=lambda place: miles(at, place))
            total, at = total + miles(at, nearest), nearest
            left.remove(nearest)
        assert sum(r.leg_miles for r in stops) <= total + 1e-9


def test_planned_routes_are_close_to_the_shortest():
    rng = np.random.default_rng(4)
    for _ in range(30):
        lat, lon = np.radians(40 + rng.random(7) / 10), np.radians(-74 + rng.random(7) / 10)

        def length(order):
            order = list(order)
            return routes._miles(lat[order[1:]], lon[order[1:]], lat[order[:-1]], lon[order[:-1]]).sum()

        shortest = min(length((0, *rest)) for rest in itertools.permutations(range(1, 7)))
        planned = routes.plan_route(lat, lon)
        assert planned[0] == 0 and sorted(planned) == list(range(7))
        assert length(planned) <= min(length(routes._nearest_first(lat, lon)) + 1e-9, 1.25 * shortest)
