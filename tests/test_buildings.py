"""Episodes, offers and positions on made-up requests, against plain Python over all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civicflow.operators import geo, spans

REQUESTS = "unique_key bigint, bbl string, complaint_type string, created_date timestamp_ntz, closed_date timestamp_ntz"
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def requests():
    """Requests on a coarse clock, so that many touch, nest or share an instant."""
    rng = random.Random(11)
    rows = []
    for i in range(900):
        opened = START + dt.timedelta(hours=12 * rng.randrange(260))
        closed = opened + dt.timedelta(hours=12 * rng.choice([-3, 0, 0, 1, 1, 2, 3, 9]))
        kind = rng.choice(["Elevator", "ELEVATOR ", "Elevator Repair", "Heat", "heat\t", "Paint", None])
        building = rng.choice(["1", "1", "1", "2", "3", None])
        rows.append((i, building, kind, opened, None if rng.random() < 0.02 else closed))
    return rows


def spans_by_hand(rows):
    for key, bbl, kind, opened, closed in rows:
        if bbl and kind:
            yield key, bbl, kind.strip().lower(), opened, dt.datetime.max if closed is None else max(opened, closed)


def test_episodes_equal_merging_spans_in_order(spark, requests):
    expected = []
    for _, bbl, kind, opened, until in sorted(spans_by_hand(requests), key=lambda r: (r[1:3], r[3])):
        last = expected[-1] if expected else None
        if last and last[:2] == [bbl, kind] and opened <= last[3]:
            last[3], last[4] = max(last[3], until), last[4] + 1
        else:
            expected.append([bbl, kind, opened, until, 1])
    expected = {(b, t, s, None if e == dt.datetime.max else e, n) for b, t, s, e, n in expected}
    got = [tuple(r) for r in spans.fault_episodes(spark.createDataFrame(requests, REQUESTS)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(e is None for _, _, _, e, _ in expected) and any(n > 3 for *_, n in expected)


def test_offers_equal_comparing_all_pairs(spark, requests):
    rows = list(spans_by_hand(requests))
    wanted = [r for r in rows if r[2] == "elevator"]
    met = {(o[2], e[0]) for e in wanted for o in rows if o[1] == e[1] and o[2] != "elevator" and o[3] <= e[4] and o[4] >= e[3]}
    counts = {t: sum(kind == t for kind, _ in met) for t, _ in met}
    got = {r.type: (r.elevator_requests, r.pct_of_elevator) for r in spans.same_visit_offers(spark.createDataFrame(requests, REQUESTS)).collect()}
    assert got == {t: (n, pytest.approx(n * 100 / len(wanted), abs=0.0051)) for t, n in counts.items()}


def test_no_requests_give_no_episodes_and_no_offers(spark):
    none = spark.createDataFrame([], REQUESTS)
    assert spans.fault_episodes(none).count() == spans.same_visit_offers(none).count() == 0


def test_positions_fall_back_to_the_buildings_most_frequent_one(spark):
    place = "bbl string, latitude double, longitude double"
    seen = [("1", 40.5, -73.0)] * 2 + [("1", 40.1, -73.0)] * 2 + [("1", 40.1, -73.5)] * 2 + [("1", 39.0, -73.0), ("1", 0.0, 0.0), ("1", 0.0, 0.0), ("1", 0.0, 0.0)]
    seen += [("2", None, -73.0), ("2", 40.0, None), (None, 40.0, -73.0), ("3", 0.0, -73.0)]
    asked = [
        (1, "1", None, None), (2, "1", 0.0, 0.0), (3, "1", 41.0, -70.0), (4, "2", None, -73.0), (5, None, None, None),
        (6, None, 41.0, -70.0), (7, "3", 40.0, None), (8, "1 ", None, None),
    ]
    positions = geo.building_positions(spark.createDataFrame(seen, place))
    got = geo.locate_requests(spark.createDataFrame(asked, f"unique_key long, {place}"), positions).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        1: (40.1, -73.5, "building"), 2: (40.1, -73.5, "building"), 3: (41.0, -70.0, "entered"), 4: (None, None, "none"),
        5: (None, None, "none"), 6: (41.0, -70.0, "entered"), 7: (0.0, -73.0, "building"), 8: (None, None, "none"),
    }
