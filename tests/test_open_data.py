"""The sliced API reader, with a fetch function that serves rows from memory.

The served table is made up for the test: a handful of requests, one of
them exactly on a slice boundary.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import urllib.parse

import pytest

from civicflow.sources.open_data import api_extract, slice_bounds

ROWS = [
    ("1", "2024-01-01T00:00:00", "Elevator"),
    ("2", "2024-01-01T12:00:00", "ELEVATOR"),
    ("3", "2024-01-02T00:00:00", "Elevator"),
    ("4", "2024-01-02T06:30:00", "Heat"),
    ("5", "2024-01-03T00:00:00", "elevator"),
]


def _serve(status_for_day: str | None = None):
    def fetch(url, headers):
        q = dict(urllib.parse.parse_qsl(urllib.parse.urlparse(url).query))
        where = q["$where"]
        lo = where.split("'")[1]
        hi = where.split("'")[3]
        closed = "<=" in where.split("AND")[1]
        if status_for_day and lo.startswith(status_for_day):
            return 500, "unavailable"
        keep = [r for r in ROWS if lo <= r[1] and (r[1] <= hi if closed else r[1] < hi)]
        if "caseless_one_of" in where:
            cat = where.split("'")[5]
            keep = [r for r in keep if r[2].upper() == cat.upper()]
        keep.sort(key=lambda r: r[1], reverse=True)
        off, lim = int(q["$offset"]), int(q["$limit"])
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(["unique_key", "created_date", "complaint_type"])
        w.writerows(keep[off : off + lim])
        return 200, buf.getvalue()

    return fetch


def test_slices_are_half_open_but_the_last():
    s = slice_bounds(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), dt.timedelta(days=1))
    assert [c for _, _, c in s] == [False, True]


def test_sliced_read_equals_one_closed_window(spark):
    df = api_extract(
        spark, "https://data.example/resource/x.csv", "2024-01-01T00:00:00", "2024-01-03T00:00:00",
        columns=["unique_key", "created_date", "complaint_type"], category="Elevator",
        slice_hours=24, page_size=1, fetch=_serve(),
    )
    assert df.rdd.getNumPartitions() == 2
    assert sorted(r.unique_key for r in df.collect()) == ["1", "2", "3", "5"]


def test_a_failed_slice_fails_the_job(spark):
    df = api_extract(
        spark, "https://data.example/resource/x.csv", "2024-01-01T00:00:00", "2024-01-03T00:00:00",
        columns=["unique_key", "created_date", "complaint_type"], fetch=_serve("2024-01-02"),
    )
    with pytest.raises(Exception, match="HTTP 500"):
        df.collect()
