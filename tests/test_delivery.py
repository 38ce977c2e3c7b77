"""Delivered pages and request versions, checked against plain-Python parsing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from civicflow.operators import versions
from civicflow.plans import delivery as jobs
from civicflow.schema import CSV_HEADER, PAGES_SCHEMA, RAW_COLUMNS
from civicflow.sources import pages as P
from civicflow.sources.csv_io import csv_scan, csv_sink, inferred_types, typed
from civicflow.sources.tables import named_table_replace
from conftest import ODD, SF01, norm_rows


def _final_bodies(tables_dir):
    pg = duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/extract_pages.parquet')").df()
    return pg.sort_values("attempt").groupby(["slice_start", "page_no"]).tail(1)


def _parse(body):
    reader = csv.reader(io.StringIO(body, newline=""))
    header = next(reader)
    return header, [tuple(None if x == "" else x for x in r) for r in reader if r]


def _typed(rec):
    out = []
    for (name, t), v in zip(RAW_COLUMNS, rec):
        kind = t.simpleString()
        if v is None:
            out.append(None)
        elif kind == "bigint":
            out.append(int(v))
        elif kind == "double":
            out.append(float(v))
        elif kind == "timestamp_ntz":
            out.append(dt.datetime.fromisoformat(v))
        elif kind == "timestamp":
            out.append(dt.datetime.fromisoformat(v.replace("Z", "+00:00")).replace(tzinfo=None))
        else:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("tables_dir", [SF01, ODD], ids=["sf0.01", "odd"])
def test_ingest_equals_plain_csv_parse(spark, tables_dir):
    finals = _final_bodies(tables_dir)
    assert (finals.http_status == 200).all()
    expected = []
    for body in finals.body:
        header, recs = _parse(body)
        assert header == CSV_HEADER
        expected += [_typed(r) for r in recs]
    got = [tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in norm_rows(jobs.ingest_extract(spark, tables_dir).collect())]
    assert sorted(got, key=repr) == sorted(norm_rows(expected), key=repr)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def _page(page_id, day, attempt, status, body):
    start = dt.datetime(2025, 1, day)
    return (page_id, start, start + dt.timedelta(days=1), 0, attempt, dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc), status, body)


HEADER = ",".join(CSV_HEADER)


def test_failed_final_attempt_fails_before_writing(spark, scratch):
    # Made-up page attempts: the second page ends with a 500.
    rows = [
        _page(1, 1, 1, 200, HEADER + "\n"),
        _page(2, 2, 1, 200, HEADER + "\n"),
        _page(3, 2, 2, 500, '{"error": true}'),
    ]
    with pytest.raises(P.DeliveryIncomplete):
        jobs.ingest_pages(_pages(spark, rows), scratch)
    assert os.listdir(scratch) == []


def test_record_spanning_lines_counts_once(spark, scratch):
    # Made-up record whose description holds a quoted line break and quotes.
    fields = ["7"] + [""] * (len(CSV_HEADER) - 1)
    fields[CSV_HEADER.index("resolution_description")] = '"line one\r\nline ""two"""'
    body = HEADER + "\n" + ",".join(fields)
    out = jobs.ingest_pages(_pages(spark, [_page(9, 3, 1, 200, body)]), scratch)
    row = out.first()
    assert out.count() == 1
    assert row.unique_key == 7 and row.resolution_description == 'line one\r\nline "two"'


def test_windows_line_ends_and_blank_lines(spark, scratch):
    blank = "," * (len(CSV_HEADER) - 1)
    body = HEADER + "\r\n" + "1" + blank + "\r\n\r\n" + "2" + blank + "\r\n"
    out = jobs.ingest_pages(_pages(spark, [_page(9, 3, 1, 200, body), _page(10, 4, 1, 200, "")]), scratch)
    assert sorted(r.unique_key for r in out.collect()) == [1, 2]


@pytest.mark.parametrize("body", ["a,b\n1,2", HEADER + "\n1,2", HEADER + '\n1,"open'], ids=["header", "short", "quote"])
def test_malformed_pages_fail(spark, body):
    with pytest.raises(Exception, match="(?i)header|malformed"):
        P.parse_pages(_pages(spark, [_page(9, 3, 1, 200, body)])).collect()


def test_deliveries_build_on_each_other(spark):
    # Made-up base table: one request that neither the extract nor the pages know.
    known = spark.read.parquet(f"{SF01}/request_extract.parquet").limit(1).withColumn("unique_key", F.lit(-5).cast("long"))
    merged = jobs.merge_pages_into_extract(spark, SF01, base=known)
    again = jobs.merge_pages_into_extract(spark, SF01, base=merged)
    assert merged.where("unique_key = -5").count() == again.where("unique_key = -5").count() == 1
    assert merged.count() == again.count()


def test_page_report_counts_attempts_and_records(spark):
    rep = {(r.slice_start, r.page_no): r for r in jobs.page_fetch_report(spark, SF01).collect()}
    finals = _final_bodies(SF01)
    pg = duckdb.sql(f"SELECT * FROM read_parquet('{SF01}/extract_pages.parquet')").df()
    for (start, page_no), grp in pg.groupby(["slice_start", "page_no"]):
        r = rep[(start.to_pydatetime(), page_no)]
        assert r.attempts == len(grp)
        assert r.failed_attempts == int((grp.http_status != 200).sum())
    assert sum(r.records for r in rep.values()) == sum(len(_parse(b)[1]) for b in finals.body)


def test_api_window_keeps_exact_category_in_closed_window(spark):
    got = jobs.api_window_extract(spark, SF01).collect()
    expected = []
    for body in _final_bodies(SF01).body:
        expected += [_typed(r) for r in _parse(body)[1]]
    lo, hi = dt.datetime(2024, 1, 1, 9, 42, 31), dt.datetime(2024, 12, 31, 9, 42, 31)
    keep = [r for r in expected if r[5] is not None and r[5].upper() == "ELEVATOR" and r[1] is not None and lo <= r[1] <= hi]
    assert len(got) == len(keep)
    assert [r.row_position for r in got] == list(range(1, len(got) + 1))


def test_latest_versions_null_update_ranks_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "b"), (2, None, "c")],
        "unique_key bigint, updated_at timestamp, v string",
    )
    assert sorted((r.unique_key, r.v) for r in versions.latest_versions(df).collect()) == [(1, "b"), (2, "c")]


def test_merge_is_idempotent_and_keeps_every_key(spark):
    first = sorted(map(tuple, jobs.merge_pages_into_extract(spark, SF01).collect()), key=repr)
    merged = jobs.merge_pages_into_extract(spark, SF01)
    assert sorted(map(tuple, merged.collect()), key=repr) == first
    keys_extract = {r.unique_key for r in spark.read.parquet(f"{SF01}/request_extract.parquet").select("unique_key").collect()}
    keys_pages = {r.unique_key for r in jobs.ingest_extract(spark, SF01).select("unique_key").collect()}
    assert {r.unique_key for r in merged.select("unique_key").collect()} == keys_extract | keys_pages
    assert merged.count() == len(keys_extract | keys_pages)


def test_repeat_requests_window_edges(spark):
    t = dt.datetime
    rows = [
        # key, updated, bbl, type, created, closed
        (1, None, "1000010001", "Elevator", t(2024, 1, 1), t(2024, 1, 5)),
        (2, None, "1000010001", "ELEVATOR ", t(2024, 2, 4), None),          # exactly 30 days after key 1 closed
        (3, None, "1000010001", "Elevator", t(2024, 2, 4, 0, 0, 0, 1), None),  # 30 days and 1 microsecond
        (4, None, "1000010002", "Elevator", t(2024, 1, 6), None),           # other building
        (5, None, "1000010003", "Heat", t(2024, 3, 1), t(2024, 3, 1)),      # closes the instant it opens
        (6, None, "1000010003", "Heat", t(2024, 3, 1), None),              # opened at that same instant
        (7, None, "1000010003", "Heat", t(2024, 3, 2), None),
    ]
    df = spark.createDataFrame(
        rows, "unique_key bigint, updated_at timestamp, bbl string, complaint_type string, created_date timestamp_ntz, closed_date timestamp_ntz"
    )
    flags = {r.unique_key: r.is_repeat for r in versions.repeat_requests(df).collect()}
    assert flags == {1: False, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True}


def test_backlog_age_buckets(spark):
    cut = dt.date(2024, 12, 31)
    ages = [0, 7, 8, 30, 31, 90, 91, -1]
    rows = [(i, "HUO", dt.datetime.combine(cut - dt.timedelta(days=a), dt.time(12)), None) for i, a in enumerate(ages)]
    rows.append((99, "HUO", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)))
    df = spark.createDataFrame(rows, "unique_key bigint, agency string, created_date timestamp_ntz, closed_date timestamp_ntz")
    got = {r.age_bucket: r.open_requests for r in versions.backlog_aging(df, F.lit(cut)).collect()}
    assert got == {"0-7": 2, "8-30": 2, "31-90": 2, "over 90": 1}


def test_due_date_breaches_count_late_closes_only(spark):
    t = dt.datetime
    rows = [
        (1, "HUO", "Heat", t(2024, 1, 10), t(2024, 1, 12)),  # two days late
        (2, "HUO", " HEAT", t(2024, 1, 10), t(2024, 1, 10)),  # on time, same instant
        (3, "HUO", "Heat", t(2024, 1, 10), t(2024, 1, 16)),  # six days late
        (4, "HUO", "Heat", None, t(2024, 1, 16)),            # no due date
        (5, "HUO", "Heat", t(2024, 1, 10), None),            # still open
    ]
    df = spark.createDataFrame(rows, "unique_key bigint, agency string, complaint_type string, due_date timestamp_ntz, closed_date timestamp_ntz")
    r = versions.due_date_breaches(df).first()
    assert (r.type, r.closed_with_due, r.breaches, r.breach_pct, r.avg_overrun_days) == ("heat", 3, 2, 66.67, 4.0)


def test_resolution_phrasings_mask_numbers_and_space(spark):
    # Made-up closing texts: one template with different numbers and spacing.
    rows = [
        (1, "Heat", "Fixed on floor 3.  Closed."),
        (2, "heat", "fixed on floor 12. closed."),
        (3, "Heat", "Fixed on floor 7.\nClosed. "),
        (4, "Heat", "No access."),
        (5, "Heat", None),
    ]
    df = spark.createDataFrame(rows, "unique_key bigint, complaint_type string, resolution_description string")
    got = [tuple(r) for r in versions.resolution_phrasings(df, 5).orderBy("phrasing_rank").collect()]
    assert got == [("heat", 1, "fixed on floor #. closed.", 3, 75.0), ("heat", 2, "no access.", 1, 25.0)]


def test_inferred_types_keep_identifiers(spark):
    # Made-up values: one column for each kind of value and its near misses.
    columns = {
        "whole": (["1", "-20", ""], "bigint"),
        "huge": (["1", "99999999999999999999", None], "double"),
        "decimal": (["1", "2.50", "-3e-4"], "double"),
        "zip": (["10001", "07030", None], "string"),
        "plus": (["+1", "2", "3"], "string"),
        "local": (["2025-01-03T08:15:00", "2025-01-03T08:15:00.123456", None], "timestamp_ntz"),
        "utc": (["2025-01-03T08:15:00Z", None, None], "timestamp"),
        "mixed": (["2025-01-03T08:15:00Z", "2025-01-03T08:15:00", None], "string"),
        "wrong_day": (["2025-02-30T08:15:00", None, None], "string"),
        "line_end": (["1\n", None, None], "string"),
        "none": ([None, "", None], "string"),
        "key": (["1", "2", "3"], "string"),
    }
    rows = list(zip(*[values for values, _ in columns.values()]))
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    types = inferred_types(text, keep_text=["key"])
    assert {c: t for c, (t, _) in types.items()} == {c: t for c, (_, t) in columns.items()}
    assert types["whole"][1] == 2 and types["none"][1] == 0
    assert typed(text, types).first().zip == "10001"


def test_csv_scan_infers_types(spark, scratch):
    csv_sink(spark.createDataFrame([("07030", 1)], "zip string, n int"), f"{scratch}/t")
    assert csv_scan(spark, f"{scratch}/t", infer=True).dtypes == [("zip", "string"), ("n", "bigint")]


def test_load_csv_as_named_table(spark):
    found = {r.column_name: r for r in jobs.load_csv_as_table(spark, SF01, name="delivered_test").collect()}
    table = spark.table("delivered_test")
    assert table.dtypes == [(c, r.data_type) for c, r in found.items()]
    assert found["incident_zip"].data_type == found["bbl"].data_type == "string"
    raw = jobs.ingest_extract(spark, SF01)
    assert table.count() == raw.count() and found["closed_date"].filled == raw.where("closed_date IS NOT NULL").count()


def test_failed_load_keeps_the_earlier_table(spark):
    named_table_replace(spark.range(3), "kept_test")
    with pytest.raises(Exception, match="stop here"):
        named_table_replace(spark.range(2).select(F.raise_error(F.lit("stop here")).cast("int").alias("x")), "kept_test")
    assert spark.table("kept_test").count() == 3
    assert named_table_replace(spark.range(5).selectExpr("'a' AS b"), "kept_test").count() == 5


@pytest.mark.parametrize("kind", ["table", "view", "temporary view"])
def test_a_named_table_of_any_kind_is_replaced(spark, kind):
    name = "any_kind_" + kind[:4]
    old = spark.range(3)
    if kind == "table":
        old.write.saveAsTable(name)
    elif kind == "view":
        named_table_replace(old, name)
    else:
        old.createOrReplaceTempView(name)
    assert spark.table(name).count() == 3
    assert named_table_replace(spark.range(5).selectExpr("'a' AS b"), name).count() == 5
    assert spark.table(name).columns == ["b"]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_replaced_")]
    assert [spark.table(t).count() for t in kept] == [3] * (kind == "table")


def test_a_table_gets_its_name_back_if_the_new_one_fails(spark, monkeypatch):
    spark.range(4).write.saveAsTable("restored_test")
    run = type(spark).sql

    def fail_on_view(self, statement, *args, **kwargs):
        if statement.startswith("CREATE"):
            raise RuntimeError("stop here")
        return run(self, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", fail_on_view)
    with pytest.raises(RuntimeError, match="stop here"):
        named_table_replace(spark.range(2), "restored_test")
    assert spark.table("restored_test").count() == 4


def test_daily_slices_equal_applying_them_one_by_one(spark):
    log = {r.slice_start: tuple(r)[1:] for r in jobs.apply_daily_deliveries(spark, SF01, name="daily_test").collect()}
    version = lambda t: (t is not None, t)
    stored = {}
    for key, updated in duckdb.sql(f"SELECT unique_key, epoch_us(updated_at) FROM '{SF01}/request_extract.parquet'").fetchall():
        stored[key] = max(stored.get(key, (False, None)), version(updated), key=lambda v: (v[0], v[1] or 0))
    finals = _final_bodies(SF01)
    for start, day in finals.groupby("slice_start"):
        records = [_typed(r) for body in day.body for r in _parse(body)[1]]
        newest = {}
        for r in records:
            micros = None if r[-1] is None else round(r[-1].replace(tzinfo=dt.timezone.utc).timestamp() * 10**6)
            newest[r[0]] = max(newest.get(r[0], (False, None)), version(micros), key=lambda v: (v[0], v[1] or 0))
        done = {"inserted": 0, "updated": 0, "skipped": 0}
        for key, v in newest.items():
            newer = key in stored and (v[0], v[1] or 0) > (stored[key][0], stored[key][1] or 0)
            done["inserted" if key not in stored else "updated" if newer else "skipped"] += 1
            if key not in stored or newer:
                stored[key] = v
        assert log.pop(start.to_pydatetime()) == (len(records), *done.values(), len(stored))
    assert not log
    rows = lambda df: sorted(map(repr, df.collect()))
    final = rows(jobs.merge_pages_into_extract(spark, SF01))
    assert rows(spark.table("daily_test")) == final
    again = jobs.apply_deliveries(spark.read.parquet(f"{SF01}/extract_pages.parquet"), "daily_test").collect()
    assert sum(r.inserted + r.updated for r in again) == 0
    assert rows(spark.table("daily_test")) == final


def test_an_incomplete_delivery_leaves_the_stored_table(spark):
    # Made-up pages: the only page of the second day fails, the first day has no records.
    first, failed = _page(1, 1, 1, 200, HEADER + "\n"), _page(2, 2, 1, 503, "busy")
    known = spark.read.parquet(f"{SF01}/request_extract.parquet").limit(1)
    named_table_replace(known, "incomplete_test")
    with pytest.raises(P.DeliveryIncomplete):
        jobs.apply_deliveries(_pages(spark, [first, failed]), "incomplete_test")
    assert spark.table("incomplete_test").count() == 1
    log = jobs.apply_deliveries(_pages(spark, [first]), "incomplete_test").collect()
    assert [tuple(r)[1:] for r in log] == [(0, 0, 0, 0, 1)]


def test_backfilling_again_changes_nothing(spark):
    first = jobs.backfill_history(spark, SF01, name="backfill_test")
    rows = sorted(map(repr, first.collect()))
    again = jobs.backfill_history(spark, SF01, name="backfill_test", base=first)
    assert sorted(map(repr, again.collect())) == rows
