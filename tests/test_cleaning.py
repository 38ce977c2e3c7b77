"""Cleaning, checks and exports on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators import quality
from civicflow.operators.clean import add_closed_in_days, clean_requests, filter_not_null, filter_one_of_ci, normalize_columns
from civicflow.operators.geo import density_matrix_wide
from civicflow.plans import cleaning as jobs
from civicflow.schema import RAW_SCHEMA
from civicflow.sources.csv_io import csv_scan, csv_sink, land_raw
from civicflow.sources.tables import table_scan
from conftest import SF01


def _raw(spark, rows):
    blank = {f.name: None for f in RAW_SCHEMA.fields}
    full = []
    for r in rows:
        d = dict(blank)
        d.update(r)
        full.append(tuple(d[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_category_matching_stages(spark):
    t = dt.datetime(2024, 5, 1)
    raw = _raw(spark, [
        {"unique_key": 1, "complaint_type": "ELEVATOR", "created_date": t},
        {"unique_key": 2, "complaint_type": "Elevator Repair", "created_date": t},
        {"unique_key": 3, "complaint_type": "Escalator", "created_date": t},
        {"unique_key": 4, "complaint_type": None, "created_date": t},
        {"unique_key": 5, "complaint_type": " Elevator", "created_date": t},
    ])
    got = {r.unique_key: r.complaint_type for r in clean_requests(raw).collect()}
    assert got == {1: "elevator", 2: "elevator repair", 5: " elevator"}


def test_year_window_is_half_open(spark):
    raw = _raw(spark, [
        {"unique_key": 1, "complaint_type": "Elevator", "created_date": dt.datetime(2024, 1, 1)},
        {"unique_key": 2, "complaint_type": "Elevator", "created_date": dt.datetime(2024, 12, 31, 23, 59, 59, 999999)},
        {"unique_key": 3, "complaint_type": "Elevator", "created_date": dt.datetime(2025, 1, 1)},
    ])
    assert sorted(r.unique_key for r in clean_requests(raw).collect()) == [1, 2]


def test_normalize_columns_renames_and_suffixes(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`:created_at` int, `id` int, `:id` int")
    assert normalize_columns(df).columns == ["created_at", "id", "id_2"]


def test_clean_schema_keeps_raw_columns_then_days(spark):
    cols = jobs.clean_requests(spark, SF01).columns
    assert cols == [f.name for f in RAW_SCHEMA.fields] + ["closed_in_days"]


def test_quality_checks_closed_hour_early_same_day(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 9))],
        "unique_key bigint, created_date timestamp_ntz, closed_date timestamp_ntz",
    )
    report = {r.check_name: (r.violations, r.passed) for r in quality.quality_report(add_closed_in_days(df)).collect()}
    assert report == {
        "timestamps_present": (0, True),
        "closed_after_created": (1, False),
        "non_negative_duration": (0, True),
        "min_rows": (0, True),
    }


def test_quarantine_lists_each_failed_check(spark, scratch):
    df = add_closed_in_days(spark.createDataFrame(
        [
            (1, dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 1)),
            (2, dt.datetime(2024, 3, 1), None),
            (3, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 4)),
        ],
        "unique_key bigint, created_date timestamp_ntz, closed_date timestamp_ntz",
    ))
    checked, quarantined = jobs.split_checked(df, f"{scratch}/checked", f"{scratch}/quarantine")
    assert sorted((r.unique_key, r.reason) for r in quarantined.collect()) == [
        (1, "closed_before_created"), (1, "negative_duration"), (2, "missing_timestamp")]
    assert [r.unique_key for r in checked.collect()] == [3]


def test_csv_copy_round_trips_hard_text(spark, scratch):
    schema = T.StructType([
        T.StructField("k", T.LongType()), T.StructField("t", T.StringType()),
        T.StructField("zip", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("at", T.TimestampType()),
    ])
    # Made-up text with quotes, commas, CR LF inside quotes, padding and non-ASCII letters.
    rows = [
        (1, 'said "hi", then\r\nleft', "07030", dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
         dt.datetime(2024, 1, 2, 3, 4, 5, 654321, tzinfo=dt.timezone.utc)),
        (2, "  padded  ", None, None, None),
        (3, "Zoë Straße", "10031-0042", dt.datetime(2024, 12, 31, 23, 59, 59, 999999), None),
    ]
    df = spark.createDataFrame(rows, schema)
    csv_sink(df, f"{scratch}/copy")
    back = csv_scan(spark, f"{scratch}/copy", schema=schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_ranks_request_types(spark):
    ranking = jobs.export_and_verify(spark, SF01).collect()
    assert ranking and ranking == sorted(ranking, key=lambda r: (-r.issues, r.complaint_type))


def test_both_exported_copies_hold_the_clean_rows(spark, scratch):
    clean = jobs.clean_requests(spark, SF01)
    jobs.export_clean(clean, scratch)
    expected = sorted(map(tuple, clean.collect()), key=repr)
    for copy in (spark.read.parquet(f"{scratch}/parquet"), csv_scan(spark, f"{scratch}/csv", schema=clean.schema)):
        assert sorted(map(tuple, copy.collect()), key=repr) == expected


def test_landed_records_are_text(spark, scratch):
    rows = spark.createDataFrame([("07030", 1, None), (' "a",\nb ', 2, 2.5)], "zip string, n int, x double")
    landed = land_raw(rows, f"{scratch}/landed")
    assert landed.dtypes == [("zip", "string"), ("n", "string"), ("x", "string")]
    assert sorted(map(tuple, landed.collect())) == [(' "a",\nb ', "2", "2.5"), ("07030", "1", None)]


def test_filters_on_values_and_nulls(spark):
    rows = spark.createDataFrame([("Queens", 1), ("QUEENS ", 2), (None, 3), ("bronx", None)], "borough string, n int")
    assert [r.n for r in filter_one_of_ci(rows, "borough", ["QUEENS"]).collect()] == [1]
    assert [r.n for r in filter_not_null(rows, ["borough", "n"]).collect()] == [1, 2]


def test_table_scan_reads_by_name(spark):
    spark.range(3).createOrReplaceTempView("scan_test")
    assert table_scan(spark, "scan_test").count() == 3


def test_wide_heat_map_fills_gaps_with_zero(spark):
    cells = spark.createDataFrame([(40.1, -73.9, 2), (40.2, -73.8, 1)], "lat_bin double, lon_bin double, count long")
    wide = density_matrix_wide(cells, [-73.9, -73.8]).orderBy("lat_bin")
    assert [tuple(r) for r in wide.collect()] == [(40.1, 2, 0), (40.2, 0, 1)]


def test_single_checks_agree_with_the_report(spark):
    clean = jobs.clean_requests(spark, SF01)
    report = {r.check_name: r.violations for r in quality.quality_report(clean).collect()}
    assert quality.check_timestamps_present(clean).first().violations == report["timestamps_present"]
    assert quality.check_closed_after_created(clean).first().violations == report["closed_after_created"]
    assert quality.check_non_negative_duration(clean).first().violations == report["non_negative_duration"]
    assert quality.check_min_rows(clean, 10**9).first().violations == 1


def test_select_columns_projects_and_renames(spark):
    from civicflow.operators.clean import select_columns

    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    assert select_columns(df, {"key": "k", "upper_v": F.upper("v")}).collect() == [(1, "A")]


def test_closed_window_keeps_both_bounds(spark):
    from civicflow.operators.clean import filter_time_between

    lo, hi = dt.datetime(2024, 1, 1, 9, 42, 31), dt.datetime(2024, 12, 31, 9, 42, 31)
    df = spark.createDataFrame(
        [(1, lo), (2, hi), (3, lo - dt.timedelta(microseconds=1)), (4, hi + dt.timedelta(microseconds=1))],
        "k bigint, t timestamp_ntz",
    )
    assert sorted(r.k for r in filter_time_between(df, "t", lo, hi).collect()) == [1, 2]
