"""Report operators on small rows built here: empty input, ties, sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicflow.operators import reports
from civicflow.operators.clean import add_closed_in_days
from civicflow.plans import reports as jobs
from conftest import SF01


def _requests(spark, rows):
    df = spark.createDataFrame(
        rows, "unique_key bigint, created_date timestamp_ntz, closed_date timestamp_ntz, borough string"
    )
    return add_closed_in_days(df)


def test_empty_input_gives_zero_count_null_means_no_shares(spark):
    df = _requests(spark, [])
    assert reports.total_complaints(df).first().total_complaints == 0
    assert reports.avg_closing_days(df).first().avg_days_to_close is None
    assert reports.share_by_borough(df).count() == 0


def test_published_shares_round_as_reported(spark):
    t = dt.datetime(2024, 7, 1)
    rows = [(i, t, None, "A") for i in range(9340)] + [(i, t, None, "B") for i in range(22507 - 9340)]
    shares = {r.borough: r.pct_complaints for r in reports.share_by_borough(_requests(spark, rows)).collect()}
    assert shares["A"] == 41.5


def test_share_order_breaks_ties_by_key_with_null_last(spark):
    t = dt.datetime(2024, 2, 1)
    rows = [(1, t, None, None), (2, t, None, "b"), (3, t, None, "a"), (4, t, None, "a")]
    got = [r.borough for r in reports.share_by_borough(_requests(spark, rows)).collect()]
    assert got == ["a", "b", None]


def test_shares_sum_to_hundred(spark):
    total = sum(r.pct_complaints for r in jobs.share_by_borough(spark, SF01).collect())
    assert abs(total - 100.0) < 0.05


def test_sort_newest_first_numbers_every_row_in_order(spark):
    df = jobs.sort_newest_first(spark, SF01)
    rows = df.collect()
    assert [r.row_position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.created_date, -r.unique_key) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_sort_newest_first_does_not_depend_on_partitioning(spark):
    from civicflow.operators.ordering import global_row_number

    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    a = global_row_number(df.repartition(1), [F.desc("k"), F.asc("v")]).collect()
    b = global_row_number(df.repartition(13), [F.desc("k"), F.asc("v")]).collect()
    assert a == b


def test_describe_columns_lists_clean_table(spark):
    rows = jobs.describe_columns(spark, SF01).collect()
    assert len(rows) == 44
    assert (rows[0].column_position, rows[0].column_name, rows[0].data_type) == (1, "unique_key", "bigint")
    assert rows[-1].column_name == "closed_in_days" and rows[-1].data_type == "int"
    types = {r.column_name: r.data_type for r in rows}
    assert types["created_at"] == "timestamp" and types["due_date"] == "timestamp_ntz"


def test_counts_sum_to_table(spark):
    total = sum(r.requests for r in jobs.citywide_year_counts(spark, SF01).collect())
    assert total == spark.read.parquet(f"{SF01}/request_history.parquet").count()


def test_published_month_and_quarter_shares(spark):
    july = dt.datetime(2024, 7, 15)
    other = dt.datetime(2024, 2, 15)
    rows = [(i, july, None, "A") for i in range(2431)] + [(i, other, None, "A") for i in range(22507 - 2431)]
    months = {r.month: r.pct_complaints for r in reports.share_by_month(_requests(spark, rows)).collect()}
    assert months["July"] == 10.8
    q3 = dt.datetime(2024, 8, 1)
    rows = [(i, q3, None, "A") for i in range(6514)] + [(i, other, None, "A") for i in range(22507 - 6514)]
    quarters = {r.quarter_name: r.pct_complaints for r in reports.share_by_quarter(_requests(spark, rows)).collect()}
    assert quarters["Q3"] == 28.94
