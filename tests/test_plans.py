"""Physical plans: pushed filters, no Python in batch jobs, top-k without a full sort."""

from __future__ import annotations

import contextlib
import io

import pytest

from civicflow.operators import spatial
from civicflow.plans import cleaning, delivery, reports, site
from conftest import SF01


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BATCH_JOBS = [
    reports.share_by_borough, reports.top_zip_codes, reports.days_to_close_by_type, reports.top_buildings,
    site.grid_cells, site.density_matrix, site.radius_year_matrix, site.multi_site_radius_counts,
    site.nearest_site_assignment, site.type_year_growth, site.hotspot_by_borough,
    cleaning.quality_report, delivery.latest_request_versions, delivery.duplicate_rows_report,
    delivery.repeat_requests, delivery.agency_backlog_aging, delivery.close_time_sla_breaches,
    delivery.status_mismatch_report, reports.weekly_intake_seasonality,
    delivery.resolution_text_topics, delivery.reopen_rate_by_channel,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_without_python_or_cartesian_products(spark, job):
    text = plan_text(job(spark, SF01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in text


def test_radius_box_reaches_the_parquet_scan(spark):
    text = plan_text(site.requests_within_radius(spark, SF01))
    pushed = [ln for ln in text.splitlines() if "PushedFilters" in ln]
    assert any("GreaterThanOrEqual(latitude" in ln and "LessThanOrEqual(longitude" in ln for ln in pushed)


def test_clean_filter_and_projection_reach_the_scan(spark):
    text = plan_text(reports.share_by_borough(spark, SF01))
    read = [ln for ln in text.splitlines() if "ReadSchema" in ln]
    assert read and all("resolution_description" not in ln for ln in read)
    assert any("IsNotNull(created_date)" in ln for ln in text.splitlines() if "PushedFilters" in ln)


def test_top_k_is_planned_without_a_global_sort(spark):
    text = plan_text(reports.top_zip_codes(spark, SF01))
    assert "TakeOrderedAndProject" in text


def test_grand_total_is_broadcast_not_a_single_partition_window(spark):
    text = plan_text(reports.share_by_borough(spark, SF01))
    assert "BroadcastExchange" in text
    assert "Window" not in text


def test_bounded_site_list_is_broadcast_into_an_equi_join(spark):
    rows = spark.read.parquet(f"{SF01}/request_history.parquet")
    sites = spark.createDataFrame([(1, 40.78, -73.96)], "site int, site_lat double, site_lon double")
    text = plan_text(spatial.radius_join(rows, sites, 1.0, broadcast_sites=True))
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text


def test_share_of_city_reads_the_history_once(spark):
    plan = site.radius_share_of_city(spark, SF01)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_numbering_rows_sorts_them_once(spark):
    plan = reports.sort_newest_first(spark, SF01)._jdf.queryExecution().sparkPlan().toString()
    assert "Sort " not in plan  # the sorted rows are stored before they are numbered
