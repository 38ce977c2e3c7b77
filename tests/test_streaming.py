"""Streaming jobs: restart from the checkpoint, replayed batches, late rows.

Arrival files are written here one at a time from the test tables, so the
file source sees them in order.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq

from civicflow.plans import delivery, reports
from civicflow.schema import RAW_SCHEMA
from civicflow.streaming import core, jobs
from conftest import SF01, norm_rows


def _arrivals(src: str, folder: str, parts: int, order: str | None = None, reverse: bool = False) -> list[str]:
    """Split a table into ``parts`` files written in sequence; returns their paths."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by([(order, "descending" if reverse else "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def _hold_back(paths: list[str], keep: int, park: str) -> list[tuple[str, str]]:
    os.makedirs(park, exist_ok=True)
    moved = []
    for p in paths[keep:]:
        dst = os.path.join(park, os.path.basename(p))
        os.rename(p, dst)
        moved.append((dst, p))
    return moved


def _release(moved):
    for i, (src, dst) in enumerate(moved):
        os.rename(src, dst)
        os.utime(dst, (time.time() + 100 + i, time.time() + 100 + i))


def _same(a, b):
    return sorted(norm_rows(a.collect()), key=repr) == sorted(norm_rows(b.collect()), key=repr)


def test_upsert_restarts_and_ends_at_latest_versions(spark, scratch):
    files = _arrivals(f"{SF01}/request_extract.parquet", f"{scratch}/in", 4)
    later = _hold_back(files, 2, f"{scratch}/later")
    src = core.extract_stream(spark, f"{scratch}/in", files_per_batch=1)
    core.run_available(jobs.start_upsert_requests(src, f"{scratch}/out"))
    mid = jobs.upserted_table(spark, f"{scratch}/out").count()
    _release(later)
    src = core.extract_stream(spark, f"{scratch}/in", files_per_batch=1)
    core.run_available(jobs.start_upsert_requests(src, f"{scratch}/out"))
    final = jobs.upserted_table(spark, f"{scratch}/out")
    assert 0 < mid < final.count()
    assert _same(final, delivery.latest_request_versions(spark, SF01))


def test_a_stop_during_a_merge_and_its_replay_lose_nothing(spark, scratch):
    rows = spark.read.parquet(f"{SF01}/request_extract.parquet")
    table = f"{scratch}/requests"
    jobs.merge_latest(rows.filter("unique_key % 2 = 0"), table, 0)
    before = jobs.upserted_table(spark, scratch).count()
    jobs.merge_latest(rows, table, 1)
    os.rename(f"{table}/record/batch_id=1", f"{scratch}/unwritten")  # as if stopped before the record
    assert jobs.upserted_table(spark, scratch).count() == before
    jobs.merge_latest(rows, table, 1)
    jobs.merge_latest(rows, table, 1)
    assert _same(jobs.upserted_table(spark, scratch), delivery.latest_request_versions(spark, SF01))


def test_streams_keep_all_rows_without_success_files(spark, scratch):
    hadoop = spark._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        _arrivals(f"{SF01}/request_extract.parquet", f"{scratch}/in", 3)
        for start in (jobs.start_upsert_requests, jobs.start_open_backlog):
            src = core.extract_stream(spark, f"{scratch}/in", files_per_batch=1)
            core.run_available(start(src, f"{scratch}/{start.__name__}"))
    finally:
        hadoop.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    upserted = jobs.upserted_table(spark, f"{scratch}/start_upsert_requests")
    assert _same(upserted, delivery.latest_request_versions(spark, SF01))
    backlog = jobs.open_backlog_table(spark, f"{scratch}/start_open_backlog")
    assert _same(backlog, delivery.open_backlog(spark, SF01).select("borough", "open_requests"))


def test_backlog_is_empty_once_the_last_request_closes(spark, scratch):
    row = spark.read.schema(RAW_SCHEMA).parquet(f"{SF01}/request_extract.parquet").filter(
        "closed_date IS NULL AND lower(complaint_type) LIKE '%elevator%' AND updated_at IS NOT NULL"
    ).limit(1)
    closed = row.withColumn("closed_date", row["created_date"]).withColumn(
        "updated_at", row["updated_at"] + dt.timedelta(days=1)
    )
    for i, version in enumerate((row, closed)):
        version.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        src = core.extract_stream(spark, f"{scratch}/in")
        core.run_available(jobs.start_open_backlog(src, f"file:{scratch}/out"))
        assert jobs.open_backlog_table(spark, f"file:{scratch}/out").count() == 1 - i


def test_tables_stored_as_folders_stream_like_single_files(spark, scratch):
    for name in ("request_extract", "extract_pages"):
        spark.read.parquet(f"{SF01}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (
        jobs.stream_ingest_pages,
        jobs.stream_upsert_requests,
        jobs.stream_borough_counts,
        jobs.stream_daily_intake,
        jobs.stream_radius_alerts,
        jobs.stream_open_backlog,
    ):
        assert _same(job(spark, scratch), job(spark, SF01)), job.__name__


def test_open_backlog_with_newest_versions_first(spark, scratch):
    _arrivals(f"{SF01}/request_extract.parquet", f"{scratch}/in", 5, order="updated_at", reverse=True)
    src = core.extract_stream(spark, f"{scratch}/in", files_per_batch=1)
    core.run_available(jobs.start_open_backlog(src, f"{scratch}/out"))
    got = jobs.open_backlog_table(spark, f"{scratch}/out")
    assert _same(got, delivery.open_backlog(spark, SF01).select("borough", "open_requests"))


def test_counts_survive_restart(spark, scratch):
    files = _arrivals(f"{SF01}/request_extract.parquet", f"{scratch}/in", 4)
    later = _hold_back(files, 1, f"{scratch}/later")
    for _ in range(2):
        src = core.extract_stream(spark, f"{scratch}/in", files_per_batch=1)
        core.run_available(jobs.start_borough_counts(src, f"{scratch}/boro"))
        src = core.extract_stream(spark, f"{scratch}/in", files_per_batch=1)
        core.run_available(jobs.start_daily_intake(src, f"{scratch}/daily"))
        _release(later)
        later = []
    boro = core.read_or_empty(spark, f"{scratch}/boro/counts", jobs.COUNTS_SCHEMA)
    assert _same(boro, reports.share_by_borough(spark, SF01).select("borough", "total_complaints"))
    daily = core.read_or_empty(spark, f"{scratch}/daily/daily", jobs.DAILY_SCHEMA)
    raw = spark.read.parquet(f"{SF01}/request_extract.parquet")
    assert _same(daily, jobs.daily_intake(raw))


def test_radius_alerts_equal_batch_filter(spark, scratch):
    _arrivals(f"{SF01}/request_extract.parquet", f"{scratch}/in", 3)
    src = core.extract_stream(spark, f"{scratch}/in", files_per_batch=1)
    core.run_available(jobs.start_radius_alerts(src, f"{scratch}/out"))
    got = core.read_or_empty(spark, f"{scratch}/out/alerts", jobs.ALERT_SCHEMA)
    raw = spark.read.parquet(f"{SF01}/request_extract.parquet")
    assert _same(got, jobs.radius_alerts(raw, *jobs.ALERT_SITE))


def _extract_rows(spark, rows):
    blank = {f.name: None for f in RAW_SCHEMA.fields}
    out = []
    for r in rows:
        d = dict(blank)
        d.update(r)
        out.append(tuple(d[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


def test_hourly_intake_drops_rows_behind_the_watermark(spark, scratch):
    t = dt.datetime
    # Lateness is judged against the watermark set by the batches before the
    # previous one, so the late 08:15 row arrives in the third file.
    batches = [
        [{"unique_key": 1, "complaint_type": "Elevator", "created_date": t(2024, 5, 1, 10, 5)},
         {"unique_key": 2, "complaint_type": "Elevator", "created_date": t(2024, 5, 1, 12, 30)}],
        [{"unique_key": 4, "complaint_type": "ELEVATOR ", "created_date": t(2024, 5, 1, 11, 45)}],
        [{"unique_key": 3, "complaint_type": "Elevator", "created_date": t(2024, 5, 1, 8, 15)},
         {"unique_key": 5, "complaint_type": "Elevator", "created_date": t(2024, 5, 2, 9, 0)}],
    ]
    for i, rows in enumerate(batches):
        path = f"{scratch}/in/part-{i}"
        _extract_rows(spark, rows).coalesce(1).write.parquet(path)
    src = core.extract_stream(spark, f"{scratch}/in/*", files_per_batch=1)
    core.run_available(jobs.start_hourly_intake(src, f"{scratch}/out", lateness="2 hours"))
    got = sorted((r.hour_start, r.type, r.requests) for r in core.read_or_empty(spark, f"{scratch}/out/hourly", jobs.HOURLY_SCHEMA).collect())
    assert got == [(t(2024, 5, 1, 10), "elevator", 1), (t(2024, 5, 1, 11), "elevator", 1), (t(2024, 5, 1, 12), "elevator", 1)]


def test_page_stream_appends_and_records_failures(spark, scratch):
    files = _arrivals(f"{SF01}/extract_pages.parquet", f"{scratch}/in", 3, order="page_id")
    later = _hold_back(files, 1, f"{scratch}/later")
    for _ in range(2):
        src = core.pages_stream(spark, f"{scratch}/in", files_per_batch=1)
        core.run_available(jobs.start_ingest_pages(src, f"{scratch}/out"))
        _release(later)
        later = []
    got = jobs.ingested_table(spark, f"{scratch}/out")
    assert _same(got, delivery.ingest_extract(spark, SF01))
    failed = jobs.failed_attempts_table(spark, f"{scratch}/out")
    pages = spark.read.parquet(f"{SF01}/extract_pages.parquet")
    assert failed.count() == pages.where("http_status != 200").count()


def test_registered_streams_on_odd_rows_equal_batch_results(spark):
    from conftest import ODD

    assert _same(jobs.stream_upsert_requests(spark, ODD), delivery.latest_request_versions(spark, ODD))
    assert _same(
        jobs.stream_open_backlog(spark, ODD), delivery.open_backlog(spark, ODD).select("borough", "open_requests")
    )
    assert _same(
        jobs.stream_borough_counts(spark, ODD),
        reports.share_by_borough(spark, ODD).select("borough", "total_complaints"),
    )
    assert _same(jobs.stream_ingest_pages(spark, ODD), delivery.ingest_extract(spark, ODD))
