"""The streaming jobs.

Each job has a ``start_*`` function that wires a stream to its sink and
checkpoint, a ``*_table`` reader for what the sink holds, and a
``stream_*`` job that runs the stream over a table folder until everything
available is processed and returns the sink's contents.

Sinks are exactly-once: file sinks commit through the checkpoint, and
``foreachBatch`` sinks write one folder per batch id, or new folders that a
record names last, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions import contains_ci, haversine_miles, ntz_literal, type_key
from civicflow.operators.clean import year_bounds
from civicflow.operators.spatial import box_condition
from civicflow.operators.versions import latest_versions
from civicflow.plans.common import DEFAULT, EXTRACT, PAGES, Params, output_dir
from civicflow.plans import delivery
from civicflow.plans.sqlparts import clean_rows, distance
from civicflow.schema import PAGES_SCHEMA, RAW_NAMES, RAW_SCHEMA
from civicflow.sources import pages as P
from civicflow.sources.tables import work_path
from civicflow.streaming.core import (
    as_instant,
    as_wall_clock,
    batch_path,
    newest_batch,
    read_batches,
    read_or_empty,
    run_available,
    table_stream,
    write_batch,
)


def _extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, RAW_SCHEMA, tables_dir, EXTRACT)


def _run_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A fresh folder for one run of a job over the table folder."""
    base = output_dir(spark, tables_dir, job)
    return work_path(spark, "runs", os.path.basename(base), unique=True)


def _checkpoint(out_dir: str) -> str:
    return os.path.join(out_dir, "_checkpoint")


# ---------------------------------------------------------------- pages


FAILED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("slice_start", T.TimestampNTZType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def start_ingest_pages(pages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Parse each arriving 200 attempt and append its typed records to
    ``out_dir/raw``; record every other attempt in ``out_dir/failed_attempts``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        failed = batch.where(F.col("http_status") != 200).select(*FAILED_SCHEMA.fieldNames())
        if not failed.isEmpty():
            failed.write.mode("overwrite").parquet(batch_path(f"{out_dir}/failed_attempts", batch_id))
        is_delivered = F.col("http_status") == 200
        if batch.where(is_delivered).isEmpty():
            return
        # A failed attempt's body is no CSV; without it the page has no records.
        delivered = batch.select("page_id", F.when(is_delivered, F.col("body")).alias("body"))
        typed = P.type_raw_records(P.parse_pages(delivered))
        typed.write.mode("overwrite").parquet(batch_path(f"{out_dir}/raw", batch_id))

    writer = pages.writeStream.foreachBatch(per_batch).option("checkpointLocation", _checkpoint(out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/raw", RAW_SCHEMA)


def failed_attempts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/failed_attempts", FAILED_SCHEMA)


def stream_ingest_pages(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Parse delivery pages as they land, appending typed request rows."""
    out = _run_dir(spark, tables_dir, "stream_ingest_pages")
    run_available(start_ingest_pages(table_stream(spark, PAGES_SCHEMA, tables_dir, PAGES), out))
    return ingested_table(spark, out)


# ---------------------------------------------------------------- upsert

# Hash buckets of the keyed table. A batch rewrites only the buckets it
# touches, so size buckets to a few hundred MB each: 16 suits these tables,
# a 100 TB table wants thousands.
_BUCKETS = 16


def _bucket(n: int):
    return F.pmod(F.xxhash64("unique_key"), F.lit(n)).cast("int")


def _current_folders(spark: SparkSession, table: str, before: int | None = None) -> dict[int, str]:
    """The folder that holds each key bucket, by the newest record (or the newest before a batch)."""
    record = newest_batch(spark, f"{table}/record", before)
    return {r["key_bucket"]: r["folder"] for r in spark.read.parquet(record).collect()} if record else {}


def _read_folders(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(*[f"{table}/{f}" for f in folders])


def merge_latest(batch: DataFrame, table: str, batch_id: int, buckets: int = _BUCKETS) -> tuple[list[int], DataFrame]:
    """Merge a batch into the keyed table at ``table``, latest version winning.

    The table is split by a hash bucket of the key. Buckets that the batch
    touches are merged into new folders; a record of every bucket's current
    folder is written last. A stop before that leaves the earlier record and
    its folders as they were, and a replayed batch starts from the record
    before it, so nothing is lost or repeated. Returns the touched buckets and
    their merged rows, with ``key_bucket``.
    """
    spark = batch.sparkSession
    incoming = latest_versions(batch.select(*RAW_NAMES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r.b for r in incoming.select(_bucket(buckets).alias("b")).distinct().collect()]
        folders = _current_folders(spark, table, batch_id)
        existing = _read_folders(spark, table, [folders[b] for b in touched if b in folders])
        merged = latest_versions(existing.unionByName(incoming)).withColumn("key_bucket", _bucket(buckets))
        written = f"data/{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.repartition("key_bucket").write.partitionBy("key_bucket").parquet(f"{table}/{written}")
    finally:
        incoming.unpersist()
    folders |= {b: f"{written}/key_bucket={b}" for b in touched}
    record = spark.createDataFrame(list(folders.items()), "key_bucket int, folder string").coalesce(1)
    write_batch(record, f"{table}/record", batch_id)
    new = _read_folders(spark, table, [folders[b] for b in touched])
    return touched, new.withColumn("key_bucket", _bucket(buckets))


def start_upsert_requests(
    rows: DataFrame, out_dir: str, available_now: bool = True, buckets: int = _BUCKETS
) -> StreamingQuery:
    """Keep ``out_dir/requests`` holding the latest version of every request.

    ``buckets`` must stay the same across restarts of one table.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, f"{out_dir}/requests", batch_id, buckets)

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", _checkpoint(out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def upserted_table(spark: SparkSession, out_dir: str) -> DataFrame:
    table = f"{out_dir}/requests"
    return _read_folders(spark, table, list(_current_folders(spark, table).values()))


STREAM_UPSERT_REQUESTS_SQL = delivery.LATEST_REQUEST_VERSIONS_SQL


def stream_upsert_requests(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Latest version of every request, kept current as extract rows stream in."""
    out = _run_dir(spark, tables_dir, "stream_upsert_requests")
    run_available(start_upsert_requests(_extract_rows(spark, tables_dir), out))
    return upserted_table(spark, out)


# ---------------------------------------------------------------- running counts


def _overwrite_each_batch(result: DataFrame, table: str, out_dir: str, available_now: bool) -> StreamingQuery:
    """Complete-mode aggregate written whole on every batch (bounded group count)."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", _checkpoint(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def borough_counts(rows: DataFrame, p: Params = DEFAULT) -> DataFrame:
    start, end = year_bounds(p.year)
    c = F.col("created_date")
    counted = rows.where(
        contains_ci("complaint_type", p.category) & (c >= ntz_literal(start)) & (c < ntz_literal(end))
    )
    return counted.groupBy("borough").agg(F.count(F.lit(1)).alias("total_complaints"))


def start_borough_counts(rows: DataFrame, out_dir: str, p: Params = DEFAULT, available_now: bool = True) -> StreamingQuery:
    return _overwrite_each_batch(borough_counts(rows, p), f"{out_dir}/counts", out_dir, available_now)


COUNTS_SCHEMA = T.StructType(
    [T.StructField("borough", T.StringType()), T.StructField("total_complaints", T.LongType())]
)


STREAM_BOROUGH_COUNTS_SQL = f"""WITH {clean_rows()}
SELECT borough, COUNT(*) AS total_complaints FROM clean GROUP BY borough"""


def stream_borough_counts(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Running count of clean category requests per borough over the stream."""
    out = _run_dir(spark, tables_dir, "stream_borough_counts")
    run_available(start_borough_counts(_extract_rows(spark, tables_dir), out, p))
    return read_or_empty(spark, f"{out}/counts", COUNTS_SCHEMA)


def daily_intake(rows: DataFrame) -> DataFrame:
    """Requests per calendar day and trimmed, lower-cased type; no lateness bound."""
    return (
        rows.where(F.col("complaint_type").isNotNull())
        .groupBy(F.to_date("created_date").alias("day"), type_key("complaint_type").alias("type"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def start_daily_intake(rows: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    return _overwrite_each_batch(daily_intake(rows), f"{out_dir}/daily", out_dir, available_now)


DAILY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("type", T.StringType()), T.StructField("requests", T.LongType())]
)


STREAM_DAILY_INTAKE_SQL = """SELECT CAST(created_date AS DATE) AS day, lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type,
       COUNT(*) AS requests
FROM request_extract WHERE complaint_type IS NOT NULL GROUP BY 1, 2"""


def stream_daily_intake(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Daily intake per request type from the stream, late rows included."""
    out = _run_dir(spark, tables_dir, "stream_daily_intake")
    run_available(start_daily_intake(_extract_rows(spark, tables_dir), out))
    return read_or_empty(spark, f"{out}/daily", DAILY_SCHEMA)


def hourly_intake(rows: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly requests per type with a lateness bound on creation time.

    The watermark trails the latest creation time seen by ``lateness``. A
    row whose hour window ends before the watermark of the earlier batches
    is dropped; each window is written once, when the watermark passes it.
    """
    timed = rows.where(F.col("complaint_type").isNotNull() & F.col("created_date").isNotNull()).select(
        as_instant("created_date").alias("event_time"), type_key("complaint_type").alias("type")
    )
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "type")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            as_wall_clock("w.start").alias("hour_start"),
            as_wall_clock("w.end").alias("hour_end"),
            "type",
            "requests",
        )
    )


def start_hourly_intake(
    rows: DataFrame, out_dir: str, lateness: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    writer = (
        hourly_intake(rows, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", _checkpoint(out_dir))
        .option("path", f"{out_dir}/hourly")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("hour_end", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def stream_hourly_intake_watermarked(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Hourly intake per type with a lateness bound; windows closed by the
    watermark are final, later rows for them are dropped."""
    out = _run_dir(spark, tables_dir, "stream_hourly_intake_watermarked")
    run_available(start_hourly_intake(_extract_rows(spark, tables_dir), out))
    return read_or_empty(spark, f"{out}/hourly", HOURLY_SCHEMA)


# ---------------------------------------------------------------- alerts

ALERT_SITE = (40.822139, -73.940240)


def radius_alerts(rows: DataFrame, lat0: float, lon0: float, miles: float = 1.0, category: str = "elevator") -> DataFrame:
    la, lo = F.col("latitude"), F.col("longitude")
    kept = rows.where(
        contains_ci("complaint_type", category)
        & la.isNotNull()
        & lo.isNotNull()
        & box_condition(la, lo, lat0, lon0, miles)
    ).withColumn("distance_miles", haversine_miles(la, lo, F.lit(lat0), F.lit(lon0)))
    return kept.where(F.col("distance_miles") <= miles).select(
        "unique_key", "created_date", "complaint_type", "borough", "distance_miles"
    )


def start_radius_alerts(
    rows: DataFrame, out_dir: str, site: tuple[float, float] = ALERT_SITE, miles: float = 1.0,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        radius_alerts(rows, site[0], site[1], miles)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", _checkpoint(out_dir))
        .option("path", f"{out_dir}/alerts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("distance_miles", T.DoubleType()),
    ]
)


STREAM_RADIUS_ALERTS_SQL = f"""SELECT unique_key, created_date, complaint_type, borough,
       {distance("latitude", "longitude", "40.822139", "-73.940240")} AS distance_miles
FROM request_extract
WHERE contains(lower(complaint_type), 'elevator') AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND {distance("latitude", "longitude", "40.822139", "-73.940240")} <= 1.0"""


def stream_radius_alerts(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Streamed category requests within the radius of a fixed site."""
    out = _run_dir(spark, tables_dir, "stream_radius_alerts")
    run_available(start_radius_alerts(_extract_rows(spark, tables_dir), out, miles=p.miles))
    return read_or_empty(spark, f"{out}/alerts", ALERT_SCHEMA)


# ---------------------------------------------------------------- open backlog

BUCKET_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("key_bucket", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("open_requests", T.LongType()),
    ]
)


def _latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The newest per-batch snapshot under ``folder``, or the newest before a batch; it may be empty."""
    newest = newest_batch(spark, folder, before)
    if newest is None:
        return spark.createDataFrame([], BUCKET_COUNTS_SCHEMA)
    return spark.read.schema(BUCKET_COUNTS_SCHEMA).parquet(newest)


def start_open_backlog(
    rows: DataFrame, out_dir: str, p: Params = DEFAULT, available_now: bool = True, buckets: int = _BUCKETS
) -> StreamingQuery:
    """Keep open category requests per borough current as versions arrive.

    Each batch is merged into the keyed latest-version table (only touched
    key buckets are rewritten); the open counts of those buckets are then
    recounted from their merged rows and combined with the previous
    snapshot's other buckets into this batch's snapshot. Every step is a
    function of the previous state and the batch, so a replay rewrites the
    same snapshot.
    """
    table, counts = f"{out_dir}/requests", f"{out_dir}/bucket_counts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched, merged = merge_latest(batch, table, batch_id, buckets)
        is_open = contains_ci("complaint_type", p.category) & F.col("closed_date").isNull()
        fresh = merged.where(is_open).groupBy("key_bucket", "borough").agg(
            F.count(F.lit(1)).alias("open_requests")
        )
        kept = _latest_snapshot(spark, counts, batch_id).where(~F.col("key_bucket").isin(touched))
        write_batch(kept.unionByName(fresh), counts, batch_id)

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", _checkpoint(out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def open_backlog_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Open requests per borough from the newest snapshot."""
    snap = _latest_snapshot(spark, f"{out_dir}/bucket_counts")
    return snap.groupBy("borough").agg(F.sum("open_requests").cast("long").alias("open_requests"))


STREAM_OPEN_BACKLOG_SQL = f"""WITH latest AS ({delivery.LATEST_REQUEST_VERSIONS_SQL})
SELECT borough, COUNT(*) AS open_requests FROM latest
WHERE contains(lower(complaint_type), 'elevator') AND closed_date IS NULL GROUP BY borough"""


def stream_open_backlog(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Open category requests per borough, kept current as versions stream in."""
    out = _run_dir(spark, tables_dir, "stream_open_backlog")
    run_available(start_open_backlog(_extract_rows(spark, tables_dir), out, p))
    return open_backlog_table(spark, out)
