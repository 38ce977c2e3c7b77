"""Delivery jobs: ingest CSV pages, report fetches, merge versions, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import equals_ci, round_half_away, type_key
from civicflow.operators import ordering, versions
from civicflow.operators.clean import filter_time_between
from civicflow.plans.common import DEFAULT, Params, extract, history, output_dir, pages
from civicflow.plans.sqlparts import r2
from civicflow.schema import RAW_NAMES
from civicflow.sources import pages as P
from civicflow.sources.csv_io import inferred_types, typed
from civicflow.sources.tables import named_table_replace, table_replace, work_path


LATEST_REQUEST_VERSIONS_SQL = """SELECT * FROM request_extract
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_at DESC NULLS LAST) = 1"""


def final_status(pages_df: DataFrame) -> DataFrame:
    """Status of each page's highest attempt; reads no page bodies."""
    return pages_df.groupBy(*P.PAGE_KEY).agg(
        F.max_by("http_status", "attempt").alias("final_status")
    )


def parse_delivery(pages_df: DataFrame) -> DataFrame:
    """Text records of every page's final attempt.

    Fails before anything is written unless every final attempt is 200.
    """
    P.require_delivered(final_status(pages_df))
    return P.parse_pages(P.final_attempts(pages_df)).drop("page_id")


def ingest_pages(pages_df: DataFrame, out_dir: str) -> DataFrame:
    """Delivered pages -> text records (landed) -> typed raw table (replaced)."""
    landed = table_replace(parse_delivery(pages_df), f"{out_dir}/records_text")
    return table_replace(P.type_raw_records(landed), f"{out_dir}/raw")


def ingest_extract(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Turn the delivered pages into the typed raw request table."""
    return ingest_pages(pages(spark, tables_dir), output_dir(spark, tables_dir, "ingest_extract"))


def page_fetch_report(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Attempts, failures, final status and record count per page."""
    delivered = F.col("final_status") == 200
    finals = P.final_attempts(pages(spark, tables_dir)).withColumn("body", F.when(delivered, F.col("body")))
    return P.page_records(finals).select(
        *P.PAGE_KEY,
        "attempts",
        "failed_attempts",
        "final_status",
        F.when(delivered, F.size("records")).cast("long").alias("records"),
    )


def api_window_extract(
    spark: SparkSession,
    tables_dir: str,
    p: Params = DEFAULT,
    category: str = "Elevator",
    start: str = "2024-01-01 09:42:31",
    end: str = "2024-12-31 09:42:31",
) -> DataFrame:
    """The delivery's requests of one category in a closed window, newest first."""
    typed = P.type_raw_records(parse_delivery(pages(spark, tables_dir)))
    kept = filter_time_between(typed.where(equals_ci("complaint_type", category)), "created_date", start, end)
    return ordering.global_row_number(
        kept,
        [F.desc_nulls_first("created_date"), F.asc_nulls_last("unique_key"), F.asc_nulls_last("updated_at")],
    )


def merge_pages_into_extract(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, base: DataFrame | None = None
) -> DataFrame:
    """Upsert the delivery into the raw table by request number, latest version winning.

    ``base`` is the table to merge into, such as the result of the delivery
    before; by default the original extract. Each run writes a table of its own,
    so ``base`` may be any earlier result.
    """
    base = extract(spark, tables_dir) if base is None else base
    incoming = P.type_raw_records(parse_delivery(pages(spark, tables_dir)))
    merged = versions.merge_versions(base.select(*RAW_NAMES), incoming)
    return table_replace(merged, work_path(spark, "merge_pages_into_extract", unique=True))


def apply_deliveries(pages_df: DataFrame, name: str) -> DataFrame:
    """Apply the daily slices of a delivery to the stored request table ``name``, in order.

    Fails before anything is written unless every page was finally delivered.
    The table is rewritten once, by the latest version of each request, and takes
    the place of the earlier one as a whole; a slice applied again therefore
    changes nothing. Returns what each slice added and changed, with the table's
    rows after it.
    """
    spark = pages_df.sparkSession
    finals = P.final_attempts(pages_df)
    P.require_delivered(final_status(pages_df))
    slices = finals.select("page_id", "slice_start")
    text = P.parse_pages(finals).join(slices, "page_id")
    typed_rows = P.type_raw_records(text, keep=["slice_start"])
    records = table_replace(typed_rows, work_path(spark, "delivered_slices", unique=True))
    table = spark.table(name)
    changes = versions.apply_slices(table, records)
    rows = table.count()
    log = table_replace(
        slices.select("slice_start").distinct().join(changes, "slice_start", "left").na.fill(0),
        work_path(spark, "delivery_log", unique=True),
    )
    named_table_replace(versions.merge_versions(table.select(*RAW_NAMES), records.select(*RAW_NAMES)), name)
    so_far = Window.orderBy("slice_start")  # one row per day of the delivery
    return log.select("*", (F.lit(rows) + F.sum("inserted").over(so_far)).alias("table_rows"))


def apply_daily_deliveries(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, name: str = "current_requests"
) -> DataFrame:
    """Store the extract as the request table ``name`` and apply the delivery to it day by day.

    Returns the log of what each day added and changed. Use
    :func:`apply_deliveries` for the deliveries after it: they build on the stored table.
    """
    delivered = pages(spark, tables_dir)
    P.require_delivered(final_status(delivered))
    named_table_replace(versions.latest_versions(extract(spark, tables_dir).select(*RAW_NAMES)), name)
    return apply_deliveries(delivered, name)


def add_versions(table: DataFrame, pages_df: DataFrame) -> DataFrame:
    """All versions in ``table`` and in a delivery, with their spans, stored as a table of its own.

    ``table`` holds raw rows, or is the result of an earlier call. Fails before
    anything is written unless every page was finally delivered.
    """
    delivered = P.type_raw_records(parse_delivery(pages_df))
    spans = versions.version_spans(table.select(*RAW_NAMES).unionByName(delivered))
    return table_replace(spans, work_path(table.sparkSession, "request_versions", unique=True))


def request_version_history(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Every state of each request with the time span in which it held.

    Reports of an earlier day can be made again from the versions that held then.
    """
    return add_versions(extract(spark, tables_dir), pages(spark, tables_dir)).select(
        "unique_key", "valid_from", "valid_to", "is_current", "status", "closed_date", "changed_columns"
    )


BACKFILL_HISTORY_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL})
SELECT unique_key, created_date, complaint_type, descriptor, borough, incident_zip, bbl, latitude, longitude FROM latest
UNION ALL
SELECT DISTINCT ON (unique_key) unique_key, created_date, complaint_type, descriptor, borough, incident_zip, bbl, latitude, longitude
FROM request_history WHERE unique_key NOT IN (SELECT unique_key FROM request_extract)"""


def backfill_history(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, name: str = "extended_history", base: DataFrame | None = None
) -> DataFrame:
    """Store the request history, extended by the newer extract, as the table ``name``.

    A request in the extract takes its latest version there; the others keep
    their history row. ``base`` is the history to extend, such as an earlier result.
    """
    base = history(spark, tables_dir) if base is None else base
    columns = base.columns
    newer = versions.latest_versions(extract(spark, tables_dir).select(*columns, "updated_at")).select(*columns)
    row = F.struct(*columns)
    both = base.select(row.alias("row"), F.lit(0).alias("newer")).unionByName(newer.select(row.alias("row"), F.lit(1).alias("newer")))
    kept = both.groupBy("row.unique_key").agg(F.max_by("row", "newer").alias("row")).select("row.*")
    return named_table_replace(kept, name)


def load_csv_as_table(
    spark: SparkSession,
    tables_dir: str,
    p: Params = DEFAULT,
    name: str = "delivered_requests",
    keep_text: tuple[str, ...] = ("incident_zip", "bbl"),
) -> DataFrame:
    """Load the delivery into the table ``name`` without a written schema.

    Types come from all values; the identifiers in ``keep_text`` stay text.
    Returns each column's position, name, type and number of non-empty values.
    """
    landed = work_path(spark, "load_csv_as_table", unique=True)
    text = table_replace(parse_delivery(pages(spark, tables_dir)), landed)
    types = inferred_types(text, keep_text)
    named_table_replace(typed(text, types), name)
    rows = [(i, column, kind, filled) for i, (column, (kind, filled)) in enumerate(types.items(), start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, filled bigint")


def latest_request_versions(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """The raw extract collapsed to the latest version of each request."""
    return versions.latest_versions(extract(spark, tables_dir))


OPEN_BACKLOG_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL})
SELECT borough, COUNT(*) AS open_requests, min(created_date) AS oldest_open_created FROM latest
WHERE contains(lower(complaint_type), 'elevator') AND closed_date IS NULL GROUP BY borough"""


def open_backlog(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Open category requests per borough after collapsing to latest versions."""
    used = ["unique_key", "updated_at", "complaint_type", "closed_date", "borough", "created_date"]
    latest = versions.latest_versions(extract(spark, tables_dir).select(*used))
    return versions.open_backlog(latest, p.category)


DAILY_BACKLOG_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
requests AS (
    SELECT lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type, CAST(created_date AS DATE) AS opened,
           CASE WHEN closed_date IS NOT NULL THEN CAST(greatest(created_date, closed_date) AS DATE) END AS closed
    FROM latest WHERE complaint_type IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY)) AS DATE) AS day FROM requests)
SELECT t.type, d.day,
       COUNT(*) FILTER (r.opened = d.day) AS opened,
       COUNT(*) FILTER (r.closed = d.day) AS closed,
       COUNT(*) FILTER (r.opened <= d.day AND (r.closed IS NULL OR r.closed > d.day)) AS open_requests
FROM (SELECT DISTINCT type FROM requests) t CROSS JOIN days d LEFT JOIN requests r ON r.type = t.type AND r.opened <= d.day
GROUP BY t.type, d.day"""


def daily_backlog(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Requests of each type opened, closed and left open on every day, to see when work piled up."""
    raw = extract(spark, tables_dir).select("unique_key", "updated_at", "complaint_type", "created_date", "closed_date")
    return versions.daily_backlog(versions.latest_versions(raw))


DUPLICATE_ROWS_REPORT_SQL = """WITH d AS (SELECT DISTINCT * FROM request_extract),
k AS (SELECT unique_key, COUNT(*) AS v FROM d GROUP BY unique_key)
SELECT (SELECT COUNT(*) FROM request_extract) AS total_rows,
       (SELECT COUNT(*) FROM d) AS distinct_rows,
       (SELECT COUNT(*) FROM request_extract) - (SELECT COUNT(*) FROM d) AS repeated_rows,
       (SELECT COUNT(*) FROM k) AS distinct_keys,
       (SELECT COUNT(*) FROM k WHERE v >= 2) AS keys_with_versions"""


def duplicate_rows_report(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Repeated rows and repeated request numbers in the raw extract."""
    return versions.duplicate_rows_report(extract(spark, tables_dir))


STATUS_MISMATCH_REPORT_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
tagged AS (
    SELECT status, CASE
        WHEN upper(trim(status)) = 'CLOSED' AND closed_date IS NULL THEN 'closed_status_without_close_date'
        WHEN upper(trim(status)) IS DISTINCT FROM 'CLOSED' AND closed_date IS NOT NULL THEN 'close_date_without_closed_status'
    END AS mismatch
    FROM latest
)
SELECT mismatch, status, COUNT(*) AS requests FROM tagged WHERE mismatch IS NOT NULL GROUP BY 1, 2"""


def status_mismatch_report(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Latest request versions whose status text disagrees with the close date.

    A 'Closed' status (any case or padding) without a close date, or a close
    date under any other status, per status as entered.
    """
    used = ["unique_key", "updated_at", "status", "closed_date"]
    latest = versions.latest_versions(extract(spark, tables_dir).select(*used))
    return versions.status_mismatches(latest)


def _repeat_sql(group: str, extra: str = "") -> str:
    """Statement for repeat counts grouped by ``group`` (a column of ``base``)."""
    return f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
base AS (SELECT unique_key, bbl, lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type, created_date, closed_date{extra} FROM latest
         WHERE bbl IS NOT NULL AND complaint_type IS NOT NULL),
flagged AS (
    SELECT r.{group}, EXISTS (
        SELECT 1 FROM base c WHERE c.bbl = r.bbl AND c.type = r.type AND c.closed_date >= c.created_date
          AND c.closed_date < r.created_date AND c.closed_date >= r.created_date - INTERVAL 30 DAY
    ) AS is_repeat
    FROM base r
)
SELECT {group}, COUNT(*) AS requests, COUNT(*) FILTER (WHERE is_repeat) AS repeat_requests,
       {r2("CAST(COUNT(*) FILTER (WHERE is_repeat) AS DOUBLE) * 100 / CAST(COUNT(*) AS DOUBLE)")} AS repeat_pct
FROM flagged GROUP BY {group}"""


REPEAT_REQUESTS_SQL = _repeat_sql("type")


def repeat_requests(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, window_days: int = 30) -> DataFrame:
    """Per request type: requests with a building, how many were opened within
    ``window_days`` after another request of the same building and type
    closed, and their share; a sign of problems fixed only for a while."""
    used = ["unique_key", "updated_at", "bbl", "complaint_type", "created_date", "closed_date"]
    latest = versions.latest_versions(extract(spark, tables_dir).select(*used))
    flagged = versions.repeat_requests(latest, window_days)
    return flagged.groupBy("type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_repeat").alias("repeat_requests"),
    ).withColumn("repeat_pct", round_half_away(F.col("repeat_requests") * 100 / F.col("requests"), 2))


AGENCY_BACKLOG_AGING_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
cut AS (SELECT CAST(max(updated_at) AT TIME ZONE 'UTC' AS DATE) AS d FROM request_extract),
aged AS (SELECT agency, datediff('day', CAST(created_date AS DATE), cut.d) AS age FROM latest, cut
         WHERE closed_date IS NULL)
SELECT agency, CASE WHEN age >= 91 THEN 'over 90' WHEN age >= 31 THEN '31-90' WHEN age >= 8 THEN '8-30' ELSE '0-7' END AS age_bucket,
       COUNT(*) AS open_requests
FROM aged WHERE age >= 0 GROUP BY 1, 2"""


def agency_backlog_aging(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Open requests per agency by age (0-7, 8-30, 31-90, over 90 days) at the
    extract's cut-off, the latest record change it holds (as a UTC date)."""
    raw = extract(spark, tables_dir)
    used = ["unique_key", "updated_at", "agency", "created_date", "closed_date"]
    latest = versions.latest_versions(raw.select(*used))
    # The cut-off is a one-row aggregate, so broadcasting it is safe.
    return versions.backlog_aging(latest.crossJoin(F.broadcast(_cut_off(raw))), F.col("_cut"))


CLOSE_TIME_SLA_BREACHES_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
rows AS (SELECT agency, lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type, closed_date > due_date AS late,
                datediff('day', due_date, closed_date) AS overrun
         FROM latest WHERE closed_date IS NOT NULL AND due_date IS NOT NULL AND complaint_type IS NOT NULL)
SELECT agency, type, COUNT(*) AS closed_with_due, COUNT(*) FILTER (WHERE late) AS breaches,
       {r2("CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) * 100 / CAST(COUNT(*) AS DOUBLE)")} AS breach_pct,
       {r2("avg(overrun) FILTER (WHERE late)")} AS avg_overrun_days
FROM rows GROUP BY 1, 2"""


def close_time_sla_breaches(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Requests closed after their due date, per agency and request type."""
    used = ["unique_key", "updated_at", "agency", "complaint_type", "closed_date", "due_date"]
    latest = versions.latest_versions(extract(spark, tables_dir).select(*used))
    return versions.due_date_breaches(latest)


RESOLUTION_TEXT_TOPICS_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
c AS (
    SELECT lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type,
           lower(trim(regexp_replace(regexp_replace(resolution_description, '[0-9]+', '#', 'g'), '\\s+', ' ', 'g'))) AS phrasing,
           COUNT(*) AS requests
    FROM latest WHERE resolution_description IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY requests DESC, phrasing) AS INTEGER) AS phrasing_rank,
           phrasing, requests,
           {r2("CAST(requests AS DOUBLE) * 100 / CAST(SUM(requests) OVER (PARTITION BY type) AS DOUBLE)")} AS share_pct
    FROM c
)
SELECT * FROM r WHERE phrasing_rank <= 5"""


def resolution_text_topics(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, k: int = 5) -> DataFrame:
    """The most common closing-text phrasings per request type (latest
    versions), to see how requests are actually resolved."""
    used = ["unique_key", "updated_at", "complaint_type", "resolution_description"]
    latest = versions.latest_versions(extract(spark, tables_dir).select(*used))
    return versions.resolution_phrasings(latest, k)


REOPEN_RATE_BY_CHANNEL_SQL = _repeat_sql("open_data_channel_type", ", open_data_channel_type")


def reopen_rate_by_channel(spark: SparkSession, tables_dir: str, p: Params = DEFAULT, window_days: int = 30) -> DataFrame:
    """Per intake channel as entered: requests with a building, how many
    came within ``window_days`` after another request of the same building
    and type closed, and their share; which channels bring problems back."""
    used = ["unique_key", "updated_at", "bbl", "complaint_type", "created_date", "closed_date", "open_data_channel_type"]
    latest = versions.latest_versions(extract(spark, tables_dir).select(*used))
    flagged = versions.repeat_requests(latest, window_days, carry=["open_data_channel_type"])
    return flagged.groupBy("open_data_channel_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_repeat").alias("repeat_requests"),
    ).withColumn("repeat_pct", round_half_away(F.col("repeat_requests") * 100 / F.col("requests"), 2))


OPEN_REQUESTS_BY_COMMUNITY_BOARD_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
cut AS (SELECT CAST(max(updated_at) AT TIME ZONE 'UTC' AS DATE) AS d FROM request_extract),
aged AS (SELECT community_board, datediff('day', CAST(created_date AS DATE), cut.d) AS age FROM latest, cut
         WHERE closed_date IS NULL)
SELECT community_board, COUNT(*) AS open_requests, {r2("avg(age)")} AS mean_age_days,
       CAST(max(age) AS INTEGER) AS oldest_age_days
FROM aged WHERE age >= 0 GROUP BY 1"""


def _cut_off(raw: DataFrame) -> DataFrame:
    """One row: the UTC date of the extract's latest record change."""
    utc_day = F.floor(F.unix_micros(F.max("updated_at")) / F.lit(86_400_000_000)).cast("int")
    return raw.agg(F.date_from_unix_date(utc_day).alias("_cut"))


def open_requests_by_community_board(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Open requests per community district as entered, with their mean and
    oldest age in days at the extract's cut-off; local backlogs side by side."""
    raw = extract(spark, tables_dir)
    used = ["unique_key", "updated_at", "community_board", "created_date", "closed_date"]
    latest = versions.latest_versions(raw.select(*used))
    # The cut-off is a one-row aggregate, so broadcasting it is safe.
    aged = latest.crossJoin(F.broadcast(_cut_off(raw))).select(
        "community_board", "closed_date", F.datediff("_cut", F.to_date("created_date")).alias("age")
    )
    return (
        aged.where(F.col("closed_date").isNull() & (F.col("age") >= 0))
        .groupBy("community_board")
        .agg(
            F.count(F.lit(1)).alias("open_requests"),
            round_half_away(F.avg("age"), 2).alias("mean_age_days"),
            F.max("age").cast("int").alias("oldest_age_days"),
        )
    )


INTAKE_BY_CHANNEL_AND_HOUR_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL})
SELECT open_data_channel_type AS channel,
       CASE WHEN CAST(created_date AS TIME) <> TIME '00:00:00' THEN CAST(hour(created_date) AS INTEGER) END AS hour,
       COUNT(*) AS requests
FROM latest GROUP BY 1, 2"""


def intake_by_channel_and_hour(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Requests per intake channel and hour of day, to staff phone lines at the right times.

    A request logged at exactly midnight has no time of day; its hour is NULL.
    """
    used = ["unique_key", "updated_at", "open_data_channel_type", "created_date"]
    latest = versions.latest_versions(extract(spark, tables_dir).select(*used))
    timed = F.col("created_date") != F.date_trunc("DAY", "created_date").cast("timestamp_ntz")
    return latest.groupBy(
        F.col("open_data_channel_type").alias("channel"), F.when(timed, F.hour("created_date")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("requests"))


TIME_TO_CLOSE_CURVE_SQL = f"""WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}),
cut AS (SELECT CAST(max(updated_at) AT TIME ZONE 'UTC' AS DATE) AS d FROM request_extract),
timed AS (SELECT lower(trim(complaint_type, ' \t\n\x0b\f\r')) AS type, closed_date IS NOT NULL AS is_closed,
                 datediff('day', CAST(created_date AS DATE), coalesce(CAST(closed_date AS DATE), cut.d)) AS days
          FROM latest, cut WHERE complaint_type IS NOT NULL),
per_day AS (SELECT type, days, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_closed) AS closed
            FROM timed WHERE days >= 0 GROUP BY 1, 2),
risk AS (SELECT *, SUM(n) OVER (PARTITION BY type ORDER BY days DESC) AS at_risk FROM per_day)
SELECT type, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, closed,
       product(1 - CAST(closed AS DOUBLE) / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY type ORDER BY days) AS still_open
FROM risk WHERE closed > 0"""


def time_to_close_curve(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Share of each request type still open after so many days (Kaplan-Meier).

    Open requests count as at risk up to the extract's cut-off, so slow types
    don't look fast just because their hard cases are still open. Windows run
    over one row per type and day, not over requests.
    """
    raw = extract(spark, tables_dir)
    used = ["unique_key", "updated_at", "complaint_type", "created_date", "closed_date"]
    latest = versions.latest_versions(raw.select(*used)).where(F.col("complaint_type").isNotNull())
    # The cut-off is a one-row aggregate, so broadcasting it is safe.
    timed = latest.crossJoin(F.broadcast(_cut_off(raw))).select(
        type_key("complaint_type").alias("type"),
        "closed_date",
        F.datediff(F.coalesce(F.to_date("closed_date"), "_cut"), F.to_date("created_date")).alias("days"),
    )
    per_day = timed.where("days >= 0").groupBy("type", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count("closed_date").alias("closed")
    )
    by_type = Window.partitionBy("type")
    at_risk = F.sum("n").over(by_type.orderBy(F.desc("days")))
    closing = per_day.withColumn("at_risk", at_risk).where("closed > 0")
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_type.orderBy("days"))
    return closing.select("type", "days", "at_risk", "closed", still_open.alias("still_open"))
